"""Check readings against comfort thresholds."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.rules import DEFAULT_RULES, Rules


def raise_alerts(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per reading and violated rule, identified by ``alert_reason``.

    Only the three measure columns are required; other columns pass through. There is no
    validation, filling, deduplication or shuffle, so this also works on streaming DataFrames.
    """
    reasons = F.array(*(F.when(rule.fires(), rule.reason) for rule in rules.alerts))
    return (
        readings.filter(reduce(operator.or_, (rule.fires() for rule in rules.alerts)))
        .withColumn("alert_reason", F.explode(reasons))
        .filter(F.isnotnull("alert_reason"))
    )


def alert_bitmask(rules: Rules = DEFAULT_RULES) -> Column:
    """Encode a reading's alerts as a bitmask in which bit ``i`` is set if rule ``i`` fires.

    Bitmasks can be merged with ``bit_or`` in a hash aggregate, without exploding to a row per alert.
    """
    bits = (
        F.when(rule.fires(), 1 << i).otherwise(0) for i, rule in enumerate(rules.alerts)
    )
    return sum(bits, F.lit(0).cast("bigint"))


def has_alert(bitmask: Column | str, rule_index: int) -> Column:
    """Check whether the bit for ``rule_index`` is set in a mask from ``alert_bitmask``."""
    return F.getbit(bitmask, F.lit(rule_index)) == 1
