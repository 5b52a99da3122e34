"""One-hour-ahead forecasts. Both models use one row per sensor and hour.

Each combines a sensor's current state with its seasonal mean for the same time of day on earlier
days of the training period. Model weights are shared across all sensors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.times import (
    DAY,
    HOUR,
    DateLike,
    period_number,
    start_of_period,
    time_literal,
)
from roomtide.models.linear import fit_correction, fit_probability
from roomtide.operators.alerting import alert_bitmask
from roomtide.operators.series import WindowFrame
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import MEASURES
from roomtide.workspace import materialize

# Mean absolute hourly change as a fraction of the jump limit: the cold-start prior and the floor.
PRIOR_VOLATILITY = 0.3
MIN_VOLATILITY = 0.02


def forecast_co2(readings: DataFrame, train_until: DateLike) -> DataFrame:
    """Forecast hourly mean CO2 from ``train_until`` on, as of the end of each previous hour.

    ``actual_co2`` is null for hours with no readings yet, such as the one after a sensor's latest.
    """
    # Weight the hour's last minutes most. Integer weights keep the sum independent of row order.
    minute = F.minute("timestamp").cast("bigint") + 1
    recency_weight = minute * minute * minute
    hourly = _aggregate_hourly(
        readings.filter(F.isnotnull("co2")),
        mean=F.avg("co2"),
        closing=F.sum(F.col("co2") * recency_weight) / F.sum(recency_weight),
    )
    mean, next_mean = F.col("mean"), F.col("coming")
    is_training = _next_hour_ends_by(train_until)
    features = {
        "momentum": F.col("closing") - mean,
        "last_change": mean - _value_at_hour_offset(mean, -1),
        "usual_change": _seasonal_mean(F.when(is_training, next_mean - mean)),
        "below_usual": _seasonal_mean(F.when(is_training, next_mean)) - mean,
    }
    features_df = materialize(
        hourly.withColumn("coming", _value_at_hour_offset(mean, 1)).withColumns(
            {name: F.zeroifnull(feature) for name, feature in features.items()}
        )
    )
    change = fit_correction(
        features_df.filter(is_training & next_mean.isNotNull()),
        list(features),
        next_mean - mean,
    )
    return features_df.select(
        "sensor_id",
        start_of_period(F.col("hour") + 1, HOUR).alias("hour_start"),
        mean.alias("previous_co2"),
        next_mean.alias("actual_co2"),
        (mean + change).alias("predicted_co2"),
    ).filter(F.col("hour_start") >= time_literal(train_until))


def predict_alert_risk(
    readings: DataFrame, train_until: DateLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the next-hour alert ``risk`` for each alert-free hour from ``train_until`` on.

    ``alerts_next_hour`` is null if the next hour has no readings yet.
    """
    is_training = _next_hour_ends_by(train_until)
    history_window = WindowFrame.BEFORE.window(["sensor_id"], "hour")
    # Round to integer thousandths so the sum is independent of row order.
    aggregates = {name: F.avg(F.rint(F.col(name) * 1000)) / 1000 for name in MEASURES}
    changes = {
        f"change_{name}": _value_at_hour_offset(F.col(name), 1) - F.col(name)
        for name in MEASURES
    }

    # Expected next-hour headroom per rule, normalized by the sensor's hourly volatility.
    margins = []
    for position, rule in enumerate(rules.alerts):
        aggregates[f"headroom_{position}"] = F.min(
            (rule.limit - F.col(rule.measure)) * rule.sign
        )
        change = F.col(f"change_{rule.measure}")
        jump_limit = rules.jump_limits[rule.measure]
        training_change = F.when(is_training, change)
        expected_change = (
            F.zeroifnull(_seasonal_mean(training_change))
            + F.zeroifnull(_value_at_hour_offset(change, -1))
        ) / 2
        volatility = F.coalesce(
            F.avg(F.abs(training_change)).over(history_window),
            F.lit(PRIOR_VOLATILITY * jump_limit),
        )
        expected_headroom = F.col(f"headroom_{position}") - expected_change * rule.sign
        margins.append(expected_headroom / (volatility + MIN_VOLATILITY * jump_limit))

    alerting = F.col("alerting")
    alerts_next = F.col("alerts_next_hour")
    label = F.when(is_training, alerts_next.cast("double"))
    features = {
        "pressure": 1 / (1 + F.exp(F.array_min(F.array(*margins)))),
        "usually_alerts": _seasonal_mean(label),
        "often_starts": F.avg(F.when(~alerting, label)).over(history_window),
        # More readings per hour make a spike more likely.
        "chances": F.log("readings"),
    }
    hourly = _aggregate_hourly(
        readings,
        readings=F.count("*"),
        alerting=F.max(alert_bitmask(rules)) != 0,
        **aggregates,
    )
    features_df = materialize(
        hourly.withColumns(
            {"alerts_next_hour": _value_at_hour_offset(alerting, 1), **changes}
        )
        .withColumns(
            {name: F.zeroifnull(feature) for name, feature in features.items()}
        )
        .filter(~alerting)
        .select("sensor_id", "hour", alerts_next, *features)
    )
    risk = fit_probability(
        features_df.filter(label.isNotNull()), list(features), alerts_next
    )
    hour_start = start_of_period(F.col("hour"), HOUR)
    return features_df.filter(hour_start >= time_literal(train_until)).select(
        "sensor_id", hour_start.alias("hour_start"), alerts_next, risk.alias("risk")
    )


def _aggregate_hourly(rows: DataFrame, **aggregates: Column) -> DataFrame:
    return rows.groupBy(
        "sensor_id", period_number("timestamp", HOUR).alias("hour")
    ).agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))


def _value_at_hour_offset(value: Column, hours: int) -> Column:
    """Return the sensor's value exactly ``hours`` hours later, or earlier if negative."""
    offset_window = (
        Window.partitionBy("sensor_id").orderBy("hour").rangeBetween(hours, hours)
    )
    return F.max(value).over(offset_window)


def _seasonal_mean(value: Column) -> Column:
    """Return the sensor's mean value at the same time of day on earlier days."""
    time_of_day = F.pmod("hour", DAY // HOUR)
    return F.avg(value).over(
        WindowFrame.BEFORE.window(["sensor_id", time_of_day], "hour")
    )


def _next_hour_ends_by(train_until: DateLike) -> Column:
    return start_of_period(F.col("hour") + 2, HOUR) <= time_literal(train_until)
