"""Diagnose rejected messages and recover those that only used an alternate timestamp format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.parsing import parse_epoch_time, parse_time_formats
from roomtide.operators.messages import broker_time, decode_text, json_fields, payload
from roomtide.operators.validation import (
    rule_violations,
    split,
    validate,
    validate_messages,
    with_reject_reason,
)
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import CLEANED_SCHEMA
from roomtide.sources.endpoints import Topic
from roomtide.sources.versioned import VersionedTable

SPACE_SEPARATED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
SPACE_SEPARATED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
MESSAGE_KEY = ["message_id", "kafka_timestamp"]


def explain_rejects(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each rejected message with its full payload and all of its rule violations."""
    rejected = split(
        validate_messages(messages, "message_id", payload(), rules=rules)
    ).rejected
    return rejected.select(
        *MESSAGE_KEY,
        "dlq_reason",
        F.array_compact(F.array(*rule_violations(rules))).alias("reasons"),
        json_fields(F.col("payload")).isNull().alias("malformed"),
        "payload",
    )


def quarantine_rejects(
    messages: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Overwrite a quarantine table with the rejected raw messages and their reject reasons."""
    VersionedTable(messages.sparkSession, path).replace(
        explain_rejects(messages, rules)
    )


def retry_time_formats(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Revalidate ``timestamp_invalid`` rejects, accepting space-separated and epoch formats."""
    decoded = decode_text(messages, broker_time(), "message_id")
    time_text = F.col("time_text")
    parsed_time = F.coalesce(
        parse_time_formats(
            F.when(time_text.rlike(SPACE_SEPARATED_TIME_PATTERN), time_text),
            [SPACE_SEPARATED_TIME_FORMAT],
        ),
        parse_epoch_time(time_text),
    )
    retried = (
        validate(decoded.withColumn("time_text", F.col("timestamp")), rules)
        .filter(F.col("dlq_reason") == "timestamp_invalid")
        .withColumn("timestamp", parsed_time)
    )
    return with_reject_reason(retried.select("message_id", *CLEANED_SCHEMA), rules)


def recover_rejects(
    messages: DataFrame,
    cleaned_topic: Topic,
    journal_path: str,
    quarantine_path: str,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Retry timestamp rejects with alternate formats; publish valid rows and quarantine the rest.

    The journal records the result of every retried message, so none is published twice. Each run
    writes the journal first and the quarantine table last. A run interrupted between the two is
    completed before a new batch starts.
    """
    journal = VersionedTable(messages.sparkSession, journal_path)
    quarantine = VersionedTable(messages.sparkSession, quarantine_path)
    writer_id = f"recovery-{journal.identity()}"

    def deliver_pending_batch() -> None:
        batch = quarantine.next_batch(writer_id)
        if journal.has(batch):
            rejected, recovered = split(
                journal.read().filter(F.col("attempt") == batch.number)
            )
            cleaned_topic.append(recovered.select(*CLEANED_SCHEMA), batch)
            quarantine.append(rejected, batch)

    deliver_pending_batch()
    batch = journal.next_batch(writer_id)
    results = retry_time_formats(messages, rules).withColumn(
        "attempt", F.lit(batch.number)
    )
    journal.append(
        results.join(journal.read(like=results), MESSAGE_KEY, "left_anti"), batch
    )
    deliver_pending_batch()
