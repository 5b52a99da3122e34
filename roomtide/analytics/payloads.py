"""Raw payload profiling: field quality, schema drift and topic throughput."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.shapes import add_optimizer_barrier, build_struct
from roomtide.functions.times import HOUR, floor_time, period_number, start_of_period
from roomtide.operators.messages import decode_text, json_fields, payload
from roomtide.operators.validation import out_of_range, cast_field
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import MEASURES, READING_SCHEMA

JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+("|\\?\z))'
STRING_MARKER = "~"


def profile_field_quality(
    messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count missing, unparseable, out-of-range and valid values per arrival date and field.

    This exposes faults that pass validation, where an unparseable measure simply becomes null.
    """
    decoded = decode_text(messages, F.to_date("timestamp").alias("arrival_date"))
    typed = add_optimizer_barrier(
        decoded.select(
            "arrival_date",
            *(F.isnotnull(name).alias(f"sent_{name}") for name in READING_SCHEMA),
            *(cast_field(name).alias(name) for name in READING_SCHEMA),
        )
    )

    def build_field_counts(name: str) -> Column:
        sent_count = F.count_if(f"sent_{name}")
        parsed_count = F.count(name)
        out_of_range_count = F.count_if(
            out_of_range(name, rules) if name in MEASURES else F.lit(False)
        )
        return build_struct(
            field_name=name,
            missing=F.count("*") - sent_count,
            unparseable=sent_count - parsed_count,
            out_of_range=out_of_range_count,
            good=parsed_count - out_of_range_count,
        )

    per_date = typed.groupBy("arrival_date").agg(
        F.array(*map(build_field_counts, READING_SCHEMA)).alias("fields")
    )
    return per_date.select("arrival_date", F.inline("fields"))


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Return the message count and first/last seen times per top-level field and JSON type."""
    # The parser returns every value as a string. Prefix each JSON string, including keys, with a
    # marker so that "21" can be distinguished from 21 after parsing.
    fields = json_fields(
        F.regexp_replace(payload(), JSON_STRING_PATTERN, f'"{STRING_MARKER}$1')
    )
    payload_schema = F.transform(
        F.map_entries(fields),
        lambda field: build_struct(
            field_name=F.substr(field["key"], F.lit(2)),
            json_type=_infer_json_type(field["value"]),
        ),
    )
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    arrival_time = F.col("timestamp")
    # Most messages share a few schemas, so aggregate by schema before exploding into fields.
    schema_counts = (
        messages.withColumns(
            {
                "shape": payload_schema,
                "first_seen": arrival_time,
                "last_seen": arrival_time,
            }
        )
        .groupBy("shape")
        .agg(F.count("*").alias("messages"), *time_range_aggs)
    )
    return (
        schema_counts.select("*", F.inline(F.array_distinct("shape")))
        .groupBy("field_name", "json_type")
        .agg(F.sum("messages").alias("messages"), *time_range_aggs)
        .withColumn("declared", F.col("field_name").isin(*READING_SCHEMA))
    )


def _infer_json_type(marked_value: Column) -> Column:
    return (
        F.when(marked_value.isNull(), "null")
        .when(marked_value.startswith(STRING_MARKER), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .when(marked_value.rlike(r"^-?\d+$"), "integer")
        .otherwise("decimal")
    )


def compute_topic_throughput(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return the volume, peak second and largest partition's share per topic and hour."""
    messages = reduce(
        DataFrame.unionByName,
        (
            df.select(
                F.lit(name).alias("topic"),
                floor_time("timestamp", HOUR).alias("hour_start"),
                period_number("timestamp", 1).alias("second"),
                "kafka_partition",
                F.zeroifnull(F.octet_length("value")).alias("size"),
            )
            for name, df in topics.items()
        ),
    )
    topic_hour_key = ["topic", "hour_start"]
    counts = messages.groupingSets(
        [[*topic_hour_key, "second"], [*topic_hour_key, "kafka_partition"]],
        *topic_hour_key,
        "second",
        "kafka_partition",
    ).agg(F.count("*").alias("count"), F.sum("size").alias("size"))
    is_partition_total = F.isnull("second")
    partition_messages = F.when(is_partition_total, F.col("count"))
    peak = F.min(
        F.when(
            ~is_partition_total,
            build_struct(fewer=-F.col("count"), second=F.col("second")),
        )
    )
    return counts.groupBy(*topic_hour_key).agg(
        F.sum(partition_messages).alias("messages"),
        F.sum(F.when(is_partition_total, F.col("size"))).alias("payload_bytes"),
        (-peak["fewer"]).alias("peak_per_second"),
        start_of_period(peak["second"], 1).alias("peak_second"),
        (F.max(partition_messages) / F.sum(partition_messages)).alias(
            "largest_partition_share"
        ),
    )
