"""Create and configure Spark sessions for this library."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "roomtide",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the one given to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            # Recording a Python call site per column slows the planning of every micro-batch.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # With the default of 100, larger jobs recompile their generated code for each batch.
            "spark.sql.codegen.cache.maxEntries": "1000",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return prepare_session(builder.getOrCreate())


def prepare_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and apply tuning defaults to any unset options.

    All time arithmetic in this library assumes UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = {
        # Lets AQE coalesce a small cached batch into a few partitions, and so a few output files.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # Listing a few days of hourly partitions is faster on the driver than in a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    }
    if spark.sparkContext.master.partition("[")[0] == "local":
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
