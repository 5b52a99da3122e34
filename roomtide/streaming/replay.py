"""Replay a stored table through a streaming job in blocks, ordered by arrival time.

This lets a new job backfill history with the same code that later consumes the live topic.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.times import to_micros
from roomtide.sources.endpoints import StreamSource
from roomtide.sources.folders import FolderTable
from roomtide.sources.paths import HadoopPath
from roomtide.streaming.runner import RunConfig
from roomtide.workspace import create_work_folder

StartJob = Callable[[StreamSource, RunConfig], StreamingQuery]


def equal_duration_blocks(df: DataFrame, arrival_col: str, num_blocks: int) -> Column:
    """Assign rows to ``num_blocks`` equal-duration blocks; null arrival times go in the last."""
    arrival_micros = to_micros(arrival_col)
    first, last = df.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    if first is None:
        return F.lit(0)
    return F.coalesce(
        F.floor((arrival_micros - first) / (last - first + 1) * num_blocks),
        F.lit(num_blocks - 1),
    )


def replay_with_restarts(df: DataFrame, block_id: Column, start_job: StartJob) -> None:
    """Replay each block as one micro-batch, restarting the job from its checkpoint each time."""
    folder = create_work_folder(df.sparkSession, "replay")
    for source in _deliver_blocks(df, block_id, folder):
        start_job(
            source, RunConfig(f"{folder}/checkpoint", drain=True)
        ).awaitTermination()


def replay_live(df: DataFrame, block_id: Column, start_job: StartJob) -> None:
    """Replay all blocks through one running query, and stop it once they are processed."""
    folder = create_work_folder(df.sparkSession, "replay")
    deliveries = _deliver_blocks(df, block_id, folder)
    query = start_job(next(deliveries), RunConfig(f"{folder}/checkpoint"))
    try:
        query.processAllAvailable()
        for _ in deliveries:
            continue
        query.processAllAvailable()
    finally:
        query.stop()


def _deliver_blocks(
    df: DataFrame, block_id: Column, folder: str
) -> Iterator[FolderTable]:
    """Move blocks into a file source one at a time, yielding that source after each move."""
    spark = df.sparkSession
    source = FolderTable(spark, f"{folder}/delivered", df.schema)
    source.path.make_folder()
    staging_path = HadoopPath(spark, f"{folder}/waiting")
    df.withColumn("block", block_id).write.partitionBy("block").parquet(
        str(staging_path)
    )
    block_dirs = sorted(
        staging_path.names("block="), key=lambda name: int(name.removeprefix("block="))
    )
    if not block_dirs:
        # Deliver an empty batch so the job still creates its outputs.
        source.append(df)
        yield source
    for name in block_dirs:
        (staging_path / name).move_to(source.path / name)
        yield source
