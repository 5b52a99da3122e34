"""Test helpers for running streaming jobs with controlled input."""

from roomtide.schemas import MESSAGE_SCHEMA, to_ddl
from roomtide.sources.folders import FolderTable, FolderTopic
from roomtide.streaming.runner import RunConfig
from tests.samples import make_envelopes, make_df


class StreamHarness:
    """Manages an appendable test source, one checkpoint and output sinks in a shared directory."""

    def __init__(self, spark, folder, fields=MESSAGE_SCHEMA):
        self.spark = spark
        self.folder = folder
        self.fields = fields
        self.source = FolderTable(spark, folder / "source", to_ddl(fields))
        self.checkpoint = str(folder / "checkpoint")
        self.sent = 0

    def add(self, rows):
        self.source.append(make_df(self.spark, rows, self.fields).coalesce(1))

    def send(self, payloads, arrival_times=None):
        self.add(make_envelopes(payloads, self.sent, arrival_times))
        self.sent += len(payloads)

    def drain(self, start_job, *args, start="earliest", **kwargs):
        run_config = RunConfig(self.checkpoint, drain=True, start=start)
        start_job(self.source, run_config, *args, **kwargs).awaitTermination()

    def topic(self, name):
        return FolderTopic(self.spark, self.folder / f"{name}-topic")

    def table(self, name):
        return FolderTable(self.spark, self.folder / f"{name}-table")


class FailOnceSink:
    """A sink whose first write fails."""

    def __init__(self, sink):
        self.sink, self.failed = sink, False

    def append(self, df, batch=None):
        if not self.failed:
            self.failed = True
            raise RuntimeError("simulated crash")
        self.sink.append(df, batch)
