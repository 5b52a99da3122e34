"""Tables in PostgreSQL or another standard SQL database. Requires the JDBC driver JAR."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from roomtide.sources.endpoints import BatchId

BATCH_LOG_TABLE = "roomtide_batches"
STAGING_ATTEMPTS = 3


class JdbcTable:
    """A database table that is read and written over at most ``connections`` connections.

    A batch with an ID is written exactly once: executors load a staging table, then a single
    transaction copies its rows to the target and records the batch in the batch log table named
    by ``ledger``. If the account cannot create tables, pass ``ledger=None`` for direct inserts,
    which may produce duplicates on retry.
    ``options`` are Spark's JDBC options, such as ``user`` and ``password``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        options: Mapping[str, str] | None = None,
        time_column: str = "timestamp",
        connections: int = 8,
        ledger: str | None = BATCH_LOG_TABLE,
    ) -> None:
        self._spark = spark
        self._url = url
        self._table = table
        self._time_column = time_column
        self._connections = connections
        self._ledger = ledger
        self._options = {
            "preferTimestampNTZ": "true",
            "batchsize": "10000",
            "fetchsize": "10000",
            **(options or {}),
        }

    def exists(self) -> bool:
        """Return whether the table can be queried."""
        return self._can_query(self._table)

    def read(self) -> DataFrame:
        """Read all rows, in parallel over balanced time ranges if the table has timestamps."""
        unpartitioned_df = self._load(self._table)
        if (
            not dict(unpartitioned_df.dtypes)
            .get(self._time_column, "")
            .startswith("timestamp")
        ):
            return unpartitioned_df
        column = f'"{self._time_column}"'
        date_expr = f"CAST({column} AS DATE)"
        rows_per_day = self._load(
            f"(SELECT {date_expr} AS row_day, COUNT(*) AS row_total FROM {self._table}"
            f" WHERE {column} IS NOT NULL GROUP BY {date_expr}) counted"
        ).collect()
        bounds = [
            f"'{bound}'"
            for bound in compute_partition_bounds(rows_per_day, self._connections)
        ]
        if not bounds:
            return unpartitioned_df
        predicates = [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *(
                f"{column} >= {start} AND {column} < {end}"
                for start, end in pairwise(bounds)
            ),
            f"{column} >= {bounds[-1]}",
        ]
        return self._load(self._table, predicates)

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Insert rows, creating the table if it does not exist."""
        if batch is None or self._ledger is None:
            self._insert(rows, self._table)
            return
        self._insert(rows.limit(0), self._table)
        if not self._has(batch):
            self._deliver(
                rows, f"INSERT INTO {self._ledger} VALUES ({self._entry(batch)})"
            )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` in a single transaction."""
        self._insert(rows.limit(0), self._table)
        self._deliver(rows, f"DELETE FROM {self._table}")

    def query(self, statement: str) -> DataFrame:
        """Push a SELECT down to the database, substituting this table's name for ``$table``."""
        return self._load(f"({statement.replace('$table', self._table)}) answer")

    def _deliver(self, rows: DataFrame, pre_insert_sql: str) -> None:
        if not any(
            self._through_staging(rows, pre_insert_sql) for _ in range(STAGING_ATTEMPTS)
        ):
            raise RuntimeError(
                f"a write to {self._table} kept arriving with repeated rows"
            )

    def _through_staging(self, rows: DataFrame, pre_insert_sql: str) -> bool:
        """Stage the rows, then run ``pre_insert_sql`` and insert them in a single transaction."""
        staging_table = f"roomtide_staging_{uuid.uuid4().hex}"
        columns = ", ".join(f'"{name}"' for name in rows.columns)
        try:
            self._insert(rows, staging_table)
            # If an executor is lost just after a task commits, the retry inserts duplicates.
            count_row = self._load(
                f"(SELECT COUNT(*) AS row_total FROM {staging_table}) counted"
            ).first()
            if count_row[0] != rows.count():
                return False
            with self._transaction() as statement:
                statement.execute(pre_insert_sql)
                statement.execute(
                    f"INSERT INTO {self._table} ({columns}) SELECT {columns} FROM {staging_table}"
                )
            return True
        finally:
            if self._can_query(staging_table):
                with self._transaction() as statement:
                    statement.execute(f"DROP TABLE {staging_table}")

    def _has(self, batch: BatchId) -> bool:
        if not self._can_query(self._ledger):
            self._create_ledger()
        subquery = f"(SELECT entry FROM {self._ledger} WHERE entry = {self._entry(batch)}) noted"
        return not self._load(subquery).isEmpty()

    def _create_ledger(self) -> None:
        try:
            with self._transaction() as statement:
                statement.execute(
                    f"CREATE TABLE {self._ledger} (entry VARCHAR(500) PRIMARY KEY)"
                )
        except Py4JJavaError:
            # A concurrent job may have created the table first.
            if not self._can_query(self._ledger):
                raise

    def _entry(self, batch: BatchId) -> str:
        return "'" + f"{self._table} {batch}".replace("'", "''") + "'"

    def _can_query(self, table: str) -> bool:
        try:
            self._load(table)
        except (Py4JJavaError, PySparkException):
            # Open a connection so that an unavailable database raises instead of returning False.
            with self._transaction():
                return False
        return True

    def _load(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        return self._spark.read.jdbc(
            self._url, table, predicates=predicates, properties=self._options
        )

    def _insert(self, rows: DataFrame, table: str) -> None:
        # Spark's numPartitions option would also reduce the parallelism of upstream work.
        rows.repartition(self._connections).write.jdbc(
            self._url, table, "append", self._options
        )

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def compute_partition_bounds(
    rows_per_day: Sequence[tuple[date, int]], num_partitions: int
) -> list[datetime]:
    """Compute timestamp bounds for balanced partitions, assuming uniform rows within each day.

    A fixed stride between the minimum and maximum timestamp is prone to skew: a single clock
    reset to the year 2000 would put all valid rows in the last partition.
    """
    total_rows = sum(count for _, count in rows_per_day)
    target_ranks = [total_rows * i / num_partitions for i in range(1, num_partitions)]
    bounds, cumulative_rows = set(), 0
    for day, count in sorted(rows_per_day):
        for rank in target_ranks:
            if cumulative_rows <= rank < cumulative_rows + count:
                bound = datetime.combine(day, time.min) + timedelta(
                    days=(rank - cumulative_rows) / count
                )
                bounds.add(bound.replace(microsecond=0))
        cumulative_rows += count
    return sorted(bounds)
