"""Assertions that compare results with expected rows or reference SQL, ignoring row order."""

import math

import duckdb

from roomtide.plans.statements import load_plain_sql

TABLES = (
    "sensor_raw",
    "sensor_cleaned",
    "readings",
    "logger_rows",
    "legacy_readings",
    "legacy_averages",
    "legacy_alerts",
    "sensor_register",
)

SPARK_TYPES = {
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect_with_tables(data_dir):
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def assert_matches_plain_sql(result, query_name, data_dir):
    with connect_with_tables(data_dir) as connection:
        cursor = connection.execute(load_plain_sql(query_name))
        columns = [(column[0], str(column[1])) for column in cursor.description]
        expected = cursor.fetchall()
    assert result.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    assert_same_rows(result, expected)


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows in any order, with a tolerance for floats.

    Either input may be a DataFrame or a list of tuples. Duplicate counts must match.
    """
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _to_tuples(rows):
    return [
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    ]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [f"{value + 0.0:.5e}" for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
