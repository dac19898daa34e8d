"""Helpers for comparing DataFrames with expected rows and DuckDB reference results."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.statements import load_job_sql
from tillroll.schemas import TABLES
from tillroll.sources.tables import table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def to_multiset(rows) -> Counter:
    """Return rows as a multiset for order-independent comparison, rounding doubles to 11 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def run_reference_sql(
    job: Callable, data_dir: str
) -> tuple[list[tuple[str, str]], Counter]:
    """Run a job's reference SQL in DuckDB and return its schema (using Spark type names) and rows."""
    cursor = connect_duckdb(data_dir).execute(load_job_sql(job))
    dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in cursor.description
    ]
    return dtypes, to_multiset(cursor.fetchall())


def assert_matches_reference_sql(
    result_df: DataFrame, job: Callable, data_dir: str
) -> None:
    assert (result_df.dtypes, to_multiset(result_df)) == run_reference_sql(
        job, data_dir
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
