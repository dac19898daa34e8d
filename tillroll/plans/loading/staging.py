"""Populate and purge the staging area. A delivery's run tag is its date at midnight, such as `20250331T000000`."""

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit

from tillroll.functions.dates import format_run_tag
from tillroll.schemas import FILE_COLUMNS, TEXT
from tillroll.session import run_concurrently
from tillroll.sources.stage import RUN_TAG, Stage
from tillroll.sources.tables import read_table
from tillroll.sources.workspace import Workspace

# Default run tag for the current customers file when no earlier one has been staged.
CURRENT_FILE_TAG = "20250331T000000"
_DELIVERY_TABLES = {"customers": "customer_snapshots", "orders": "order_feed"}


def _stage_deliveries(spark: SparkSession, data_dir: str, output: str | None) -> Stage:
    def read_tagged(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return df.withColumn(RUN_TAG, format_run_tag(col("delivered_on"))).drop(
            "delivered_on"
        )

    stage = Workspace(spark, output).stage()
    run_concurrently(
        spark,
        *(
            partial(stage.put_many, source, read_tagged(table))
            for source, table in _DELIVERY_TABLES.items()
        )
    )
    return stage


def _aggregate_per_run(stage: Stage, source: str, *aggs: Column) -> DataFrame:
    run_stats = (
        stage.read_all(source).groupBy(RUN_TAG).agg(count("*").alias("n_rows"), *aggs)
    )
    return run_stats.select(lit(source).alias("source"), "*")


def stage_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage every delivery, then overwrite the latest customer snapshot with the current customers file.

    Returns the row count, null field count and total string length per source and run.
    """
    current_customers = read_table(spark, data_dir, "customer_feed")
    stage = _stage_deliveries(spark, data_dir, output)
    stage.put(
        "customers",
        max(stage.tags("customers"), default=CURRENT_FILE_TAG),
        current_customers,
    )

    def profile_source(source: str) -> DataFrame:
        schema = stage.read_all(source).schema
        columns = FILE_COLUMNS[source]
        null_count = reduce(
            operator.add, (count_if(col(name).isNull()) for name in columns)
        )
        string_columns = [name for name in columns if schema[name].dataType == TEXT]
        char_count = reduce(
            operator.add,
            (F.sum(coalesce(length(name), lit(0))) for name in string_columns),
        )
        return _aggregate_per_run(
            stage,
            source,
            null_count.alias("null_fields"),
            char_count.alias("text_chars"),
        )

    return profile_source("customers").unionByName(profile_source("orders"))


def purge_staged_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage every delivery, purge the run of the latest customers file and summarise what remains per source and run.

    Purging an already purged run, an unknown run or `None` is a no-op, so it is safe to use as a cleanup step.
    """
    stage = _stage_deliveries(spark, data_dir, output)
    latest_tag = max(stage.tags("customers"), default=None)
    for run_tag in (latest_tag, latest_tag, "none", None):
        stage.purge(run_tag)
    row_range = F.min("row_no").alias("first_row_no"), F.max("row_no").alias(
        "last_row_no"
    )
    return _aggregate_per_run(stage, "customers", *row_range).unionByName(
        _aggregate_per_run(stage, "orders", *row_range)
    )
