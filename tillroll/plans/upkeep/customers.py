"""Track customer changes across snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.operators.cleaning import check_customers
from tillroll.operators.customer_history import (
    CURRENT_CUSTOMERS_SCHEMA,
    collect_delivery_dates,
    get_delivery_periods,
    diff_customer_files,
    merge_customer_file,
    versions,
)
from tillroll.plans.feeds import read_valid_customers
from tillroll.sources.stage import new_run_tag
from tillroll.sources.tables import read_table
from tillroll.sources.workspace import Workspace


def upsert_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the customer snapshots in date order, then the current file, into a table with one row per id.

    Each snapshot is merged only once. The current file is merged on every run, which is idempotent if it is unchanged.
    """
    snapshots = read_table(spark, data_dir, "customer_snapshots")
    current = read_valid_customers(spark, data_dir)
    valid_snapshots = check_customers(snapshots).good
    table = Workspace(spark, output).table("customers", CURRENT_CUSTOMERS_SCHEMA)
    for delivery_date in collect_delivery_dates(snapshots):
        table.replace(
            merge_customer_file(
                table.read(),
                valid_snapshots.filter(col("delivered_on") == delivery_date),
                delivery_date,
            ),
            delivery_date.isoformat(),
        )
    table.replace(merge_customer_file(table.read(), current, None), new_run_tag())
    return table.read()


def customer_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's name, email and signup date, with validity periods."""
    snapshots = read_table(spark, data_dir, "customer_snapshots")
    history = versions(check_customers(snapshots).good, get_delivery_periods(snapshots))
    return Workspace(spark, output).write("customer_versions", history)


def customer_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers added, removed or changed between the latest snapshot and the current file."""
    snapshots = read_table(spark, data_dir, "customer_snapshots")
    latest_date = snapshots.agg(F.max("delivered_on")).first()[0]
    previous = check_customers(
        snapshots.filter(col("delivered_on") == lit(latest_date))
    ).good
    return diff_customer_files(previous, read_valid_customers(spark, data_dir))
