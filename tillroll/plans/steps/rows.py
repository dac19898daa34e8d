"""Jobs that show the output of each table-level transformation of the feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.csv_records import (
    split_records,
    with_fields,
    cast_to_inferred_types,
)
from tillroll.operators.joins import warehouse_rows, with_customers
from tillroll.operators.spend import spend_totals
from tillroll.operators.synthetic import filter_usable_signups
from tillroll.plans.feeds import read_valid_customers, read_valid_orders
from tillroll.schemas import FILE_COLUMNS
from tillroll.sources.csv_files import write_csv
from tillroll.sources.record_files import read_records
from tillroll.sources.stage import new_run_tag
from tillroll.sources.tables import read_history, read_table
from tillroll.sources.workspace import Workspace


def customers_file_with_inferred_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the customer feed through CSV, inferring each column's type from all its values."""
    folder = Workspace(spark, output).path("files/customers")
    columns = ["row_no", *FILE_COLUMNS["customers"]]
    write_csv(read_table(spark, data_dir, "customer_feed").select(*columns), folder)
    return cast_to_inferred_types(
        with_fields(split_records(read_records(spark, folder)), columns).select(
            *columns
        )
    )


def usable_signup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer rows eligible for the signup lookup: those with a non-guest id and a signup date string."""
    return filter_usable_signups(read_table(spark, data_dir, "customer_feed"))


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join valid orders to customers, keeping the feed row number. Duplicate customer ids fan out the order."""
    return with_customers(
        read_valid_orders(spark, data_dir), read_valid_customers(spark, data_dir)
    )


def batch_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine-column warehouse rows that loading the feed would append, without writing them."""
    return warehouse_rows(
        read_valid_orders(spark, data_dir), read_valid_customers(spark, data_dir)
    )


def spend_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and total spend per customer id and name in the warehouse."""
    return spend_totals(read_history(spark, data_dir))


def spend_after_two_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the same feed into a new target twice and return the spend totals, showing how appends double-count."""
    target = Workspace(spark, output).warehouse()
    batch = batch_to_load(spark, data_dir)
    target.append(batch, new_run_tag())
    target.append(batch, new_run_tag())
    return spend_totals(target.read())
