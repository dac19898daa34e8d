"""Shared helpers for reading and cleaning the input feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import check_customers, check_orders
from tillroll.session import run_concurrently
from tillroll.sources.tables import read_table
from tillroll.sources.workspace import Workspace


def read_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, valid rows of `order_feed`."""
    return check_orders(read_table(spark, data_dir, "order_feed")).good


def read_valid_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, valid rows of `customer_feed`."""
    return check_customers(read_table(spark, data_dir, "customer_feed")).good


def clean_for_load(
    workspace: Workspace, run_tag: str, orders: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate raw orders and customers, quarantine the invalid rows and return the valid rows of each."""
    checked_orders = check_orders(orders)
    checked_customers = check_customers(customers)
    run_concurrently(
        workspace.spark,
        lambda: workspace.set_aside("orders", run_tag, checked_orders.bad),
        lambda: workspace.set_aside("customers", run_tag, checked_customers.bad),
    )
    return checked_orders.good, checked_customers.good


def read_raw_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read `order_feed` and `customer_feed` without cleaning or validation."""
    return read_table(spark, data_dir, "order_feed"), read_table(
        spark, data_dir, "customer_feed"
    )
