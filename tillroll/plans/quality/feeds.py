"""Data quality checks to run on the incoming files before a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.operators import audits
from tillroll.operators.cleaning import check_customers, check_orders
from tillroll.operators.gaps import find_id_gaps
from tillroll.plans.feeds import read_valid_customers, read_valid_orders, read_raw_feeds
from tillroll.schemas import FILE_COLUMNS
from tillroll.sources.tables import read_history, read_table


def _union_history_and_feed(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    return (
        read_history(spark, data_dir)
        .select(column)
        .union(read_table(spark, data_dir, "order_feed").select(column))
    )


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both feeds: nulls, missing-value markers, distinct values and maximum length."""
    orders, customers = (
        audits.profile_columns(raw_df, FILE_COLUMNS[source]).select(
            lit(source).alias("source"), "*"
        )
        for source, raw_df in zip(
            ("orders", "customers"), read_raw_feeds(spark, data_dir), strict=True
        )
    )
    return customers.unionByName(orders)


def reconcile_feed_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming order as new, already loaded, or different from its warehouse version."""
    raw_orders = read_table(spark, data_dir, "order_feed")
    return audits.reconcile_orders(
        check_orders(raw_orders).good, read_history(spark, data_dir), raw_orders
    )


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming orders that will load with no matching customer, per customer ID, with the reason."""
    customers = check_customers(read_table(spark, data_dir, "customer_feed"))
    return audits.find_unmatched_orders(
        read_valid_orders(spark, data_dir),
        customers,
        read_table(spark, data_dir, "customer_snapshots"),
    )


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with no orders in the warehouse or the feed. The load's join drops these customers."""
    buyer_ids = _union_history_and_feed(spark, data_dir, "customer_id")
    return audits.find_customers_without_orders(
        read_table(spark, data_dir, "customer_feed"), buyer_ids
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate customer IDs and the extra rows and spend that their join fan-out would add to a load."""
    return audits.measure_join_fanout(
        read_valid_orders(spark, data_dir), read_valid_customers(spark, data_dir)
    )


def orders_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming orders dated before their customer's signup, which never occurs in valid input."""
    return audits.orders_dated_before_signup(
        read_valid_orders(spark, data_dir), read_valid_customers(spark, data_dir)
    )


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of order IDs missing from both the warehouse and the feed. IDs are expected to be sequential."""
    return find_id_gaps(
        _union_history_and_feed(spark, data_dir, "order_id"), "order_id"
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between order date and arrival for each daily file."""
    return audits.measure_delivery_lag(read_table(spark, data_dir, "order_feed"))


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day's order file is missing, has an unusual row count or has a high reject rate."""
    return audits.detect_delivery_anomalies(
        check_orders(read_table(spark, data_dir, "order_feed"))
    )


def order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders that the source later corrected, with the changes and their revenue impact."""
    return audits.find_corrected_orders(read_valid_orders(spark, data_dir))
