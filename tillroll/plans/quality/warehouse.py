"""Warehouse checks for duplicate loads, incorrect prices and amounts, and spend split across names or accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.dates import parse_date
from tillroll.learning.namesakes import find_probable_duplicates
from tillroll.operators.bookkeeping import booked_against_priced, repeats_by_day
from tillroll.operators.linking import summarise_linked_accounts
from tillroll.operators.prices import find_price_outliers
from tillroll.operators.spend import totals_split_by_name
from tillroll.sources.tables import read_history, read_table


def _read_all_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    current = read_table(spark, data_dir, "customer_feed")
    snapshots = read_table(spark, data_dir, "customer_snapshots")
    return current.unionByName(snapshots, allowMissingColumns=True)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows priced more than 10x above or below their item's median, which suggests a misplaced decimal point."""
    return find_price_outliers(read_history(spark, data_dir))


def split_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose reported spend is split across several names, with their combined total and latest name."""
    return totals_split_by_name(read_history(spark, data_dir))


def link_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that ever shared an email address, directly or transitively, and sum each group's spend."""
    return summarise_linked_accounts(
        _read_all_customer_rows(spark, data_dir), read_history(spark, data_dir)
    )


def match_similar_customers(
    spark: SparkSession, data_dir: str, least_probability: float = 0.5
) -> DataFrame:
    """Fuzzy-match accounts that probably belong to one person despite misspelled names and different email addresses.

    Matching uses every name and signup date ever recorded for each customer ID. Returns one row per group
    member; see `find_probable_duplicates`.
    """
    customers = (
        _read_all_customer_rows(spark, data_dir)
        .select("customer_id", "customer_name", "signup_date")
        .distinct()
    )
    return find_probable_duplicates(
        customers.withColumn("signup_date", parse_date(col("signup_date"))),
        least_probability,
    )


def days_loaded_repeatedly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order dates whose revenue is overstated by duplicate rows, and flag whether a whole load was repeated."""
    return repeats_by_day(read_history(spark, data_dir))


def booked_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly booked revenue with quantity times price, and flag whether rounding explains the difference."""
    return booked_against_priced(read_history(spark, data_dir))
