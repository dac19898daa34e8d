"""Reports on customer spend, order frequency and retention."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import buyers, spend
from tillroll.operators.cleaning import check_orders
from tillroll.operators.revenue import compute_running_spend
from tillroll.plans.feeds import read_valid_customers
from tillroll.plans.loading.daily import REPORT
from tillroll.sources.tables import read_history, read_table
from tillroll.sources.workspace import Workspace


def top_customers_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top ten customers by spend, replacing the previous report.

    A missing or unreadable table fails before the previous report is modified; an empty table gives an empty report.
    """
    return Workspace(spark, output).publish(
        REPORT, spend.top_customers(read_history(spark, data_dir))
    )


def rank_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by total spend, in descending order."""
    return spend.ranked_customers(read_history(spark, data_dir))


def monthly_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten customers by spend, with their share of that month's revenue."""
    return spend.top_customers_by_month(read_history(spark, data_dir))


def top_customers_after_each_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily report, returning the top ten customers as of each feed delivery."""
    raw_orders = read_table(spark, data_dir, "order_feed")
    daily_spend = spend.spend_totals_of_load(
        check_orders(raw_orders).good,
        read_valid_customers(spark, data_dir),
        by=["delivered_on"],
    )
    return spend.top_customers_by_delivery(
        spend.spend_totals(read_history(spark, data_dir)), daily_spend, raw_orders
    )


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Pareto (ABC) analysis of customer spend: cumulative revenue shares, with tier cutoffs at 80% and 95%."""
    return spend.spend_tiers(read_history(spark, data_dir))


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's daily, rolling 90-day and cumulative spend, with the days since their previous order."""
    return compute_running_spend(read_history(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on how recently, how often and how much they buy."""
    return buyers.with_rfm_scores(
        buyers.compute_rfm_metrics(read_history(spark, data_dir))
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active customer count and spend of each monthly signup cohort in each subsequent month."""
    return buyers.compute_cohort_retention(read_history(spark, data_dir))


def monthly_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed buyers per month."""
    return buyers.compute_monthly_buyer_lifecycle(read_history(spark, data_dir))
