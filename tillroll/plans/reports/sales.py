"""Sales reports by item and time period."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.baskets import find_frequent_item_pairs
from tillroll.operators.revenue import revenue_by_day, revenue_by_month_and_item
from tillroll.sources.tables import read_history


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and buyers for every calendar day, with a rolling seven-day total and a running total."""
    return revenue_by_day(read_history(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and distinct buyers by item and month, with subtotals for each and a grand total."""
    return revenue_by_month_and_item(read_history(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that occur in at least three baskets (same customer and day), with their lift."""
    return find_frequent_item_pairs(read_history(spark, data_dir))
