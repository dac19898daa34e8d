"""Approximate reports that accept a small, bounded error to avoid shuffling the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sketches
from tillroll.sources.tables import read_history
from tillroll.sources.workspace import Workspace


def approx_rolling_buyers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save one buyer sketch per day, then estimate daily and rolling 28-day distinct buyers from the sketches alone."""
    daily_sketches = Workspace(spark, output).write(
        "buyer_sketches",
        sketches.build_daily_buyer_sketches(read_history(spark, data_dir)),
    )
    return sketches.estimate_rolling_buyers(daily_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order amount per item, with a rank error of at most 0.1%."""
    return sketches.estimate_amount_quantiles(read_history(spark, data_dir))


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (customers with more than 1 in 2,000 warehouse rows) without a full per-customer count."""
    return sketches.estimate_frequent_customers(read_history(spark, data_dir))
