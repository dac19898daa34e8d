"""Exact median prices and price outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillroll.operators.joins import join_to_aggregate
from tillroll.operators.ranking import with_running_totals

OUTLIER_FACTOR = 10


def compute_median_prices(prices_df: DataFrame) -> DataFrame:
    """Return the exact lower median of `unit_price` for each item.

    Rows are counted per price first, and the cumulative counts are computed over range partitions, so no
    single task holds all the prices of a best-selling item.
    """
    histogram_df = prices_df.groupBy("item", "unit_price").agg(count("*").alias("n"))
    cumulative_df = with_running_totals(
        histogram_df, [col("unit_price")], {"up_to": col("n")}, within=["item"]
    )
    item_counts_df = cumulative_df.groupBy("item").agg(F.sum("n").alias("n_prices"))
    upper_half_df = join_to_aggregate(
        cumulative_df, item_counts_df, "item", "inner"
    ).filter("2 * up_to >= n_prices")
    return upper_half_df.groupBy("item").agg(F.min("unit_price").alias("median_price"))


def find_price_outliers(
    warehouse_df: DataFrame, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Return rows priced more than `factor` times above or below their item's median, if that median is positive."""
    prices_df = warehouse_df.filter("item IS NOT NULL AND unit_price IS NOT NULL")
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        join_to_aggregate(
            prices_df,
            compute_median_prices(prices_df).filter(median > 0),
            "item",
            "inner",
        )
        .select(
            "order_id",
            "order_date",
            "item",
            price,
            median,
            direction.alias("direction"),
        )
        .filter("direction IS NOT NULL")
    )
