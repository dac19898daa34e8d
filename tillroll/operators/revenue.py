"""Revenue by day, month and item. Distinct buyer counts are exact; rows are pre-aggregated per buyer map-side."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    lag,
    lit,
    row_number,
    unix_date,
)

from tillroll.functions.dates import month_start
from tillroll.functions.numbers import total, sum_or_zero
from tillroll.operators.calendars import fill_calendar_gaps
from tillroll.schemas import TOTAL

_MONTH_AND_ITEM = ["order_month", "item"]
# Indexed by the grouping id of a cube over those two columns.
_GRAINS = ["month_item", "month", "item", "all"]


def revenue_by_day(warehouse_df: DataFrame) -> DataFrame:
    """Return orders, buyers and revenue per calendar day, with 7-day rolling and cumulative revenue."""
    dated_df = warehouse_df.filter("order_date IS NOT NULL")
    per_buyer_df = dated_df.groupBy("order_date", "customer_id").agg(
        count("*").alias("n"), total("order_amount").alias("spend")
    )
    daily_df = per_buyer_df.groupBy("order_date").agg(
        F.sum("n").alias("n_orders"),
        count("customer_id").alias("n_buyers"),
        sum_or_zero("spend").alias("revenue"),
    )
    # An unpartitioned window is safe: there is one row per calendar day, however large the warehouse is.
    date_window = Window.orderBy("order_date")
    return fill_calendar_gaps(daily_df, "order_date", "DAY").withColumns(
        {
            "revenue_7d": F.sum("revenue")
            .over(date_window.rowsBetween(-6, 0))
            .cast(TOTAL),
            "revenue_to_date": F.sum("revenue")
            .over(date_window.rowsBetween(Window.unboundedPreceding, 0))
            .cast(TOTAL),
        }
    )


def _count_buyers_by_grain(orders_df: DataFrame) -> DataFrame:
    """Return `<grain>_buyers` per month and item. Each buyer is counted once per group, so the counts are additive."""

    def is_first_in_group(*group_cols: str) -> Column:
        order_cols = [name for name in _MONTH_AND_ITEM if name not in group_cols]
        return (
            row_number().over(
                Window.partitionBy("customer_id", *group_cols).orderBy(*order_cols)
            )
            == 1
        )

    buyer_flags = {
        "month_buyers": is_first_in_group("order_month"),
        "item_buyers": is_first_in_group("item"),
        "all_buyers": is_first_in_group(),
    }
    # Deduplicating limits skew: each buyer has at most one row per month and item.
    purchases_df = (
        orders_df.filter("customer_id IS NOT NULL")
        .select(*_MONTH_AND_ITEM, "customer_id")
        .distinct()
    )
    # The rows are cheap to shuffle but expensive to sort, so fix the partition count to prevent AQE coalescing.
    n_partitions = int(orders_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        purchases_df.repartition(n_partitions, "customer_id")
        .withColumns(buyer_flags)
        .groupBy(*_MONTH_AND_ITEM)
        .agg(
            count("*").alias("month_item_buyers"),
            *(count_if(name).alias(name) for name in buyer_flags),
        )
    )


def revenue_by_month_and_item(warehouse_df: DataFrame) -> DataFrame:
    """Return orders, units, revenue and buyers at each `grain`: month and item, month, item, and grand total.

    Sums and buyer counts are aggregated separately before the cube, so no task holds sums for every buyer.
    """
    orders_df = warehouse_df.withColumn("order_month", month_start(col("order_date")))
    totals_df = orders_df.groupBy(*_MONTH_AND_ITEM).agg(
        count("*").alias("n_orders"),
        F.sum("quantity").alias("units"),
        total("order_amount").alias("revenue"),
    )
    # A cube of empty input has no rows, so a placeholder forces a grand total. Its other groups are filtered out.
    placeholder_df = warehouse_df.sparkSession.range(1).select(lit(0).alias("n_orders"))
    grain_index = grouping_id().cast("int")
    buyer_count = array(*(f"{grain}_buyers" for grain in _GRAINS))[grain_index]
    return (
        totals_df.unionByName(
            _count_buyers_by_grain(orders_df), allowMissingColumns=True
        )
        .unionByName(placeholder_df, allowMissingColumns=True)
        .cube(*_MONTH_AND_ITEM)
        .agg(
            lit(_GRAINS)[grain_index].alias("grain"),
            F.sum("n_orders").alias("n_orders"),
            F.sum("units").alias("units"),
            total("revenue").alias("revenue"),
            coalesce(F.sum(buyer_count), lit(0)).alias("n_buyers"),
        )
        .filter("n_orders > 0 OR grain = 'all'")
        .select("grain", *_MONTH_AND_ITEM, "n_orders", "units", "revenue", "n_buyers")
    )


def spend_by_customer_and_day(warehouse_df: DataFrame) -> DataFrame:
    """Aggregate `day_spend` and `n_rows` to one row per customer and order date."""
    dated_df = warehouse_df.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
    return dated_df.groupBy("customer_id", "order_date").agg(
        sum_or_zero("order_amount").alias("day_spend"), count("*").alias("n_rows")
    )


def compute_running_spend(warehouse_df: DataFrame) -> DataFrame:
    """Return each customer's daily, 90-day rolling and cumulative spend, with days since the previous order date."""
    customer_window = Window.partitionBy("customer_id").orderBy("day_number")
    daily_df = spend_by_customer_and_day(warehouse_df).withColumn(
        "day_number", unix_date("order_date")
    )
    return daily_df.select(
        "customer_id",
        "order_date",
        "day_spend",
        F.sum("day_spend")
        .over(customer_window.rangeBetween(-89, 0))
        .cast(TOTAL)
        .alias("spend_90d"),
        F.sum("day_spend")
        .over(customer_window.rowsBetween(Window.unboundedPreceding, 0))
        .cast(TOTAL)
        .alias("spend_to_date"),
        (col("day_number") - lag("day_number").over(customer_window)).alias(
            "days_since_previous"
        ),
    )
