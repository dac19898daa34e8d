"""Top-down forecasting of weekly demand per item.

An item's recent demand is mostly noise, while its share of total demand changes slowly. Level and trend are
therefore estimated across all items, then allocated in proportion to each item's exponentially weighted history.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    exp,
    floor,
    greatest,
    lit,
    log,
    posexplode,
    when,
)

from tillroll.sources.folders import materialise

FORECAST_HORIZON_WEEKS = 4
MAX_WEEKLY_GROWTH = 1.02
_LEVEL_WEEKS = 4
_TREND_WEEKS = 13
_SHARE_HALF_LIFE_WEEKS = 26
# Demand is skewed, so its median, which minimises absolute error, is about this many orders below its mean.
_MEDIAN_SHORTFALL = 1 / 3


def aggregate_weekly_demand(warehouse_df: DataFrame, start_date: date) -> DataFrame:
    """Aggregate orders and units by item and `week` (0 at `start_date`), excluding duplicate rows and returns."""
    sales_df = warehouse_df.filter(
        "item IS NOT NULL AND order_date IS NOT NULL AND quantity > 0"
    )
    week = floor(datediff("order_date", lit(start_date)) / 7)
    return (
        sales_df.filter(week < FORECAST_HORIZON_WEEKS)
        .distinct()
        .groupBy("item", week.alias("week"))
        .agg(
            count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum(log("quantity")).alias("log_units"),
        )
    )


def forecast_demand(
    demand_df: DataFrame, start_date: date, max_weekly_growth: float = MAX_WEEKLY_GROWTH
) -> DataFrame:
    """Forecast weekly demand from `start_date` for each item with prior demand.

    Return `forecast_units`, `baseline_units` and `actual_units` per item and week. The baseline is the item's average
    over the last four weeks. The overall trend is extrapolated, capped at a factor of `max_weekly_growth` up or down.
    """
    week = col("week")
    decay = when(week < 0, F.pow(0.5, -week / _SHARE_HALF_LIFE_WEEKS))

    def sum_over_weeks(column: str, first_week: int, last_week: int):
        return F.sum(
            when(week.between(first_week, last_week), col(column)).otherwise(0)
        )

    # Use the geometric mean so that a single bulk order does not skew an item's typical quantity.
    typical_quantity = exp(
        F.sum(when(week < 0, col("log_units"))) / F.sum(when(week < 0, col("orders")))
    )
    item_stats_df = demand_df.groupBy("item").agg(
        typical_quantity.alias("usual_quantity"),
        (F.sum(decay * col("orders")) * typical_quantity).alias("weight"),
        (sum_over_weeks("units", -_LEVEL_WEEKS, -1) / _LEVEL_WEEKS).alias(
            "baseline_units"
        ),
        sum_over_weeks("orders", -_TREND_WEEKS, -1).alias("recent_orders"),
        sum_over_weeks("orders", -2 * _TREND_WEEKS, -_TREND_WEEKS - 1).alias(
            "older_orders"
        ),
        array(
            *(
                sum_over_weeks("units", offset, offset)
                for offset in range(FORECAST_HORIZON_WEEKS)
            )
        ).alias("actuals"),
    )
    items_df = materialise(item_stats_df.filter("weight IS NOT NULL"), "demand")
    totals = items_df.agg(
        *(
            F.sum(name)
            for name in ("weight", "baseline_units", "recent_orders", "older_orders")
        )
    ).first()
    total_weight, level, recent_orders, older_orders = (value or 0 for value in totals)
    growth = (
        (recent_orders / older_orders) ** (1 / _TREND_WEEKS)
        if recent_orders and older_orders
        else 1.0
    )
    growth = min(max(growth, 1 / max_weekly_growth), max_weekly_growth)

    weeks_since_level = col("ahead") + (_LEVEL_WEEKS + 1) / 2
    expected_units = (
        col("weight") / (total_weight or 1.0) * level * F.pow(growth, weeks_since_level)
    )
    median_units = greatest(
        expected_units - col("usual_quantity") * _MEDIAN_SHORTFALL, lit(0.0)
    )
    return items_df.select(
        "*", posexplode("actuals").alias("ahead", "actual_units")
    ).select(
        "item",
        date_add(lit(start_date), col("ahead") * 7).alias("week_start"),
        F.round(median_units, 3).alias("forecast_units"),
        "baseline_units",
        "actual_units",
    )
