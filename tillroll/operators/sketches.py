"""Approximate aggregates from bounded-size sketches, which merge without shuffling the underlying rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tillroll.functions.numbers import from_cents

# 2**14 registers give a standard error of 0.8% using at most 16 KB per day.
BUYER_SKETCH_BITS = 14
# A KLL sketch is exact up to this many values; beyond that, its rank error is about 0.03%.
QUANTILE_SKETCH_SIZE = 8192
_MERGE_GROUPS = 64


def _merge_group_id() -> Column:
    """Return the grouping key for a two-stage merge, so no task receives a sketch from every input partition."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def build_daily_buyer_sketches(warehouse_df: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of buyers per `order_date`."""
    dated_df = warehouse_df.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
    return dated_df.groupBy("order_date").agg(
        hll_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias("buyers")
    )


def estimate_buyers_between(
    sketches_df: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct buyers from `start_date` to `end_date`, inclusive."""
    in_range_df = sketches_df.filter(col("order_date").between(start_date, end_date))
    return in_range_df.agg(hll_sketch_estimate(hll_union_agg("buyers"))).first()[0]


def estimate_rolling_buyers(sketches_df: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct buyers for each date with a sketch, and for the `window_days` days ending on that date."""
    day_offset = explode(sequence(lit(0), lit(window_days - 1))).alias("ahead")
    daily_estimate = when(col("ahead") == 0, hll_sketch_estimate("buyers"))
    return (
        sketches_df.select("*", day_offset)
        .groupBy(date_add("order_date", "ahead").alias("order_date"))
        .agg(
            F.max(daily_estimate).alias("buyers_1d"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias(
                f"buyers_{window_days}d"
            ),
        )
        .filter("buyers_1d IS NOT NULL")
    )


def estimate_amount_quantiles(warehouse_df: DataFrame) -> DataFrame:
    """Return each item's count of non-null order amounts and their approximate p50, p90 and p99 (observed values)."""
    percentiles = (50, 90, 99)
    ranks_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    per_item_df = (
        warehouse_df.filter("order_amount IS NOT NULL")
        .select(
            "item",
            (col("order_amount") * 100).cast("bigint").alias("cents"),
            _merge_group_id(),
        )
        .groupBy("item", "merge_group")
        .agg(
            count("*").alias("n"),
            expr(f"kll_sketch_agg_bigint(cents, {QUANTILE_SKETCH_SIZE})").alias(
                "sketch"
            ),
        )
        .groupBy("item")
        .agg(
            F.sum("n").alias("n_amounts"),
            expr(f"kll_merge_agg_bigint(sketch, {QUANTILE_SKETCH_SIZE})").alias(
                "sketch"
            ),
        )
        .withColumn(
            "cents", expr(f"kll_sketch_get_quantile_bigint(sketch, array({ranks_sql}))")
        )
    )
    quantile_cols = (
        from_cents(col("cents")[index]).alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return per_item_df.select("item", "n_amounts", *quantile_cols)


def estimate_frequent_customers(
    warehouse_df: DataFrame, inverse_support: int = 2_000
) -> DataFrame:
    """Return the heavy hitters, ids in more than 1 / `inverse_support` of the rows, with `est_rows`.

    Ids below half that threshold are never returned. A frequent-items sketch with 12 * `inverse_support` counters
    has an error under a quarter of the threshold, so a cutoff at three quarters of it gives both guarantees.
    """
    n_counters = 12 * inverse_support
    partial_df = (
        warehouse_df.filter("customer_id IS NOT NULL")
        .select("customer_id", _merge_group_id())
        .groupBy("merge_group")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(customer_id, {n_counters})").alias("sketch"),
        )
    )
    top_customers = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {2 * inverse_support})"
    )
    # Group by a constant so that empty input produces no group; combining zero sketches would fail.
    merged_df = partial_df.groupBy(lit(True).alias("all")).agg(
        F.sum("n").alias("n"), top_customers.alias("leaders")
    )
    return (
        merged_df.select("n", inline("leaders"))
        .filter(col("count") * 4 * inverse_support > col("n") * 3)
        .select(col("item").alias("customer_id"), col("count").alias("est_rows"))
    )
