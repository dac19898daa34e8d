"""Skew-aware joins between orders and customers, and helpers that deduplicate one side first.

One customer, such as a house account, may place a third of all orders. Where only totals are needed,
callers aggregate before they join. Where every row is needed, these joins keep a plan shape that lets
adaptive query execution (AQE) split the hot key across tasks. Customers never get a broadcast hint: Spark
broadcasts them when runtime statistics show they are small enough, and shuffles otherwise.

AQE detects skew from a join's input size and cannot split the right side of a left join. Ids that are heavily
duplicated in the customers file are therefore joined separately, in tiles with a bounded number of row pairs.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    rand,
    shiftright,
    struct,
    when,
)

from tillroll.operators.control import materialise_with_metrics
from tillroll.schemas import WAREHOUSE
from tillroll.sources.folders import materialise

# A million 64-bit keys take about 50 MB as a hash table.
MOST_BROADCAST_KEYS = 1_000_000

# A key with more right-side rows than this threshold is joined in tiles of about PAIRS_PER_TILE row pairs.
SKEW_MATCH_THRESHOLD = 100
PAIRS_PER_TILE = 1_000_000
_MAX_TILE_TASKS = 100_000

_CUSTOMER_COLUMNS = ("customer_id", "customer_name", "signup_date")


def join_to_aggregate(
    rows: DataFrame,
    aggregate_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to one that was just aggregated by the join key.

    Spark would reuse the aggregate's partitioning for the join, but it only splits skewed partitions
    when both sides come directly from a shuffle. Rebalancing the small side re-enables skew handling.
    """
    return rows.join(aggregate_df.hint("rebalance"), on, how)


def broadcast_if_small(keys: DataFrame, n_keys: int) -> DataFrame:
    """Add a broadcast hint to `keys` if their count, `n_keys`, is at most `MOST_BROADCAST_KEYS`."""
    return broadcast(keys) if n_keys <= MOST_BROADCAST_KEYS else keys


def _pick_per_key(
    rows: DataFrame, keys: Sequence[str], agg_func, order: str
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_func(struct(*value_cols), order).alias("picked")
    )
    return deduplicated_df.select(
        *(name if name in keys else f"picked.{name}" for name in rows.columns)
    )


def last_per_key(rows: DataFrame, *keys: str, order: str = "row_no") -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order`. Aggregates map-side before the shuffle."""
    return _pick_per_key(rows, keys, max_by, order)


def first_per_key(rows: DataFrame, *keys: str, order: str = "row_no") -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the lowest `order`. Aggregates map-side before the shuffle."""
    return _pick_per_key(rows, keys, min_by, order)


def get_latest_customers(customers: DataFrame) -> DataFrame:
    """Return the last row in the file for each customer id. Rows with a null id are dropped."""
    return last_per_key(customers.filter("customer_id IS NOT NULL"), "customer_id")


def _fragment_replicate_join(
    left_df: DataFrame, right_df: DataFrame, match_counts_df: DataFrame, key: str
) -> DataFrame:
    """Run a fragment-and-replicate inner join, given each key's right-side row count in `_matches`.

    Each key gets a grid of tiles. Both sides are split into fragments, and each fragment is replicated to
    every tile in its grid row or column.
    """
    # A random salt spreads even identical rows. Materialise it, or a retried task would generate different values.
    left_df, right_df = (
        materialise(df.withColumn("_lot", rand()), "heavy-rows")
        for df in (left_df, right_df)
    )
    n_grid_cols = ceil(col("_matches") / isqrt(PAIRS_PER_TILE))
    n_grid_rows = ceil(col("count") * (col("_matches") / n_grid_cols) / PAIRS_PER_TILE)
    grids_df = (
        left_df.groupBy(key)
        .count()
        .join(match_counts_df, key)
        .select(key, n_grid_rows.alias("_rows"), n_grid_cols.alias("_columns"))
    )
    grids_df, metrics = materialise_with_metrics(
        grids_df, "grids", keys=count("*"), tiles=expr("sum(_rows * _columns)")
    )
    tile_keys = [key, "_row", "_column"]

    def assign_tiles(df: DataFrame, split_axis: str, replica_axis: str) -> DataFrame:
        tiled_df = df.join(broadcast_if_small(grids_df, metrics["keys"]), key)
        tiled_df = tiled_df.selectExpr(
            "*",
            f"floor(_lot * {split_axis}s) {split_axis}",
            f"explode(sequence(0, {replica_axis}s - 1)) {replica_axis}",
        )
        # A tile's input is small but its output is large, so set the partition count explicitly.
        return tiled_df.drop("_lot", "_rows", "_columns").repartition(
            min(metrics["tiles"] + 1, _MAX_TILE_TASKS), *tile_keys
        )

    return (
        assign_tiles(left_df, "_row", "_column")
        .join(assign_tiles(right_df, "_column", "_row").hint("merge"), tile_keys)
        .drop(*tile_keys[1:])
    )


def skew_aware_left_join(
    left_df: DataFrame, right_df: DataFrame, key: str
) -> DataFrame:
    """Left join on `key`, spreading keys that are skewed on the right side across tasks.

    The right side's keys are counted eagerly. If none is skewed, this is a plain left join.
    """
    match_counts_df = (
        right_df.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("_matches"))
    )
    is_skewed = col("_matches") > SKEW_MATCH_THRESHOLD
    if not (n_skewed := match_counts_df.agg(count_if(is_skewed)).first()[0]):
        return left_df.join(right_df, key, "left")
    match_counts_df = materialise(match_counts_df.filter(is_skewed), "heavy-keys")
    skewed_keys_df = broadcast_if_small(match_counts_df.select(key), n_skewed)
    unskewed_df = left_df.join(skewed_keys_df, key, "left_anti").join(
        right_df.join(skewed_keys_df, key, "left_anti"), key, "left"
    )
    skewed_df = _fragment_replicate_join(
        left_df.join(skewed_keys_df, key, "left_semi"),
        right_df.join(skewed_keys_df, key, "left_semi"),
        match_counts_df,
        key,
    )
    return unskewed_df.unionByName(skewed_df)


def with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Pair each order with every customer row of its id; without one it stays once, with null name and signup date."""
    return skew_aware_left_join(
        orders, customers.select(*_CUSTOMER_COLUMNS), "customer_id"
    )


def with_current_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the name and signup date from each customer's latest row, so the join never duplicates an order."""
    latest_df = get_latest_customers(customers.select("row_no", *_CUSTOMER_COLUMNS))
    return join_to_aggregate(orders, latest_df.drop("row_no"), "customer_id")


def warehouse_rows(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join cleaned orders and customers, and select the nine columns of the warehouse schema."""
    return with_customers(orders, customers).select(*WAREHOUSE.names)


def mask_erased_customers(rows: DataFrame, erased_ids_df: DataFrame) -> DataFrame:
    """Set the name and signup date to null for the customers in `erased_ids_df`."""
    flagged_df = rows.join(
        erased_ids_df.withColumn("_erased", lit(True)), "customer_id", "left"
    )
    masked_cols = {
        name: when(isnull("_erased"), col(name))
        for name in ("customer_name", "signup_date")
    }
    return flagged_df.withColumns(masked_cols).select(*rows.columns)


def prefilter_by_keys(
    stored_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Filter stored rows to the incoming keys without shuffling them. The result may include false positives.

    Order ids increase over time, so a range filter lets Parquet skip most of a long history. Within that range,
    a broadcast semi join keeps only the buckets of consecutive keys that contain an incoming key. The buckets
    are just wide enough to keep their count within the broadcast limit.
    """
    min_key, max_key, n_keys = incoming_df.agg(
        F.min(key), F.max(key), count(key)
    ).first()
    if n_keys == 0:
        return stored_df.limit(0)
    bucket_bits = next(
        bits
        for bits in range(64)
        if min(n_keys, (max_key >> bits) - (min_key >> bits) + 1) <= MOST_BROADCAST_KEYS
    )
    bucket = shiftright(key, bucket_bits)
    buckets_df = incoming_df.select(bucket.alias("_bucket")).dropna()
    if n_keys > MOST_BROADCAST_KEYS:
        buckets_df = buckets_df.distinct()
    in_range_df = stored_df.filter(col(key).between(min_key, max_key))
    return in_range_df.join(
        broadcast(buckets_df), bucket == col("_bucket"), "left_semi"
    )
