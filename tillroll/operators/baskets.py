"""Market basket analysis: frequent item pairs. A basket is everything one customer orders on one day.

Items are encoded as integer ids, which are much cheaper to shuffle than names. A small basket (at most one block of
lines) is collected once and paired locally. Only large baskets are stored as memberships, one row per item.

Counts are exact, without expanding a very large basket into all of its pairs. A pair that shares `m` baskets
must share at least one that is not among the `m - 1` largest of either item (the prefix filter of
Chaudhuri, Ganti and Kaushik, ICDE 2006). Each item's largest baskets are therefore skipped when generating
candidate pairs from large baskets, and are only probed for candidates found elsewhere.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.operators.joins import join_to_aggregate
from tillroll.operators.ranking import top_k_per_group
from tillroll.sources.folders import materialise

MIN_BASKETS = 3
BLOCK_SIZE = 256

_BASKET_KEY = ["customer_id", "order_date"]


def _index_items(lines: DataFrame) -> DataFrame:
    """Assign each distinct `name` an integer id, `item`. Ids sort in the same order as names."""
    return (
        lines.select("name")
        .distinct()
        .orderBy("name")
        .withColumn("item", monotonically_increasing_id())
    )


def _build_basket_memberships(lines: DataFrame) -> DataFrame:
    """Return one row per `item` and `basket`. The `basket` struct sorts by size first."""
    memberships = lines.distinct()
    sizes = memberships.groupBy(*_BASKET_KEY).agg(count("*").alias("size"))
    return join_to_aggregate(memberships, sizes, _BASKET_KEY, "inner").select(
        "item", struct("size", *_BASKET_KEY).alias("basket")
    )


def _collect_small_baskets(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Collect each basket's items as both `left` and `right`. Baskets must be small, as each goes to a single task."""
    baskets = (
        lines.repartition(num_partitions, *_BASKET_KEY)
        .groupBy(*_BASKET_KEY)
        .agg(collect_set("item").alias("items"))
    )
    return baskets.selectExpr("items AS left", "items AS right")


def _tiles(memberships: DataFrame, block_size: int, num_partitions: int) -> DataFrame:
    """Split large baskets into blocks and distribute the `left`/`right` block pairs (tiles) across partitions."""
    n_blocks = ceil(col("basket.size") / block_size)
    blocks = memberships.groupBy(
        "basket", pmod(xxhash64("item"), n_blocks).alias("block")
    ).agg(collect_list("item").alias("items"))
    replicated = blocks.select(
        "*", explode(sequence(lit(0), n_blocks - 1)).alias("other")
    )
    tile_key = ["basket", "block", "other"]
    return (
        replicated.selectExpr(*tile_key, "items AS left")
        .repartition(num_partitions, *tile_key)
        .join(
            replicated.selectExpr(
                "basket", "other AS block", "block AS other", "items AS right"
            ).repartition(num_partitions, *tile_key),
            tile_key,
        )
    )


def _count_pairs(tiles: DataFrame, name: str) -> DataFrame:
    """Count `left`/`right` item pairs into column `name`. A self-pair gives that item's own basket count."""
    return (
        tiles.select(explode("left").alias("item_a"), "right")
        .select("item_a", explode("right").alias("item_b"))
        .filter("item_a <= item_b")
        .groupBy("item_a", "item_b")
        .agg(count("*").alias(name))
    )


def _find_frequent_items(
    small_pair_counts: DataFrame, memberships: DataFrame, min_baskets: int
) -> DataFrame:
    """Return items in at least `min_baskets` baskets, with their basket count `n` and their `largest` baskets.

    `largest` holds up to `min_baskets - 1` baskets in ascending order, and is null if the item is in no large basket.
    """
    partial_counts = small_pair_counts.filter("item_a = item_b").selectExpr(
        "item_a AS item", "n_small AS n"
    )
    partial_counts = partial_counts.unionByName(
        memberships.selectExpr("item", "1 AS n")
    )
    counts = (
        partial_counts.groupBy("item")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= min_baskets)
    )
    largest_baskets = top_k_per_group(
        memberships, ["item"], [desc("basket")], min_baskets - 1
    )
    return counts.join(
        largest_baskets.groupBy("item").agg(
            array_sort(collect_list("basket")).alias("largest")
        ),
        "item",
        "left",
    )


def _add_largest_basket_counts(
    pairs: DataFrame, items: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Add shared baskets skipped by the prefix filter. All are in `largest` of the item with the lower cutoff."""
    for side in "ab":
        pairs = pairs.join(
            items.selectExpr(f"item AS item_{side}", f"largest AS largest_{side}"),
            f"item_{side}",
        )
    a_has_lower_cutoff = col("largest_a")[0] <= col("largest_b")[0]
    other_item = when(a_has_lower_cutoff, col("item_b")).otherwise(col("item_a"))
    skipped_baskets = when(a_has_lower_cutoff, col("largest_a")).when(
        ~a_has_lower_cutoff, col("largest_b")
    )
    # Force a sort-merge join: memberships grow with the warehouse, but compress so well that Spark would broadcast them.
    return (
        pairs.select(
            "*",
            other_item.alias("item"),
            explode_outer(skipped_baskets).alias("basket"),
        )
        .join(
            memberships.withColumn("shared", lit(True)).hint("merge"),
            ["item", "basket"],
            "left",
        )
        .groupBy("item_a", "item_b")
        .agg((first("n_smaller") + count("shared")).alias("n_both"))
    )


def find_frequent_item_pairs(
    warehouse: DataFrame, min_baskets: int = MIN_BASKETS, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return item pairs that share at least `min_baskets` baskets, with their basket counts and lift."""
    if min_baskets < 2:
        raise ValueError("a pair must be asked to share at least two baskets")
    # Lines and tiles are cheap to shuffle but expensive to count, so fix the partition count to stop AQE coalescing.
    num_partitions = int(
        warehouse.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    lines = warehouse.select(*_BASKET_KEY, col("item").alias("name")).dropna()
    item_ids = materialise(_index_items(lines), "item-numbers")
    baskets = materialise(
        lines.groupBy(*_BASKET_KEY).agg((count("*") > block_size).alias("is_large")),
        "baskets",
    )
    # Materialise separately so that Spark picks join strategies based on the actual size.
    large_baskets = materialise(baskets.filter("is_large"), "large-baskets")
    encoded_lines = lines.join(item_ids, "name").drop("name")
    small_baskets = _collect_small_baskets(
        encoded_lines.join(large_baskets, _BASKET_KEY, "left_anti"), num_partitions
    )
    small_pair_counts = materialise(
        _count_pairs(small_baskets, "n_small"), "small-pairs"
    )

    memberships = materialise(
        _build_basket_memberships(
            encoded_lines.join(large_baskets, _BASKET_KEY, "left_semi")
        ),
        "members",
    )
    items = materialise(
        _find_frequent_items(small_pair_counts, memberships, min_baskets).join(
            item_ids, "item"
        ),
        "items",
    )
    cutoffs = items.select("item", col("largest")[0].alias("limit"))
    prefix_memberships = memberships.join(cutoffs, "item").filter(
        "basket < limit AND basket.size > 1"
    )
    candidate_pairs = (
        _count_pairs(_tiles(prefix_memberships, block_size, num_partitions), "n_large")
        .join(small_pair_counts, ["item_a", "item_b"], "full")
        .filter("item_a < item_b")
        .select(
            "item_a",
            "item_b",
            (zeroifnull("n_small") + zeroifnull("n_large")).alias("n_smaller"),
        )
    )
    pairs = _add_largest_basket_counts(candidate_pairs, items, memberships)

    n_baskets = baskets.count()
    lift = (
        col("n_both").cast("double")
        * n_baskets
        / (col("n_a").cast("double") * col("n_b"))
    )
    frequent_pairs = pairs.filter(col("n_both") >= min_baskets)
    for side in "ab":
        item_lookup = items.selectExpr(
            f"item AS item_{side}", f"name AS name_{side}", f"n AS n_{side}"
        )
        frequent_pairs = frequent_pairs.join(item_lookup, f"item_{side}").withColumn(
            f"item_{side}", col(f"name_{side}")
        )
    return frequent_pairs.select(
        "item_a", "item_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )
