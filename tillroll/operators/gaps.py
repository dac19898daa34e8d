"""Find gaps in a sequence of 64-bit ids without a global sort."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, shiftright

_WORD_BITS = 6
# Ids that are equal after a right shift by these bits share a block, which caps a block at about 2**20 ranges.
_BLOCK_BITS = (22, 43)


def _find_id_ranges(ids_df: DataFrame, column: str) -> DataFrame:
    """Return `low` to `high` ranges of consecutive ids. Each task packs ids into 64-bit bitmaps before the shuffle."""
    bitmaps_df = (
        ids_df.filter(col(column).isNotNull())
        .groupBy(shiftright(column, _WORD_BITS).alias("word"))
        .agg(expr(f"bit_or(shiftleft(1L, int(`{column}` & 63)))").alias("bits"))
    )
    set_bits_sql = "filter(sequence(0, 63), at -> bit_get({}, at) = 1)"
    starts_sql = set_bits_sql.format("bits & ~shiftleft(bits, 1)")
    ends_sql = set_bits_sql.format("bits & ~shiftrightunsigned(bits, 1)")
    bounds_df = bitmaps_df.selectExpr(
        f"shiftleft(word, {_WORD_BITS}) AS base",
        f"inline(arrays_zip(if(bits = -1, array(0), {starts_sql}), if(bits = -1, array(63), {ends_sql}))) AS (first, last)",
    )
    return bounds_df.selectExpr("base + first AS low", "base + last AS high")


def find_id_gaps(ids_df: DataFrame, column: str) -> DataFrame:
    """Return each maximal range of missing ids, `gap_from` to `gap_to`, between the minimum and maximum id.

    Gaps are found within blocks of adjacent ids. Each block is then reduced to its minimum and maximum, and
    the search repeats over larger blocks until one block is left.
    """
    ranges_df = _find_id_ranges(ids_df, column)
    gap_dfs = []
    for bits in (*_BLOCK_BITS, None):
        block_keys = [shiftright("low", bits)] if bits else []
        previous_high = lag("high").over(Window.partitionBy(*block_keys).orderBy("low"))
        gap_dfs.append(
            ranges_df.select(previous_high.alias("before"), "low").filter(
                "before + 1 < low"
            )
        )
        ranges_df = ranges_df.groupBy(*block_keys).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return reduce(DataFrame.unionByName, gap_dfs).selectExpr(
        "before + 1 AS gap_from",
        "low - 1 AS gap_to",
        "CAST(CAST(low AS DECIMAL(20, 0)) - before - 1 AS DECIMAL(20, 0)) AS n_missing",
    )
