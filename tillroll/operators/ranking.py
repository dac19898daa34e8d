"""Top-k rankings and running totals that avoid sorting a whole table or group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tillroll.sources.folders import materialise

_SLICE_COLUMN = "_slice"


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top `k` rows with a 1-based rank in `place`. Each task keeps only its local top `k`."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows per group with a 1-based rank in `place`. Spark limits each group before the shuffle."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    sum_exprs: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running totals that include the current row. Summing a literal 1 gives row numbers.

    A plain window would process each group in a single task. Instead, the rows are range-partitioned, summed
    within each partition, and offset by the totals of the preceding partitions. `order_by` must be unique
    within a group, and the summed values must not be null.
    """
    # Range boundaries come from sampling, so materialise the partitions before reading them twice.
    partitioned_df = materialise(
        df.repartitionByRange(*within, *order_by).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        ),
        "slices",
    )
    join_key = struct(_SLICE_COLUMN, *within).alias("_group_slice")
    offset_window = (
        Window.partitionBy(*within)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(_SLICE_COLUMN, *within)
        .agg(*(F.sum(value).alias(name) for name, value in sum_exprs.items()))
        .select(
            join_key,
            *(
                F.sum(name).over(offset_window).alias(f"_before_{name}")
                for name in sum_exprs
            ),
        )
    )
    running_window = (
        Window.partitionBy("_group_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (coalesce(f"_before_{name}", lit(0)) + F.sum(value).over(running_window)).alias(
            name
        )
        for name, value in sum_exprs.items()
    ]
    return (
        partitioned_df.select("*", join_key)
        .join(offsets_df, "_group_slice")
        .select(*df.columns, *running_totals)
    )
