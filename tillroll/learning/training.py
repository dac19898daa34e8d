"""Deterministic partitioning for reproducible training."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

_SMALL_TASK_COUNT = 32
_LEAST_ROWS_PER_TASK = 10_000
_MOST_ROWS_PER_TASK = 500_000


@contextmanager
def training_rows(rows: DataFrame, count: int) -> Iterator[DataFrame]:
    """Yield cached rows whose partitioning and order depend only on `customer_id` and the approximate row `count`.

    Seeded sampling and floating-point sums depend on the partition layout, so this makes training reproducible
    regardless of how the source files are split.
    """
    n_partitions = (
        max(
            min(count // _LEAST_ROWS_PER_TASK, _SMALL_TASK_COUNT),
            count // _MOST_ROWS_PER_TASK,
        )
        + 1
    )
    cached_df = (
        rows.repartition(n_partitions, "customer_id")
        .sortWithinPartitions("customer_id")
        .persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
