"""A globally sorted index of web captures, built with an external merge sort.

Each task sorts its captures into runs and splits the runs at range boundaries shared by all tasks. The resulting
fragments are checkpointed. One task per key range then merges its fragments with a loser tree, so that the
concatenated ranges list every URL's captures in chronological order. Boundaries are full sort keys, which handles
skew: a URL with a third of all captures spans many ranges.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    spark_partition_id,
    split,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tillroll.llm.frames import ddl_to_arrow_schema, checkpoint_to_parquet
from tillroll.llm.text_arrays import lengths_to_offsets
from tillroll.operators.joins import join_to_aggregate

CAPTURES_PER_RUN = 200_000
CAPTURES_PER_RANGE = 250_000
_SAMPLES_PER_RANGE = 100


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with one comparison per level and item (Knuth, TAOCP 5.4.1). Ties go to the earlier run."""
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)

    def next_entry(run_index: int) -> tuple:
        for item in iterators[run_index]:
            return False, item, run_index
        return True, run_index, run_index

    # Each internal node stores the loser of the comparison between the winners of its two subtrees.
    winners = [None] * n_runs + [next_entry(run_index) for run_index in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if n_runs else (True,)
    while not winner[0]:
        _, item, run_index = winner
        yield item
        winner = next_entry(run_index)
        node = (n_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def url_key(url: Column) -> Column:
    """Return a SURT-style key: `http://www.Example.org/a?b#c` becomes `org,example)/a?b`. Without a host it is `-`."""
    pattern = r"(?i)://(?:[^/?#@]*@)?(?:www\.)?([^/?#]*)([^#]*)"
    host, path = (regexp_extract(url, pattern, group) for group in (1, 2))
    reversed_host = array_join(reverse(split(lower(host), r"\.")), ",")
    key = concat(
        reversed_host,
        lit(")"),
        when(path.startswith("/"), path).otherwise(concat(lit("/"), path)),
    )
    return when(host != "", regexp_replace(key, r"[\x00-\x20]", "%20")).otherwise("-")


def _sample_range_boundaries(keyed_df: DataFrame, captures_per_range: int) -> list[str]:
    """Return the lower-bound sort key of each range except the first. Sampling only affects how balanced they are."""
    n_captures = keyed_df.count()
    n_ranges = max(
        math.ceil(n_captures / captures_per_range),
        keyed_df.sparkSession.sparkContext.defaultParallelism,
    )
    sample_df = keyed_df.select("sort_key").sample(
        min(_SAMPLES_PER_RANGE * n_ranges / max(n_captures, 1), 1.0), seed=0
    )
    partitioned_df = sample_df.repartitionByRange(n_ranges, "sort_key").withColumn(
        "range", spark_partition_id()
    )
    return sorted(
        {
            row[1]
            for row in partitioned_df.groupBy("range").agg(F.min("sort_key")).collect()
        }
    )[1:]


def _iter_sorted_runs(
    batches: Iterator[pa.RecordBatch], run_size: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= run_size:
            yield pa.Table.from_batches(buffer).sort_by("sort_key")
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer).sort_by("sort_key")


def _build_run_fragments(
    keyed_df: DataFrame, boundaries: list[str], captures_per_run: int
) -> DataFrame:
    """Split sorted runs at the range boundaries, returning one row of `captures` per run and `range`."""
    spark_schema = (
        StructType()
        .add("range", "long")
        .add("size", "long")
        .add("captures", ArrayType(keyed_df.schema))
    )
    arrow_schema = ddl_to_arrow_schema(spark_schema)
    broadcast_boundaries = keyed_df.sparkSession.sparkContext.broadcast(boundaries)

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _iter_sorted_runs(batches, captures_per_run):
            sort_keys = run["sort_key"].to_pylist()
            sizes = np.diff(
                [
                    0,
                    *(
                        bisect_left(sort_keys, boundary)
                        for boundary in broadcast_boundaries.value
                    ),
                    len(sort_keys),
                ]
            )
            range_ids = np.flatnonzero(sizes)
            rows = run.to_struct_array().combine_chunks()
            captures = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes[range_ids]).astype(np.int32), rows
            )
            yield pa.RecordBatch.from_pydict(
                {"range": range_ids, "size": sizes[range_ids], "captures": captures},
                arrow_schema,
            )

    return keyed_df.mapInArrow(split_runs, spark_schema)


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge each range's fragments and add the global `position`. Only range sizes are collected to the driver."""
    range_sizes = dict(sorted(fragments_df.groupBy("range").sum("size").collect()))
    broadcast_offsets = fragments_df.sparkSession.sparkContext.broadcast(
        dict(zip(range_sizes, accumulate(range_sizes.values(), initial=0)))
    )
    spark_schema = StructType(
        [*fragments_df.schema["captures"].dataType.elementType]
    ).add("position", "long")
    arrow_schema = ddl_to_arrow_schema(spark_schema)

    def merge_range(key: tuple, table: pa.Table) -> pa.Table:
        captures = pa.Table.from_struct_array(
            table["captures"].combine_chunks().flatten()
        )
        indexed_keys = list(
            zip(captures["sort_key"].to_pylist(), range(len(captures)), strict=True)
        )
        runs = [
            indexed_keys[start:end]
            for start, end in pairwise(lengths_to_offsets(table["size"].to_numpy()))
        ]
        merged = captures.take([row_index for _, row_index in loser_tree_merge(runs)])
        positions = broadcast_offsets.value[key[0].as_py()] + np.arange(len(merged))
        return merged.append_column("position", pa.array(positions)).cast(arrow_schema)

    return fragments_df.groupBy("range").applyInArrow(merge_range, spark_schema)


def build_capture_index(
    captures_df: DataFrame,
    captures_per_run: int = CAPTURES_PER_RUN,
    captures_per_range: int = CAPTURES_PER_RANGE,
) -> DataFrame:
    """Add `url_key`, the global `position` and the per-key `capture_no` to the captures from `read_archives`.

    Positions start at 0 and are ordered by URL key, timestamp and record id. Capture numbers start at 1. Captures
    without a usable URL share the key `-`, and null timestamps sort first. Duplicate records each get a position.
    Input columns with those three names are replaced and the rest pass through. Empty input gives an empty result.
    """
    key = url_key(col("url"))
    # Offset the timestamp so that values before 1970 also sort correctly as strings.
    sortable_timestamp = format_string(
        "%020d", coalesce(unix_micros("fetched_at") + 2**62, lit(0))
    )
    sort_key = concat_ws(
        " ", key, sortable_timestamp, "record_id", xxhash64("archive", "offset")
    )
    payload_df = captures_df.drop("url_key", "position", "capture_no")
    keyed_df = payload_df.select(
        struct("*").alias("row"), key.alias("url_key"), sort_key.alias("sort_key")
    )
    keyed_df = checkpoint_to_parquet(keyed_df, "captures")
    fragments_df = checkpoint_to_parquet(
        _build_run_fragments(
            keyed_df,
            _sample_range_boundaries(keyed_df, captures_per_range),
            captures_per_run,
        ),
        "runs",
    )
    index_df = checkpoint_to_parquet(
        _merge_fragments(fragments_df).drop("sort_key"), "index"
    )
    first_positions_df = index_df.groupBy("url_key").agg(
        F.min("position").alias("first")
    )
    return join_to_aggregate(index_df, first_positions_df, "url_key", "inner").select(
        "row.*",
        "url_key",
        "position",
        (col("position") - col("first") + 1).alias("capture_no"),
    )
