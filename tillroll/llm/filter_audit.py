"""Audit how document filters interact by measuring what each one removes in every possible order.

A single pass computes a bitmask of failed filters for each document, and Spark counts the documents per group
(`part`) and mask. The documents that pass a set of filters do not depend on the filter order, so each group needs
only one set of survivor counts per subset of filters. A Gray code enumerates the subsets by toggling one filter at
a time, and each step of each order is then the difference between two subsets' counts. No text is shuffled, and a
task receives at most one row per mask for each group.
"""

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    regexp_extract_all,
    sha2,
    struct,
    unhex,
    when,
)

from tillroll.llm.frames import (
    WORD_PATTERN,
    ddl_to_arrow_schema,
    checkpoint_to_parquet,
    sanitize_text,
)
from tillroll.operators.joins import join_to_aggregate

# The only cross-row condition: the text duplicates that of a document with a smaller `doc_id`, in any group.
REPEATED = "repeated"

# The failure condition of each filter, as a SQL expression over `text` and `words`.
FILTERS = {
    "A": "size(words) < 200",
    "B": "100L * size(array_distinct(words)) < 50L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 3L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
    "E": REPEATED,
}

# The output grows factorially: seven filters give 5,040 permutations of seven steps each.
MAX_FILTERS = 7

_WEIGHT_COLUMNS = ("n_documents", "n_good", "n_toxic")
_STEPS_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def failure_masks(
    documents: DataFrame, filters: Mapping[str, str] = FILTERS, group_col: str = "lang"
) -> DataFrame:
    """Return each row's `doc_id`, group (`part`) and `mask`, where bit n is set if the row fails the n-th filter."""
    filter_bits = [
        (1 << index, condition) for index, condition in enumerate(filters.values())
    ]
    row_level_bits = (
        when(expr(condition), bit).otherwise(0)
        for bit, condition in filter_bits
        if condition != REPEATED
    )
    texts_df = documents.select(
        col("doc_id").cast("long"),
        sanitize_text(group_col).alias("part"),
        sanitize_text().alias("text"),
    )
    masks_df = texts_df.withColumn(
        "words", regexp_extract_all("text", lit(WORD_PATTERN), 0)
    ).select(
        "doc_id",
        "part",
        unhex(sha2("text", 256)).alias("digest"),
        sum(row_level_bits, lit(0)).alias("mask"),
    )
    masks_df = checkpoint_to_parquet(masks_df, "failure-masks")

    # Include the id in the join key to avoid skew: duplicates of one text are spread across tasks.
    first_occurrences_df = masks_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id")
    )
    join_key = struct("digest", "doc_id").alias("copy")
    joined_df = join_to_aggregate(
        masks_df.select("*", join_key),
        first_occurrences_df.select(join_key, lit(0).alias("repeated")),
        "copy",
    )
    duplicate_bits = coalesce(
        "repeated",
        lit(sum(bit for bit, condition in filter_bits if condition == REPEATED)),
    )
    return joined_df.select(
        "doc_id", "part", (col("mask") + duplicate_bits).alias("mask")
    )


def count_by_mask(masks_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the total, good and toxic rows for each observed combination of `part` and `mask`."""
    doc_labels_df = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    counts = count("*"), count_if("good"), count_if("toxic")
    return (
        join_to_aggregate(masks_df, doc_labels_df, "doc_id")
        .groupBy("part", "mask")
        .agg(*counts)
        .toDF("part", "mask", *_WEIGHT_COLUMNS)
    )


def count_survivors_by_subset(
    masks: np.ndarray, weights: np.ndarray, n_filters: int
) -> np.ndarray:
    """For each subset of filters, sum the `weights` of the masks that pass every filter in the subset."""
    active_failures = np.zeros(len(masks), np.int64)
    survivors = weights.sum(axis=0)
    subset = 0
    subset_counts = np.empty((1 << n_filters, weights.shape[1]), np.int64)
    subset_counts[subset] = survivors
    for i in range(1, len(subset_counts)):
        toggled_bit = i & -i
        subset ^= toggled_bit
        fails_filter = (masks & toggled_bit) > 0
        if subset & toggled_bit:
            survivors -= weights[fails_filter & (active_failures == 0)].sum(axis=0)
            active_failures += fails_filter
        else:
            active_failures -= fails_filter
            survivors += weights[fails_filter & (active_failures == 0)].sum(axis=0)
        subset_counts[subset] = survivors
    return subset_counts


def _compute_step_metrics(
    subset_counts: np.ndarray, filter_names: str
) -> dict[str, np.ndarray]:
    """Compute the audit columns for one group, with one entry per filter order and step."""
    orders = np.array(list(permutations(range(len(filter_names)))))
    step_bits = (1 << orders).ravel()
    applied_masks = np.cumsum(1 << orders, axis=1).ravel()
    removed, good_lost, toxic_lost = (
        subset_counts[applied_masks - step_bits] - subset_counts[applied_masks]
    ).T
    kept = subset_counts[:, 0]
    full_mask = len(subset_counts) - 1
    total_removed = np.zeros(len(subset_counts), np.int64)
    np.add.at(total_removed, step_bits, removed)
    return {
        "filter_order": np.repeat(
            ["".join(order) for order in permutations(filter_names)], len(filter_names)
        ),
        "step": np.tile(np.arange(1, len(filter_names) + 1), len(orders)),
        "kept": kept[applied_masks],
        "removed": removed,
        "redundant": kept[0] - kept[step_bits] - removed,
        "unique_fails": kept[full_mask - step_bits] - kept[full_mask],
        "good_lost": good_lost,
        "toxic_lost": toxic_lost,
        "shapley": total_removed[step_bits],
    }


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = FILTERS,
    group_col: str = "lang",
) -> DataFrame:
    """Return one row per group (`part`), `filter_order` and 1-based `step`. Filter names must be single characters.

    Each row counts the group's documents that are `kept` after the step, are `removed` by it, fail its filter but
    were removed earlier (`redundant`), or fail only its filter (`unique_fails`). `good_lost` and `toxic_lost` count
    the removed documents marked good or toxic in `labels` (`doc_id`, `quality`, `toxic`). `shapley` is the sum of
    the filter's `removed` over all orders; divide it by the number of orders to get the filter's Shapley value.

    A null text or group is treated as an empty string, and texts are not truncated. Identical rows are all counted
    and do not fail the duplicate filter against each other, since neither id is smaller; null ids sort last. A
    document is good or toxic if any of its labels says so. Other columns are ignored. Empty input has no groups,
    so it produces no rows.
    """
    filter_names = "".join(filters)
    if not 0 < len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"between 1 and {MAX_FILTERS} filters can be audited, each named by one character"
        )
    schema = ddl_to_arrow_schema(_STEPS_SCHEMA)

    def audit_group(mask_counts: pa.Table) -> pa.Table:
        weights = np.column_stack(
            [mask_counts[name].to_numpy() for name in _WEIGHT_COLUMNS]
        )
        metrics = _compute_step_metrics(
            count_survivors_by_subset(
                mask_counts["mask"].to_numpy(), weights, len(filter_names)
            ),
            filter_names,
        )
        return pa.Table.from_pydict(
            {
                "part": pa.repeat(mask_counts["part"][0], len(metrics["step"])),
                **metrics,
            },
            schema,
        )

    return (
        count_by_mask(failure_masks(documents, filters, group_col), labels)
        .groupBy("part")
        .applyInArrow(audit_group, _STEPS_SCHEMA)
    )
