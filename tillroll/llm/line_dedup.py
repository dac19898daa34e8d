"""Corpus-wide removal of lines that duplicate an earlier line, exactly or within a small edit distance.

Exact duplicates are reduced to their first occurrence by digest. Distinct lines are then blocked on their segment
keys (`line_segments`), and text is fetched only for lines that share a key. Lines with the same key are compared
within tasks, in tiles of bounded size. Only the duplicates are emitted; pairs are never materialized.

A hot key, such as the fixed text of a template, is first split on the parts that differ between its lines.
Once the lines differ in only a few characters, they are keyed by their deletion variants. The number of distinct
lines under such a key is bounded by the alphabet size, independent of the corpus size.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillroll.llm.edit_distance import is_within_edit_distance
from tillroll.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    MaterializeFn,
    ddl_to_arrow_schema,
    place,
    checkpoint_to_parquet,
    select_keyed_text,
    sanitize_text,
    join_on_document_key,
    working_space,
)
from tillroll.llm.line_segments import refine_blocking_keys, with_core, with_segments
from tillroll.operators.joins import join_to_aggregate

LINES_PER_BLOCK = 500

# Tiling replicates a line once per block of its key. Above this many blocks, refining the key is cheaper.
FEW_BLOCKS = 8

_LINE_KEY_COLUMNS = (*KEY_COLUMNS, "line_no")
_LINE_SCHEMA = f"{KEY_SCHEMA}, line_no int"
_TILE_KEY_COLUMNS = ("key", "low_block", "high_block")
_WHITESPACE_CHARS = " \t\r\v\f"
_CHARACTER_BINS = 32


def _trim_whitespace(line: Column) -> Column:
    return btrim(line, lit(_WHITESPACE_CHARS))


def _explode_lines(
    documents: DataFrame, max_edits: int, chars_per_edit: int
) -> DataFrame:
    """Return each non-blank line's position, `digest` and blocking `keys` (empty if too short to allow an edit)."""
    lines = (
        select_keyed_text(documents)
        .select(*KEY_COLUMNS, posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", _trim_whitespace(col("line")))
        .filter(col("line") != "")
    )
    digest = unhex(md5("line"))
    keys = when(
        length("line") > chars_per_edit, array_distinct("segments.key")
    ).otherwise(array())
    return with_segments(lines, "line", max_edits).select(
        *_LINE_KEY_COLUMNS, digest.alias("digest"), keys.alias("keys")
    )


def _filter_shared_keys(
    entries: DataFrame, max_edits: int, step: MaterializeFn, level: int
) -> DataFrame:
    """Keep entries whose key has an indexed line and at least one other line, adding the key's number of `blocks`."""
    shared_keys = (
        entries.groupBy("key")
        .agg(count("*").alias("lines"), F.min("rank").alias("rank"))
        .filter((col("lines") > 1) & (col("rank") <= max_edits))
        .select("key", ceil(col("lines") / LINES_PER_BLOCK).cast("int").alias("blocks"))
    )
    return step(
        entries.drop("rank").join(step(shared_keys, f"shared-keys-{level}"), "key"),
        f"entries-{level}",
    )


def _join_line_text(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each entry to its source document to add the `line` text."""
    entries_by_doc = entries.groupBy(*KEY_COLUMNS).agg(
        collect_list(struct("line_no", "key", "blocks")).alias("wanted")
    )
    texts = join_on_document_key(
        documents.select("doc_id", "text"),
        entries_by_doc.withColumn("hash", col("text_hash")),
        "inner",
    )
    lines = texts.select(
        col("doc_id").cast("long"),
        col("hash").alias("text_hash"),
        split(sanitize_text(), "\n").alias("lines"),
        "wanted",
    ).select(*KEY_COLUMNS, "lines", inline("wanted"))
    return lines.withColumn(
        "line", _trim_whitespace(get("lines", col("line_no")))
    ).drop("lines")


def _generate_candidates(
    documents: DataFrame, distinct_lines: DataFrame, max_edits: int, step: MaterializeFn
) -> DataFrame:
    """Return candidate lines with their text, refining hot keys. Any two lines within `max_edits` share a key."""
    is_small_key = col("blocks") <= FEW_BLOCKS
    entries = _filter_shared_keys(
        distinct_lines.select(
            *_LINE_KEY_COLUMNS, posexplode("keys").alias("rank", "key")
        ),
        max_edits,
        step,
        0,
    )
    candidates = _join_line_text(documents, entries.filter(is_small_key))
    if entries.filter(~is_small_key).isEmpty():
        return candidates
    hot_entries = step(
        with_core(
            _join_line_text(documents, entries.filter(~is_small_key)), max_edits
        ).distinct(),
        "crowded",
    )
    is_final = is_small_key | isnull("core")
    level = 0
    while not hot_entries.isEmpty():
        level += 1
        entries = _filter_shared_keys(
            refine_blocking_keys(hot_entries.drop("blocks"), max_edits),
            max_edits,
            step,
            level,
        )
        candidates = candidates.unionByName(entries.filter(is_final).drop("core"))
        hot_entries = entries.filter(~is_final)
    return candidates


def _tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each line to every tile (pair of blocks) that includes its own block."""
    block = pmod(xxhash64(*_LINE_KEY_COLUMNS), "blocks")
    other_block = col("other")
    return (
        candidates.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .filter((col("blocks") == 1) | (other_block != block))
        .withColumns(
            {
                "low_block": least(block, other_block),
                "high_block": greatest(block, other_block),
            }
        )
        .select(*_TILE_KEY_COLUMNS, *_LINE_KEY_COLUMNS, "line")
    )


def find_near_duplicate_indices(
    lines: list[str], max_edits: int, chars_per_edit: int
) -> Iterator[int]:
    """Yield the index of each line that matches an earlier line within the edit distance both their lengths allow."""
    edit_limits = [min(max_edits, (len(line) - 1) // chars_per_edit) for line in lines]
    char_bins = (
        np.frombuffer(line.encode("utf-32-le"), np.uint32) % _CHARACTER_BINS
        for line in lines
    )
    histograms = np.array(
        [np.bincount(bins, minlength=_CHARACTER_BINS) for bins in char_bins], np.int32
    )
    for i in range(1, len(lines)):
        # Prefilter on histogram distance: an edit changes at most two bin counts, each by one.
        candidate_indices = np.flatnonzero(
            np.abs(histograms[:i] - histograms[i]).sum(axis=1) <= 2 * edit_limits[i]
        )
        if any(
            is_within_edit_distance(
                lines[j], lines[i], min(edit_limits[j], edit_limits[i])
            )
            for j in candidate_indices
        ):
            yield i


def _find_near_duplicate_lines(
    tiles: DataFrame, max_edits: int, chars_per_edit: int
) -> DataFrame:
    schema = ddl_to_arrow_schema(_LINE_SCHEMA)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, tile in groupby(rows, itemgetter(*_TILE_KEY_COLUMNS)):
            # Duplicate input rows repeat their lines, so deduplicate to prevent a line from matching itself.
            rows_by_line = {row["line"]: row for row in tile}
            lines = list(rows_by_line)
            duplicates = [
                rows_by_line[lines[i]]
                for i in find_near_duplicate_indices(lines, max_edits, chars_per_edit)
            ]
            if duplicates:
                yield pa.RecordBatch.from_pylist(duplicates, schema)

    return (
        tiles.repartition(*_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS, place("line_no"))
        .mapInArrow(find_duplicates, _LINE_SCHEMA)
    )


def repeated_lines(
    documents: DataFrame, max_edits: int = 2, chars_per_edit: int = 10
) -> DataFrame:
    """Return `removed_lines`, the sorted 0-based numbers of duplicate lines, for each document that has any.

    Lines are split on `\\n` and trimmed before comparison. A line is removed if any earlier line in the corpus,
    removed or not, is within `max_edits`. The shorter line must also have more than `chars_per_edit` characters per
    edit, so that `y = 2;` does not match `x = 1;`. Exact duplicates are removed at any length; blank lines are kept.
    """
    if max_edits < 0 or chars_per_edit < 2:
        raise ValueError(
            "the number of edits must not be negative, and each needs at least two characters"
        )
    with working_space(documents.sparkSession, "line-dedup") as step:
        lines = step(_explode_lines(documents, max_edits, chars_per_edit), "lines")
        first_occurrences = lines.groupBy("digest").agg(
            F.min(place("line_no", "keys")).alias("first"), count("*").alias("n")
        )
        distinct_lines = step(
            first_occurrences.select("digest", "n", "first.*"), "distinct-lines"
        )

        duplicate_digests = distinct_lines.filter("n > 1").select(
            "digest", place("line_no").alias("first")
        )
        exact_duplicates = (
            join_to_aggregate(lines, duplicate_digests, "digest", "inner")
            .filter(place("line_no") != col("first"))
            .select(*_LINE_KEY_COLUMNS)
        )
        near_duplicates = _find_near_duplicate_lines(
            _tiles(_generate_candidates(documents, distinct_lines, max_edits, step)),
            max_edits,
            chars_per_edit,
        )
        line_numbers = array_sort(collect_set("line_no")).alias("removed_lines")
        return checkpoint_to_parquet(
            exact_duplicates.unionByName(near_duplicates)
            .groupBy(*KEY_COLUMNS)
            .agg(line_numbers),
            "removed-lines",
        )


def remove_repeated_lines(
    documents: DataFrame, max_edits: int = 2, chars_per_edit: int = 10
) -> DataFrame:
    """Remove the lines found by `repeated_lines` from `text`, keeping every row even if its text becomes empty.

    Null and empty texts are unchanged, and long lines are compared in full. A line is kept in the earliest
    document, with null ids sorted last. Rows with the same id and text count as one document and get the same result.
    Other columns pass through, except `removed_lines`, which is overwritten. Empty input returns an empty result.
    """
    joined = join_on_document_key(
        documents, repeated_lines(documents, max_edits, chars_per_edit)
    )
    removed_lines = col("removed_lines")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_lines
        )
        return array_join(
            transform(retained_indices, lambda line_no: get(lines, line_no)), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once, not once per line.
    text = transform(array(split(sanitize_text(), "\n")), rebuild_text)[0]
    text = when(removed_lines.isNull(), col("text")).otherwise(text)
    return joined.withColumns(
        {"text": text, "removed_lines": coalesce(removed_lines, array())}
    )
