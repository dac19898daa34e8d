"""Blocking keys for edit-distance joins on lines, based on Pass-Join (Li, Deng, Wang and Feng, 2011).

By the pigeonhole principle, k edits leave at least one of k + 1 segments unchanged and near its original position.
Each text is indexed by its segments and probes with the few substrings that could be another text's segment.
Segment widths depend on text length, so only texts of similar length share a key.

Removing a matching segment from both texts keeps them within the same edit distance, as does stripping a common
prefix or suffix. A hot key can therefore be refined by applying the same scheme to the remaining `core` of each
of its lines.
"""

from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    col,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log2,
    overlay,
    posexplode,
    reverse,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillroll.operators.joins import join_to_aggregate

# An eight-character core has up to 37 variants within two deletions.
SHORT_CORE_LENGTH = 8


def _segment_width(length: Column, max_edits: int) -> Column:
    """Return the maximum segment width, rounded down to three significant bits so most similar lengths share it."""
    width = greatest(floor(length / (max_edits + 1)), lit(1))
    granularity = F.pow(2, greatest(floor(log2(width)) - 2, lit(0))).cast("long")
    return (width - width % granularity).cast("int")


def _segment_struct(key: Column, start: Column, width: Column) -> Column:
    return struct(key.alias("key"), start.alias("start"), width.alias("width"))


def _build_segments(text_col: str, width: Column, max_edits: int) -> Column:
    """Build an array of a text's own segments followed by its shifted probe substrings.

    At least one unchanged segment has no more edits than segments on either side of it. Each segment is therefore
    positioned from the nearer end of the text, and shifted by at most the number of segments between it and that end.
    """
    segments = []
    for index in range(max_edits + 1):
        max_shift = min(index, max_edits - index)
        offset = (
            max_shift * width
            if max_shift == index
            else col("length") - (max_shift + 1) * width
        )
        for shift in range(-max_shift, max_shift + 1):
            start = offset + shift + 1
            key = xxhash64(width, lit(index), substring(text_col, start, width))
            segments.append((shift != 0, _segment_struct(key, start, width)))
    return array(*(segment for _, segment in sorted(segments, key=itemgetter(0))))


def with_segments(df: DataFrame, text_col: str, max_edits: int) -> DataFrame:
    """Add the `segments` of `text_col` as structs of `key`, 1-based `start` and `width`.

    The first `max_edits + 1` segments are indexed. A text too short to split gets one empty segment, which is also
    probed by texts short enough to match it.
    """
    length = col("length")
    width = col("width")
    narrower_width = col("narrower")
    cases = (
        (length > max_edits, _build_segments(text_col, width, max_edits)),
        (narrower_width < width, _build_segments(text_col, narrower_width, max_edits)),
        (
            length <= 2 * max_edits,
            array(_segment_struct(lit(0).cast("long"), lit(1), lit(0))),
        ),
    )
    return (
        df.withColumn("length", F.length(text_col))
        .withColumns(
            {
                "width": _segment_width(length, max_edits),
                "narrower": _segment_width(length - max_edits, max_edits),
            }
        )
        .withColumn(
            "segments",
            concat(
                *(
                    when(condition, segments).otherwise(array())
                    for condition, segments in cases
                )
            ),
        )
        .drop("length", "width", "narrower")
    )


def _remove_segment(text_col: str) -> Column:
    return overlay(text_col, lit(""), "segment.start", "segment.width")


def with_core(entries: DataFrame, max_edits: int) -> DataFrame:
    """Add `core`, the `line` with the segment matching `key` removed. Emit one row per matching segment."""
    matching_segments = F.filter(
        "segments", lambda segment: segment["key"] == col("key")
    )
    segments = with_segments(entries, "line", max_edits).withColumn(
        "segment", explode(matching_segments)
    )
    return segments.select(*entries.columns, _remove_segment("line").alias("core"))


def _common_prefix_length(text: Column) -> Column:
    """Return the length of a group's longest common prefix, which equals that of its minimum and maximum texts."""
    char_matches = zip_with(
        split(F.min(text), ""), split(F.max(text), ""), Column.eqNullSafe
    )
    return array_position(array_append(char_matches, False), False).cast("int") - 1


def _deletion_variants(core: Column, max_edits: int) -> Column:
    """Return all variants with up to `max_edits` deletions. Two texts within that edit distance share a variant."""

    def delete_one_char(text: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(text) + 1),
            lambda pos: overlay(text, lit(""), pos, 1),
        )

    variants = array(core)
    for _ in range(max_edits):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return variants


def refine_blocking_keys(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry by the segments of its `core`, with a refined `key`, segment `rank` and the remaining core.

    When a key's cores differ only in a short span, segments are not selective enough. Those entries are exploded by
    `_deletion_variants` instead and get a null core, since their keys cannot be refined further.
    """
    core = col("core")
    key_stats = entries.groupBy("key").agg(
        _common_prefix_length(core).alias("head"),
        _common_prefix_length(reverse(core)).alias("tail"),
        F.min(F.length(core)).alias("shortest"),
        F.max(F.length(core)).alias("longest"),
    )
    affix_length = least(col("head") + col("tail"), "shortest")
    trimmed_core = substring(core, col("head") + 1, F.length(core) - affix_length)
    trimmed = join_to_aggregate(entries, key_stats, "key", "inner").withColumn(
        "core", trimmed_core
    )
    is_short = col("longest") - affix_length <= max(SHORT_CORE_LENGTH, 2 * max_edits)
    by_segment = (
        with_segments(trimmed.filter(~is_short), "core", max_edits)
        .select(*entries.columns, posexplode("segments").alias("rank", "segment"))
        .withColumns(
            {"key": xxhash64("key", "segment.key"), "core": _remove_segment("core")}
        )
    )
    by_deletion = (
        trimmed.filter(is_short)
        .select(
            *entries.columns,
            lit(0).alias("rank"),
            explode(_deletion_variants(core, max_edits)).alias("variant")
        )
        .withColumns(
            {"key": xxhash64("key", "variant"), "core": lit(None).cast("string")}
        )
    )
    return by_segment.drop("segment").unionByName(by_deletion.drop("variant"))
