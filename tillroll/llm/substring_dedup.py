"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends at every word whose hash is a local minimum.
Boundaries therefore depend only on nearby bytes: an insertion shifts later chunks without changing them. Chunks
are deduplicated by digest, and runs of duplicate chunks are removed everywhere except at their first occurrence.

Texts are never shuffled by content. Digests are counted with partial aggregation, so even a passage found in a
third of all documents costs one row per task, and Spark can split skewed partitions in the join back to its
occurrences.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    length,
    lit,
    posexplode,
    row_number,
    struct,
    substring,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from tillroll.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    map_batch_slices,
    place,
    checkpoint_to_parquet,
    select_keyed_text,
    sanitize_text,
    join_on_document_key,
    working_space,
)
from tillroll.llm.text_arrays import (
    to_list_array,
    is_whitespace,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
    find_word_spans,
)
from tillroll.operators.joins import join_to_aggregate

# Rolling window size in bytes, which equals the hash width in bits.
_GEAR_BYTES = 16
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)

_CHUNK_SCHEMA = (
    f"{KEY_SCHEMA}, digests array<long>, edges array<int>, word_edges array<int>"
)


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the value of `hash = (hash << 1) + gear[byte]` after each byte, computed by doubling the window."""
    hashes, window_size = _GEAR_TABLE[data], 1
    while window_size < _GEAR_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _collapse_whitespace(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse whitespace runs to one space, preserving padding. Return the new bytes and each byte's new offset."""
    whitespace_mask = is_whitespace(data)
    keep_mask = ~(whitespace_mask & np.roll(whitespace_mask, 1))
    keep_mask[concat_ranges(offsets[:-1], np.full(len(offsets) - 1, _GEAR_BYTES))] = (
        True
    )
    return np.where(whitespace_mask, np.uint8(ord(" ")), data)[
        keep_mask
    ], lengths_to_offsets(keep_mask)


def _find_chunk_boundaries(
    hashes: np.ndarray, word_offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the indices of words that end a chunk: hash minima within `radius` words, and each text's last word."""
    word_counts = np.diff(word_offsets)
    words_before = np.arange(len(hashes)) - np.repeat(word_offsets[:-1], word_counts)
    words_after = np.repeat(word_counts, word_counts) - words_before - 1
    is_local_min = (words_before >= radius) & (words_after >= radius)
    for shift in range(1, radius + 1):
        is_local_min &= (hashes < np.roll(hashes, shift)) & (
            hashes <= np.roll(hashes, -shift)
        )
    return np.flatnonzero(is_local_min | (words_after == 0))


def _split_long_chunks(
    last_words: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split chunks over `longest` words and return first and last word indices. Runs of one word have no hash minimum."""
    first_words = np.append(0, last_words + 1)[:-1]
    n_parts = (last_words - first_words) // longest + 1
    first_words = np.repeat(first_words, n_parts) + longest * concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    return first_words, np.minimum(
        first_words + longest - 1, np.repeat(last_words, n_parts)
    )


def chunk_texts(texts: pa.Array, radius: int) -> dict[str, pa.Array]:
    """Return each text's chunk `digests`, and the byte and word offsets of each chunk start and of the text's end.

    A chunk has about 2 * `radius` words, and at most 5 * `radius`. It includes its trailing whitespace, which is
    excluded from the digest. Boundaries and digests are independent of spacing and line wrapping.
    """
    # Left-pad each text with spaces to flush the previous text out of the rolling hash.
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(" " * _GEAR_BYTES, texts.cast(pa.string()), "")
    )
    starts, ends, word_offsets = find_word_spans(data, offsets)
    collapsed, offset_map = _collapse_whitespace(data, offsets)
    word_hashes = compute_gear_hashes(collapsed)[offset_map[ends] - 1]
    first_words, last_words = _split_long_chunks(
        _find_chunk_boundaries(word_hashes, word_offsets, radius), longest=5 * radius
    )
    content = collapsed.tobytes()
    spans = zip(
        offset_map[starts[first_words]].tolist(),
        offset_map[ends[last_words]].tolist(),
        strict=True,
    )
    digests = np.array(
        [xxh3_64_intdigest(content[start:end]) for start, end in spans], np.uint64
    )
    chunk_offsets = np.searchsorted(first_words, word_offsets)

    def build_boundaries(
        chunk_starts: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray
    ) -> pa.Array:
        relative_starts = chunk_starts - np.repeat(text_starts, np.diff(chunk_offsets))
        boundaries = np.insert(
            relative_starts, chunk_offsets[1:], text_ends - text_starts
        )
        return to_list_array(
            boundaries.astype(np.int32), chunk_offsets + np.arange(len(chunk_offsets))
        )

    return {
        "digests": to_list_array(digests.view(np.int64), chunk_offsets),
        "edges": build_boundaries(
            starts[first_words], offsets[:-1] + _GEAR_BYTES, offsets[1:]
        ),
        "word_edges": build_boundaries(
            first_words, word_offsets[:-1], word_offsets[1:]
        ),
    }


def _explode_chunks(chunked: DataFrame) -> DataFrame:
    chunk_index = col("number")
    return chunked.select("*", posexplode("digests").alias("number", "digest")).select(
        *KEY_COLUMNS,
        "digest",
        "number",
        get("edges", chunk_index).alias("start"),
        get("edges", chunk_index + 1).alias("end"),
        (get("word_edges", chunk_index + 1) - get("word_edges", chunk_index)).alias(
            "words"
        ),
    )


def _merge_consecutive_chunks(chunks: DataFrame) -> DataFrame:
    """Merge each document's consecutive chunks (gaps and islands: index minus row number is constant in a run)."""
    run_id = col("number") - row_number().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy("number")
    )
    return (
        chunks.select(*KEY_COLUMNS, "number", "start", "end", "words")
        .distinct()
        .withColumn("run", run_id)
        .groupBy(*KEY_COLUMNS, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("words").alias("words"),
        )
    )


def find_repeated_spans(
    documents: DataFrame, min_words: int = 20, radius: int = 3
) -> DataFrame:
    """Return `removed_spans` for each document that has any: UTF-8 byte ranges [`start`, `end`) and their `words`.

    A span is a run of chunks that each occur earlier in the corpus and total at least `min_words` words. Single
    chunks can repeat by chance, and their 64-bit digests can collide, but whole runs do not in practice.
    """
    with working_space(documents.sparkSession, "substring-dedup") as checkpoint:
        chunked = map_batch_slices(
            select_keyed_text(documents),
            lambda batch: chunk_texts(batch["text"], radius),
            _CHUNK_SCHEMA,
        )
        chunks = _explode_chunks(checkpoint(chunked, "chunks"))
        duplicate_digests = checkpoint(
            chunks.groupBy("digest").count().filter("count > 1").select("digest"),
            "digests",
        )
        occurrences = checkpoint(chunks.join(duplicate_digests, "digest"), "repeats")
        first_occurrences = occurrences.groupBy("digest").agg(
            F.min(place("number")).alias("first")
        )
        duplicates = join_to_aggregate(
            occurrences, first_occurrences, "digest", "inner"
        ).filter(place("number") != col("first"))
        spans = array_sort(collect_list(struct("start", "end", "words"))).alias(
            "removed_spans"
        )
        return checkpoint_to_parquet(
            _merge_consecutive_chunks(duplicates)
            .filter(col("words") >= min_words)
            .groupBy(*KEY_COLUMNS)
            .agg(spans),
            "spans",
        )


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 20, radius: int = 3
) -> DataFrame:
    """Return every row with the `removed_spans` from `find_repeated_spans` deleted from its `text`.

    The first occurrence of a passage in the earliest document is kept. Spans align to chunk boundaries, so a few
    words at either end of a later copy also remain. With the defaults, a 50-word passage is almost always detected
    and one under 20 words never is, regardless of line wrapping.

    Null and empty texts are unchanged, and texts are chunked in full regardless of length. Rows with the same id
    and text count as one document and get the same result; null ids sort last. Other columns pass through, except
    an existing `removed_spans` column. Empty input gives an empty result.
    """
    joined = join_on_document_key(
        documents, find_repeated_spans(documents, min_words, radius)
    )
    spans = col("removed_spans")
    content = sanitize_text().cast("binary")
    retained_segments = zip_with(
        concat(array(lit(0)), spans["end"]),
        concat(spans["start"], array(length(content))),
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    text = when(spans.isNull(), col("text")).otherwise(
        array_join(retained_segments, "")
    )
    return joined.withColumns({"text": text, "removed_spans": coalesce(spans, array())})
