"""Word shingle sets for documents, and an exact prefix filter that prunes most of them before a similarity join.

Each shingle is encoded as a 63-bit token that sorts by length, descending, and then by hash. Sorted sets therefore
start with their longest shingles, which texts rarely share by chance. Similarities are integer percentages.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr
from xxhash import xxh3_64_intdigest

from tillroll.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    map_batch_slices,
    place,
    select_keyed_text,
)
from tillroll.llm.text_arrays import (
    to_list_array,
    dictionary_encode_words,
    hash_binaries,
    lengths_to_offsets,
    to_byte_buffer,
    compute_window_hashes,
    find_word_spans,
)

_HASH_BITS = 56
_MAX_LENGTH = 127


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingles, ASCII-lowercased. Shorter texts form one shingle."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    starts, ends, word_offsets = find_word_spans(data, offsets)
    vocabulary, word_ids = dictionary_encode_words(data, starts, ends)
    word_counts = np.diff(word_offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    pad_indices = np.repeat(word_offsets[1:], padding)
    hashes = compute_window_hashes(
        np.insert(hash_binaries(vocabulary)[word_ids], pad_indices, 0), width
    )
    byte_offsets = lengths_to_offsets(np.insert(ends - starts, pad_indices, 0))
    lengths = np.minimum(
        byte_offsets[width:] - byte_offsets[: len(hashes)], _MAX_LENGTH
    )
    tokens = (_MAX_LENGTH - lengths) << _HASH_BITS | (
        hashes >> (64 - _HASH_BITS)
    ).astype(np.int64)

    sets = []
    for start, end in pairwise(lengths_to_offsets(word_counts + padding).tolist()):
        sorted_tokens = np.sort(tokens[start : max(end - width + 1, start)])
        sets.append(sorted_tokens[sorted_tokens != np.append(-1, sorted_tokens[:-1])])
    return sets


def to_arrow_list_array(sets: list[np.ndarray]) -> pa.Array:
    """Convert token sets to an Arrow list array."""
    return to_list_array(
        np.concatenate(sets), lengths_to_offsets([len(tokens) for tokens in sets])
    )


def _prefix_slack(sizes: np.ndarray) -> np.ndarray:
    """Return how many shared tokens a prefix is sized to expose, which is more than a boilerplate phrase yields."""
    return 3 + sizes // 32


def compute_set_signatures(
    documents: DataFrame, width: int, threshold_percent: int
) -> DataFrame:
    """Return each row's key, `n_shingles`, `set_id` (the same for identical sets), `most_private` and `prefix`.

    The k-th shared token of two similar sets sorts near the start of both. A set that is similar to another thus
    has at most `most_private` prefix tokens that appear in no other prefix. Empty sets have a null `set_id`.
    """

    def compute_batch_signatures(batch: pa.RecordBatch) -> dict:
        sets = compute_shingle_sets(batch["text"], width)
        sizes = np.array([len(tokens) for tokens in sets])
        min_overlap = (threshold_percent * sizes + 99) // 100
        prefix_lengths = np.minimum(sizes, sizes - min_overlap + _prefix_slack(sizes))
        set_ids = np.array(
            [xxh3_64_intdigest(tokens.tobytes()) for tokens in sets], np.uint64
        )
        return {
            "n_shingles": sizes,
            "set_id": pa.array(set_ids.view(np.int64), mask=sizes == 0),
            "most_private": prefix_lengths
            - np.minimum(min_overlap, _prefix_slack(min_overlap)),
            "prefix": to_arrow_list_array(
                [
                    tokens[:length]
                    for tokens, length in zip(sets, prefix_lengths, strict=True)
                ]
            ),
        }

    schema = f"{KEY_SCHEMA}, n_shingles long, set_id long, most_private long, prefix array<long>"
    return map_batch_slices(
        select_keyed_text(documents), compute_batch_signatures, schema
    )


def deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per `set_id` with its earliest document's key, and `may_link` if it passes the prefix filter."""
    unshared_token_counts = (
        signatures.select("set_id", explode("prefix").alias("token"))
        .groupBy("token")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
        .filter("set_id = last")
        .groupBy("set_id")
        .agg(count("*").alias("private"))
    )
    distinct_sets = (
        signatures.filter("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min(place()).alias("first"), F.max("most_private").alias("most_private"))
    )
    return distinct_sets.join(unshared_token_counts, "set_id", "left").select(
        "set_id",
        *(f"first.{name}" for name in KEY_COLUMNS),
        expr("coalesce(private, 0) <= most_private AS may_link"),
    )
