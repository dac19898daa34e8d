"""Sequence packing in Hilbert curve order, so that each training sequence contains related documents.

Each document's token ids are feature-hashed into a vector, randomly projected to a few dimensions, and mapped to
a Hilbert key. Documents are range-sorted by that key, concatenated, and split at every multiple of the sequence
length. Only the last sequence needs padding.

Texts are tokenized once. The sort and running total process only keys and lengths, and ties are broken by row id,
so duplicates spread across tasks without skew. Token ids are shuffled once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
)

from tillroll.llm.byte_tokenizer import ByteTokenizer
from tillroll.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    broadcast_model,
    map_batch_slices,
    checkpoint_to_parquet,
    select_keyed_text,
)
from tillroll.llm.text_arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
)
from tillroll.operators.ranking import with_running_totals

_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, curve_key long"
_VECTOR_BITS = 9
_KEY_BITS = 62


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of `bits`-bit coordinates (Skilling, 2004)."""
    axes = list(cells.T.astype(np.int64))
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in range(len(axes)):
            is_bit_set = (axes[axis] >> level & 1) == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axes[axis]) & low_mask)
            axes[axis] = axes[axis] ^ swap_mask
            axes[0] = axes[0] ^ np.where(is_bit_set, low_mask, swap_mask)
    keys, bit = np.zeros(len(cells), np.int64), 0
    for level in range(bits - 1, -1, -1):
        for coordinates in axes:
            # Decode the interleaved bits, which form a Gray code.
            bit = bit ^ (coordinates >> level & 1)
            keys = keys << 1 | bit
    return keys


def compute_curve_keys(
    token_ids: np.ndarray, offsets: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Return the Hilbert key of each row in a ragged array of token ids."""
    num_rows = len(offsets) - 1
    num_buckets = 1 << _VECTOR_BITS
    buckets = token_ids * np.uint32(0x9E3779B1) >> (32 - _VECTOR_BITS)
    counts = np.bincount(
        np.repeat(np.arange(num_rows) * num_buckets, np.diff(offsets)) + buckets,
        minlength=num_rows * num_buckets,
    )
    # Square roots of relative frequencies give unit vectors and keep common tokens from dominating.
    vectors = np.sqrt(
        counts.reshape(num_rows, num_buckets) / np.maximum(np.diff(offsets), 1)[:, None]
    )
    directions = np.random.RandomState(seed).standard_normal((dimensions, num_buckets))
    points = np.column_stack(
        [(vectors * direction).sum(axis=1) for direction in directions]
    )
    bits = _KEY_BITS // dimensions
    return compute_hilbert_keys(
        np.minimum((np.tanh(points / 2) + 1) * 2 ** (bits - 1), 2**bits - 1), bits
    )


def _split_into_pieces(batch: pa.RecordBatch, id_dtype: np.dtype, length: int) -> dict:
    """Split documents at sequence boundaries, given their `end` offsets in the global token stream."""
    data, offsets = to_byte_buffer(batch["ids"])
    doc_ends = batch["end"].to_numpy()
    doc_starts = doc_ends - batch["doc_tokens"].to_numpy()
    piece_counts = (doc_ends - 1) // length - doc_starts // length + 1
    row_indices = np.repeat(np.arange(len(batch)), piece_counts)
    sequence_ids = concat_ranges(doc_starts // length, piece_counts)
    piece_starts = np.maximum(sequence_ids * length, doc_starts[row_indices])
    piece_lengths = (
        np.minimum((sequence_ids + 1) * length, doc_ends[row_indices]) - piece_starts
    )
    return {
        **{
            name: batch[name].take(row_indices)
            for name in ("doc_id", "doc_tokens", "curve_key")
        },
        "start": piece_starts - doc_starts[row_indices],
        "length": piece_lengths,
        "ids": to_binary_array(
            data.view(id_dtype).astype("<u4").view(np.uint8),
            4 * lengths_to_offsets(piece_lengths),
        ),
        "sequence_id": sequence_ids,
        "offset": piece_starts % length,
    }


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    length: int = 1024,
    eos_id: int = 0,
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences of at most `length` tokens, returning one row per document piece.

    A document consists of its token ids followed by `eos_id`, `doc_tokens` in total. A piece stores `length` of them
    from `start` as little-endian 32-bit `ids`, and sits at `offset` in `sequence_id`. Sequences are numbered from 0
    in Hilbert curve order, and `curve_key` is the document's Hilbert key.

    A null or empty text yields only `eos_id`, and a long text spans multiple sequences. Ties are broken by `doc_id`,
    nulls last. Every row is packed, including duplicates and null ids, and other columns are ignored. Empty input
    returns an empty result. The tokenizer (a few megabytes) is loaded on the driver and broadcast.
    """
    tokenizer = ByteTokenizer.load(tokenizer_path)
    id_dtype = np.min_scalar_type(
        max(tokenizer.library.get_vocab_size() - 1, eos_id)
    ).newbyteorder("<")
    broadcast_tokenizer = broadcast_model(documents.sparkSession, tokenizer)

    def tokenize(batch: pa.RecordBatch) -> dict:
        token_ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
        ids_with_eos = np.insert(token_ids.astype(id_dtype), offsets[1:], eos_id)
        doc_tokens = np.diff(offsets) + 1
        return {
            "curve_key": compute_curve_keys(token_ids, offsets, dimensions, seed),
            "doc_tokens": doc_tokens,
            "ids": to_binary_array(
                ids_with_eos.view(np.uint8),
                lengths_to_offsets(doc_tokens) * id_dtype.itemsize,
            ),
        }

    tokenized = map_batch_slices(
        select_keyed_text(documents),
        tokenize,
        f"{KEY_SCHEMA}, curve_key long, doc_tokens long, ids binary",
    )
    tokenized = checkpoint_to_parquet(
        tokenized.withColumn("row", monotonically_increasing_id()), "ids"
    )
    sort_columns = ["curve_key", *KEY_COLUMNS, "row"]
    end_offsets = with_running_totals(
        tokenized.select(*sort_columns, "doc_tokens"),
        list(map(asc_nulls_last, sort_columns)),
        {"end": col("doc_tokens")},
    )
    docs_with_offsets = tokenized.select("row", "ids").join(
        end_offsets.drop("text_hash"), "row"
    )
    return map_batch_slices(
        docs_with_offsets,
        lambda batch: _split_into_pieces(batch, id_dtype, length),
        _PIECES_SCHEMA,
        by="ids",
    )


def build_padded_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `ids` padded to `length`, the unpadded `n_tokens` and ordered `doc_ids`.

    Null and duplicate document ids are preserved, and a long document appears in every sequence it spans. Offsets
    are unique within a sequence, so there are no ties. Other columns are ignored. Empty input returns no rows.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids", "doc_id")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate(col("parts.ids"), lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(token_ids, 4 * length, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
    )
