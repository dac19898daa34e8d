"""Helpers for text batches as flat NumPy arrays. A ragged array is stored as flat values plus row offsets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to a ragged byte array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged byte array as an Arrow binary array without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode_values(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and each value's index into it."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def split_and_encode(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each byte in `split_mask`. Return the distinct segments, their indices and per-text offsets."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return *dictionary_encode_values(
        to_binary_array(data, boundaries)
    ), np.searchsorted(boundaries, offsets)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return word start positions, end positions and per-text word offsets."""
    is_word_byte = ~is_whitespace(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return (
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def dictionary_encode_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct words and each word's index into it."""
    words_and_gaps = to_binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    return dictionary_encode_values(
        words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
    )


def hash_binaries(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def compute_window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute one combined hash for each sliding window of `window_size` hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for shift in range(window_size):
        window_hashes = (
            window_hashes + hashes[shift : shift + n_windows]
        ) * _ODD_MULTIPLIER
    return window_hashes
