"""Vectorized byte-pair encoding (BPE) merges over many short sequences, stored as ragged NumPy arrays.

In each iteration every sequence merges its lowest-ranked pair, leftmost first on ties, which exactly matches the
merge order of the tokenizer libraries. Finished sequences are dropped from the arrays, so later iterations are cheap.

Each merge takes one iteration, so a long sequence, such as text without spaces, is processed in overlapping windows
that are stitched at a shared token. This is exact: a token sequence is the BPE encoding of its text if every adjacent
pair would remain unmerged in isolation, and every adjacent pair here remained unmerged in one of the windows.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice

import numpy as np

TOMBSTONE = -1

WINDOW, _STRIDE = 128, 104

_NO_RANK = 2**30


@dataclass(frozen=True)
class Merges:
    """BPE merge table of ranks and results, sorted by pair key. The last entry is a sentinel for unmergeable pairs."""

    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, merges: Iterable[tuple[int, int, int, int]]) -> "Merges":
        """Build the table from (left symbol, right symbol, rank, merged symbol) tuples."""
        rows = sorted(
            (left << 32 | right, rank, result) for left, right, rank, result in merges
        )
        return cls(
            *np.array([*rows, (2**63 - 1, _NO_RANK, TOMBSTONE)], np.int64).T.copy()
        )

    @property
    def none(self) -> int:
        return len(self.keys) - 1

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the table index of each pair, or the sentinel index if the pair has no merge rule."""
        keys = left << 32 | right
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, indices, self.none)


def _merge_vectorized(
    symbols: np.ndarray, lengths: np.ndarray, row_mask: np.ndarray, merges: Merges
) -> np.ndarray:
    """Apply merges to the ragged-array rows selected by `row_mask`, leaving the other rows unchanged."""
    symbols = symbols.astype(np.int64)
    row_mask = row_mask & (lengths > 1)
    positions = np.flatnonzero(np.repeat(row_mask, lengths))
    lengths = lengths[row_mask]
    pairs = merges.find(symbols[positions], np.roll(symbols[positions], -1))
    pairs[np.cumsum(lengths) - 1] = merges.none
    while len(lengths):
        ends = np.cumsum(lengths)
        best = np.minimum.reduceat(
            merges.ranks[pairs] << 32 | np.arange(len(pairs)), ends - lengths
        )
        is_active = best >> 32 < _NO_RANK
        merge_idx = best[is_active] & 0xFFFFFFFF
        symbols[positions[merge_idx]], symbols[positions[merge_idx + 1]] = (
            merges.results[pairs[merge_idx]],
            TOMBSTONE,
        )

        # Only the two pairs adjacent to a merge need a new lookup.
        pairs[merge_idx] = merges.none
        left = merge_idx[merge_idx > (ends - lengths)[is_active]]
        right = merge_idx[merge_idx + 2 < ends[is_active]]
        pairs[left - 1] = merges.find(
            symbols[positions[left - 1]], symbols[positions[left]]
        )
        pairs[right] = merges.find(
            symbols[positions[right]], symbols[positions[right + 2]]
        )

        keep_mask = np.repeat(is_active, lengths)
        keep_mask[merge_idx + 1] = False
        positions = positions[keep_mask]
        pairs = pairs[keep_mask]
        lengths = lengths[is_active] - 1
    return symbols


def _stitch_windows(
    symbols: np.ndarray,
    windows: Iterable[np.ndarray],
    remerge_window: Callable[[bytes], np.ndarray],
) -> np.ndarray:
    """Stitch merged windows into one row, re-merging from an earlier token boundary if an overlap shares no token."""
    merged, prev_end = np.empty_like(symbols), 0
    for index, window in enumerate(windows):
        start = index * _STRIDE
        lookback = WINDOW - _STRIDE
        end, match_offsets = start + len(window), [0]
        while start:
            match_offsets = np.flatnonzero(
                (window[: prev_end - start] == merged[start:prev_end])
                & (merged[start:prev_end] != TOMBSTONE)
            )
            if len(match_offsets):
                break
            start = max(prev_end - lookback, 0)
            lookback = 2 * lookback
            match_offsets = [0]
            while merged[start] == TOMBSTONE:
                start -= 1
            window = remerge_window(symbols[start:end].tobytes())
        merged[start + match_offsets[0] : end], prev_end = (
            window[match_offsets[0] :],
            end,
        )
    return merged


def merge_sequences(
    symbols: np.ndarray, offsets: np.ndarray, merges: Merges
) -> np.ndarray:
    """Merge each row of a ragged array. A merged symbol occupies its first position, with `TOMBSTONE` in the rest."""
    lengths = np.diff(offsets)
    symbols = _merge_vectorized(symbols, lengths, lengths <= WINDOW, merges)
    long_rows = [
        symbols[offsets[row] : offsets[row + 1]]
        for row in np.flatnonzero(lengths > WINDOW)
    ]
    windows_by_row = [
        [
            row[start : start + WINDOW]
            for start in range(0, len(row) - WINDOW + _STRIDE, _STRIDE)
        ]
        for row in long_rows
    ]

    def merge_windows(windows: list[np.ndarray]) -> list[np.ndarray]:
        sizes = np.array([len(window) for window in windows])
        return np.split(
            _merge_vectorized(np.concatenate(windows), sizes, sizes > 0, merges),
            np.cumsum(sizes)[:-1],
        )

    # Repetitive text misaligns the windows and re-merges the same ones many times, so cache the results.
    @lru_cache(maxsize=1024)
    def remerge_window(window: bytes) -> np.ndarray:
        return merge_windows([np.frombuffer(window, np.int64)])[0]

    merged_windows = iter(
        merge_windows(list(chain(*windows_by_row))) if long_rows else ()
    )
    for row, windows in zip(long_rows, windows_by_row, strict=True):
        row[:] = _stitch_windows(
            row, islice(merged_windows, len(windows)), remerge_window
        )
    return symbols
