"""Text statistics used by the quality rules, computed over each document's full text."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.llm.frames import map_batch_slices, select_keyed_text
from tillroll.llm.text_arrays import (
    dictionary_encode_values,
    dictionary_encode_words,
    hash_binaries,
    row_sums,
    to_byte_buffer,
    compute_window_hashes,
    find_word_spans,
)

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the be to of and that have with a in is it for as was on
    der die das und ist zu den mit von nicht ein für
    le la les de des du et un une est que qui pour
    el los las y en del se por con una para no
""".split()

# Common English insults.
INSULTS = "idiot moron imbecile stupid loser scum jerk dumb bastard pathetic worthless disgusting".split()

# Byte classes. A non-ASCII character counts as one letter, identified by its UTF-8 lead byte.
_LETTERS = [
    *range(ord("a"), ord("z") + 1),
    *range(ord("A"), ord("Z") + 1),
    *range(0xC0, 0x100),
]
_BYTE_CLASSES = {
    "word_chars": [
        byte
        for byte in range(0x100)
        if not bytes([byte]).isspace() and not 0x80 <= byte < 0xC0
    ],
    "n_symbols": list(b"#*$%&|<>"),
    "n_letters": _LETTERS,
    "n_capitals": list(range(ord("A"), ord("Z") + 1)),
}
_SENTENCE_TERMINATORS = tuple(char.encode() for char in '.!?"…”。')
WORD_PUNCTUATION = ".,;:!?\"'()"

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letters",
    "n_capitals",
    "n_lines",
    "n_ended_lines",
    "n_stutters",
    "n_letterless",
    "n_stop_words",
    "n_insults",
)


def _count_byte_classes(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    histograms = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    return {
        name: histograms[:, byte_values].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }


def _count_lines(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.rstrip().endswith(_SENTENCE_TERMINATORS) for line in lines),
    )


def _mark_repeated_windows(
    word_hashes: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same document."""
    window_hashes = compute_window_hashes(word_hashes, REPEAT_WINDOW)
    valid_starts = np.flatnonzero(
        doc_indices[: len(window_hashes)] == doc_indices[REPEAT_WINDOW - 1 :]
    )
    _, ngram_ids = dictionary_encode_values(
        pa.array(
            window_hashes[valid_starts] + doc_indices[valid_starts].astype(np.uint64)
        )
    )
    repeated_starts = valid_starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(word_hashes), bool)
    for shift in range(REPEAT_WINDOW):
        mask[repeated_starts + shift] = True
    return mask


def _compute_batch_signals(
    batch: pa.RecordBatch, insults: Sequence[str]
) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffer(batch["text"])
    starts, ends, word_offsets = find_word_spans(data, offsets)
    vocabulary, word_ids = dictionary_encode_words(data, starts, ends)
    doc_indices = np.repeat(np.arange(len(batch)), np.diff(word_offsets))
    vocab_bytes, vocab_offsets = to_byte_buffer(vocabulary)
    normalized_vocab = pc.utf8_trim(
        pc.utf8_lower(vocabulary.cast(pa.large_string())), WORD_PUNCTUATION
    )

    def match_words(word_list: Sequence[str]) -> np.ndarray:
        return pc.is_in(
            normalized_vocab, pa.array(word_list, normalized_vocab.type)
        ).to_numpy(zero_copy_only=False)[word_ids]

    word_masks = {
        "n_repeat_words": _mark_repeated_windows(
            hash_binaries(vocabulary)[word_ids], doc_indices
        ),
        "n_stutters": (np.diff(word_ids, prepend=-1) == 0)
        & (np.diff(doc_indices, prepend=-1) == 0),
        "n_letterless": (row_sums(np.isin(vocab_bytes, _LETTERS), vocab_offsets) == 0)[
            word_ids
        ],
        "n_stop_words": match_words(STOP_WORDS),
        "n_insults": match_words(insults),
    }
    line_counts = np.array(
        [_count_lines(data[start:end].tobytes()) for start, end in pairwise(offsets)]
    )
    return {
        "n_words": np.diff(word_offsets),
        **_count_byte_classes(data, offsets),
        **{name: row_sums(mask, word_offsets) for name, mask in word_masks.items()},
        **dict(
            zip(("n_lines", "n_dup_lines", "n_ended_lines"), line_counts.T, strict=True)
        ),
    }


def compute_text_signals(
    documents: DataFrame,
    insults: Sequence[str] = INSULTS,
    passthrough_cols: Sequence[Column] = (),
) -> DataFrame:
    """Return each row's key, any `passthrough_cols` and the counts in `SIGNALS`, all 0 for null or empty text.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points. Blank lines are ignored;
    `n_dup_lines` counts lines identical to an earlier line. `n_repeat_words` counts words covered by a 5-gram that
    repeats within the text, `n_stutters` words identical to the previous word, and `n_letterless` words with no
    letters.
    """
    texts = select_keyed_text(documents, *passthrough_cols)
    schema = StructType(
        [
            *texts.drop("text").schema,
            *(StructField(name, LongType()) for name in SIGNALS),
        ]
    )
    return map_batch_slices(
        texts, partial(_compute_batch_signals, insults=insults), schema
    )
