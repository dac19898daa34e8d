"""Batch text encoding with a byte-level BPE tokenizer.

The tokenizers library spends most of its time re-encoding repeated words. This module splits texts at boundaries
where the library's pre-tokenizer must also split, and encodes each distinct chunk once per batch: plain Latin words
with vectorized array operations, everything else with the library. The token ids are identical to the library's.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillroll.llm.pair_merging import TOMBSTONE, Merges, merge_sequences
from tillroll.llm.text_arrays import (
    split_and_encode,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_byte_buffer,
)

# Bytes that end a word. None of them starts a contraction or appears in common special tokens.
_IS_WORD_DELIMITER = np.isin(np.arange(256), list(b'\t\n\r .,;:!?")#*$%&'))


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: printable bytes to themselves, the rest in order from U+0100."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def _latin_letter_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that encode A-Z, a-z and À-ÿ, excluding the symbols × and ÷."""
    case_folded = data | 0x20
    is_accented = (np.roll(data, 1) == 0xC3) & (case_folded != 0xB7)
    return (
        ((case_folded >= ord("a")) & (case_folded <= ord("z")))
        | is_accented
        | np.roll(is_accented, -1)
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that start a pre-token in any wider context, where splitting does not change tokens."""
    is_letter = _latin_letter_mask(data)
    is_visible = (data > ord(" ")) & (data < 0x7F)
    delimiter_after_word = np.roll(is_letter, 1) & _IS_WORD_DELIMITER[data]
    space_after_visible = np.roll(is_visible, 1) & (data == ord(" "))
    letter_after_newline = (
        is_letter & np.roll(data == ord("\n"), 1) & np.roll(is_visible, 2)
    )
    return delimiter_after_word | space_after_visible | letter_after_newline


@dataclass(frozen=True)
class ByteTokenizer:
    library: Tokenizer
    merges: Merges
    byte_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> "ByteTokenizer":
        """Load a tokenizer from a `.json` file. Raises `ValueError` unless it is plain byte-level BPE."""
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain_bpe = (
            (
                model["type"],
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            == ("BPE", "ByteLevel", True)
            and not (config["normalizer"] or pre_tokenizer.get("add_prefix_space"))
            and not any(
                map(
                    model.get,
                    (
                        "dropout",
                        "ignore_merges",
                        "continuing_subword_prefix",
                        "end_of_word_suffix",
                    ),
                )
            )
        )
        if not is_plain_bpe or not all(
            map(cls._survives_cutting, config["added_tokens"])
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        tokenizer = Tokenizer.from_str(config_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocab = model["vocab"]
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = Merges.of(
            (vocab[left], vocab[right], rank, vocab[left + right])
            for rank, (left, right) in enumerate(merge_pairs)
        )
        return cls(
            tokenizer,
            merges,
            np.array([vocab[char] for char in _build_byte_alphabet()]),
        )

    @staticmethod
    def _survives_cutting(added_token: dict) -> bool:
        data = np.frombuffer(f"a{added_token['content']}".encode(), np.uint8)
        is_bracketed = added_token["content"].startswith(("<", "["))
        return is_bracketed and not (
            added_token["lstrip"]
            or added_token["rstrip"]
            or added_token["single_word"]
            or _safe_split_mask(data).any()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged array of token ids and offsets, without adding special tokens."""
        data, offsets = to_byte_buffer(texts)
        distinct_chunks, chunk_indices, text_offsets = split_and_encode(
            data, offsets, _safe_split_mask(data)
        )
        token_ids, starts, lengths = self._encode_parts(distinct_chunks)
        lengths = lengths[chunk_indices]
        return (
            token_ids[concat_ranges(starts[chunk_indices], lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def _encode_parts(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with each chunk's start offset and token count."""
        data, offsets = to_byte_buffer(chunks)
        is_word = row_sums(~_latin_letter_mask(data), offsets) == (
            data[offsets[:-1]] == ord(" ")
        )
        word_indices = np.flatnonzero(is_word)
        fallback_indices = np.flatnonzero(~is_word)

        data, offsets = to_byte_buffer(chunks.take(word_indices))
        merged_ids = merge_sequences(self.byte_ids[data], offsets, self.merges)
        fallback_chunks = (
            chunks.take(fallback_indices).cast(pa.large_string()).to_pylist()
        )
        fallback_ids = [
            self.library.encode(chunk, add_special_tokens=False).ids
            for chunk in fallback_chunks
        ]

        token_ids = np.concatenate(
            [
                merged_ids[merged_ids != TOMBSTONE],
                np.array(
                    [token_id for ids in fallback_ids for token_id in ids], np.int64
                ),
            ]
        )
        lengths = np.concatenate(
            [
                row_sums(merged_ids != TOMBSTONE, offsets),
                np.array(list(map(len, fallback_ids)), np.int64),
            ]
        )
        original_order = np.argsort(
            np.concatenate([word_indices, fallback_indices]), kind="stable"
        )
        return (
            token_ids.astype(np.uint32),
            lengths_to_offsets(lengths)[original_order],
            lengths[original_order],
        )
