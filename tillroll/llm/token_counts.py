"""Token counts for a SentencePiece BPE model, using vectorized merges applied in rank order.

Texts are split into pre-tokens at boundaries that no piece in the model can span. The distinct pre-tokens of a
batch are merged together in one vectorized operation, and the remaining symbols are counted. The sentencepiece
library is only used to load and validate the model. The job is a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.llm.frames import broadcast_model, map_batch_slices, sanitize_text
from tillroll.llm.pair_merging import TOMBSTONE, Merges, merge_sequences
from tillroll.llm.text_arrays import (
    split_and_encode,
    lengths_to_offsets,
    row_sums,
    to_byte_buffer,
)

_SPACE_MARK = "▁"
_CODE_POINTS = 0x110000

# Token counts for these texts expose models that normalize, trim or split their input differently.
_PROBE_TEXTS = [
    "Hello  world ",
    " ﬁn de siècle\n\t",
    "ＡＢＣ 12345 \U0001fae0",
    "<s>unbelievable</s>",
    " " * 40,
]


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback. Characters use their code point as symbol id; longer pieces get higher ids."""

    merges: Merges
    is_character_piece: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a `.model` file. Raise ValueError if it normalizes input or is not word-wise BPE with byte fallback."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(piece_id).replace(
                _SPACE_MARK, " "
            ): processor.get_score(piece_id)
            for piece_id in range(processor.get_piece_size())
            if not any(check(piece_id) for check in special_checks)
        }
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        symbol_ids = {piece: _CODE_POINTS + i for i, piece in enumerate(scores)}
        symbol_ids |= {
            character: ord(character) for piece in scores for character in piece
        }
        merges = Merges.of(
            (
                symbol_ids[piece[:split]],
                symbol_ids[piece[split:]],
                ranks[score],
                symbol_ids[piece],
            )
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        )
        is_piece = np.zeros(_CODE_POINTS, bool)
        is_piece[[ord(piece) for piece in scores if len(piece) == 1]] = True
        model = cls(merges, is_piece)
        spans_words = any(" " in piece.lstrip(" ") for piece in scores)
        if spans_words or model.count(pa.array(_PROBE_TEXTS)).tolist() != [
            len(ids) for ids in processor.encode(_PROBE_TEXTS)
        ]:
            raise ValueError(
                f"{path} is not a word-wise BPE model with byte fallback and no normalisation"
            )
        return model

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        data, offsets = to_byte_buffer(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        )
        is_space = data == ord(" ")
        pre_tokens, pre_token_ids, pre_token_offsets = split_and_encode(
            data, offsets, is_space & ~np.roll(is_space, 1)
        )
        return row_sums(self._count_each(pre_tokens)[pre_token_ids], pre_token_offsets)

    def _count_each(self, pre_tokens: pa.Array) -> np.ndarray:
        code_points = np.frombuffer(
            to_byte_buffer(pre_tokens)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        offsets = lengths_to_offsets(
            pc.utf8_length(pre_tokens.cast(pa.large_string())).to_numpy()
        )
        symbols = merge_sequences(code_points, offsets, self.merges)
        token_counts = (symbols != TOMBSTONE).astype(np.int64)
        # Byte fallback: an unmerged, out-of-vocabulary character counts as one token per UTF-8 byte.
        oov_indices = np.flatnonzero(
            (symbols == code_points) & ~self.is_character_piece[code_points]
        )
        token_counts[oov_indices] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[oov_indices], side="right"
        )
        return row_sums(token_counts, offsets)


def count_tokens(
    documents: DataFrame, model_path: str, max_tokens: int = 4096
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes` in UTF-8, `n_tokens`, and an `over_limit` flag for exceeding `max_tokens`.

    Counts match the sentencepiece library without BOS or EOS tokens; strings such as `<s>` are treated as plain
    text. Null or empty text has 0 bytes and 0 tokens, and texts are never truncated. Each input row produces one
    output row regardless of its id, and other columns are ignored. Empty input gives an empty result. The model
    file is read on the driver, and its lookup tables (a few megabytes) are broadcast.
    """
    model = broadcast_model(documents.sparkSession, PieceModel.load(model_path))
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))

    def count_batch(batch: pa.RecordBatch) -> dict:
        return {
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": model.value.count(batch["text"]),
        }

    counts = map_batch_slices(
        texts, count_batch, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts.withColumn("over_limit", col("n_tokens") > max_tokens)
