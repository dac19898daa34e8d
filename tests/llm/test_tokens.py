import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import to_multiset, settings
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_words,
    table,
    get_tokenizer_path,
)
from tillroll.llm.byte_tokenizer import ByteTokenizer
from tillroll.llm.jobs import packed_pieces, read_corpus_table, token_counts
from tillroll.llm.packing import (
    compute_hilbert_keys,
    pack_documents,
    build_padded_sequences,
)
from tillroll.llm.token_counts import PieceModel, count_tokens

PIECES = get_tokenizer_path("piece_bpe_32k.model")
BYTES = get_tokenizer_path("byte_bpe_50k.json")


def make_edge_case_texts() -> list[str]:
    rng = random.Random(3)
    fragments = [*"  \n\n\taabeé×÷ÿ.,'s1#▁日🙂\u00a0\u2003\x1c\x00\r"]
    fragments += ["'ll", " the", "ing", "<s>", "<|endoftext|>", "\U0001fae0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(4000)]
    char_runs = [
        char * length + "x"
        for char in " a=\né"
        for length in (*range(1, 40), 127, 128, 129, 3000)
    ]
    unspaced_texts = [
        "".join(rng.choices(alphabet, k=3000))
        for alphabet in ("ab", "acgt", "的一是不了人我在")
    ]
    periodic_texts = [
        prefix + pattern * 700
        for prefix in ("", "x", "th")
        for pattern in ("ab", "the", "-", "00001", "  ")
    ]
    return [
        *texts,
        *char_runs,
        *unspaced_texts,
        *periodic_texts,
        "".join(generate_words(rng, 2000)),
    ]


def test_bpe_token_counts_match_sentencepiece():
    texts = make_edge_case_texts()
    expected = [
        len(ids) for ids in SentencePieceProcessor(model_file=PIECES).encode(texts)
    ]
    assert PieceModel.load(PIECES).count(pa.array(texts)).tolist() == expected


def test_byte_level_token_ids_match_reference_tokenizer():
    texts = make_edge_case_texts()
    reference_tokenizer = Tokenizer.from_file(BYTES)
    ids, offsets = ByteTokenizer.load(BYTES).encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        reference_tokenizer.encode(text).ids for text in texts
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer.load(get_tokenizer_path("word_bpe_49k.json"))


def test_token_counts_match_reference_on_edge_cases_and_full_table(spark, small_dir):
    reference_tokenizer = SentencePieceProcessor(model_file=PIECES)

    def reference_token_counts(rows):
        counts = (
            (
                doc_id,
                len((text or "").encode()),
                len(reference_tokenizer.encode(text or "")),
            )
            for doc_id, text in rows
        )
        return to_multiset((*row, row[2] > 4096) for row in counts)

    for rows in (
        make_edge_case_documents(),
        [(1, None), (2, ""), (3, " ".join("a" * 4096)), (4, " ".join("a" * 4097))],
        [],
    ):
        assert to_multiset(
            count_tokens(table(spark, rows, clashing=True), PIECES)
        ) == reference_token_counts(rows)
    corpus_rows = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(token_counts(spark, small_dir)) == reference_token_counts(
        corpus_rows
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packed_sequences_round_trip_edge_case_documents(spark):
    rows = make_edge_case_documents()
    reference_tokenizer = Tokenizer.from_file(BYTES)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pieces_df = pack_documents(table(spark, rows, clashing=True), BYTES, length=64)
    documents, position = [], 0
    sorted_pieces = pieces_df.orderBy("sequence_id", "offset").collect()
    for piece in sorted_pieces:
        assert (
            divmod(position, 64) == (piece.sequence_id, piece.offset)
            and piece.offset + piece.length <= 64
        )
        documents += [(piece.doc_id, [])] * (piece.start == 0)
        assert (piece.doc_id, piece.start) == (documents[-1][0], len(documents[-1][1]))
        documents[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
        position += piece.length
    expected = (
        (doc_id, *reference_tokenizer.encode(text or "").ids, 0)
        for doc_id, text in rows
    )
    assert to_multiset((doc_id, *ids) for doc_id, ids in documents) == to_multiset(
        expected
    )
    assert [piece.curve_key for piece in sorted_pieces] == sorted(
        piece.curve_key for piece in sorted_pieces
    )
    tied_doc_ids = [doc_id for doc_id, ids in documents if ids == [0]]
    assert tied_doc_ids == [1, 2, None]
    sequences = (
        build_padded_sequences(pieces_df, length=64, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    token_stream = b"".join(piece.ids for piece in sorted_pieces)
    assert b"".join(row.ids for row in sequences) == token_stream + b"\x07\0\0\0" * (
        -position % 64
    )


def test_packing_clusters_documents_by_topic(spark):
    rng = random.Random(4)
    topics = [generate_words(rng, 12) for _ in range(5)]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 5], k=300)))
        for doc_id in range(200)
    ]
    first_pieces = (
        pack_documents(table(spark, rows), BYTES)
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert np.mean(np.diff([piece.doc_id % 5 for piece in first_pieces]) == 0) > 0.8


def test_full_table_checksums_match_reference_and_empty_input_returns_no_rows(
    spark, tiny_dir
):
    reference_tokenizer = Tokenizer.from_file(BYTES)
    token_ids_by_doc = defaultdict(list)
    for row in read_corpus_table(spark, tiny_dir, "documents").collect():
        token_ids_by_doc[row.doc_id] = [*reference_tokenizer.encode(row.text).ids, 0]
    pieces = packed_pieces(spark, tiny_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        expected = np.array(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length],
            "<u4",
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected.tobytes()),
            len(token_ids_by_doc[piece.doc_id]),
        )
    assert pack_documents(table(spark, []), BYTES).collect() == []
