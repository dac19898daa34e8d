import random

import numpy as np
import pyarrow as pa

from tests.llm.corpora import (
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_words,
    table,
    split_words,
)
from tillroll.llm.jobs import read_corpus_table
from tillroll.llm.substring_dedup import (
    _GEAR_TABLE,
    chunk_texts,
    compute_gear_hashes,
    remove_repeated_passages,
)


def digests(*texts):
    return chunk_texts(pa.array(texts), radius=3)["digests"].to_pylist()


def test_gear_hashes_match_reference_rolling_hash():
    data = np.random.default_rng(0).integers(0, 256, 500, np.uint8)
    expected_hashes = [0]
    for byte in data:
        expected_hashes.append(
            ((expected_hashes[-1] << 1) + int(_GEAR_TABLE[byte])) & 0xFFFF
        )
    assert compute_gear_hashes(data).tolist() == expected_hashes[1:]


def test_chunking_is_stable_under_insertion_and_independent_of_batch():
    words = generate_words(random.Random(6), 2000)
    original_digests, shifted_digests = digests(
        " ".join(words), " ".join([*words[:900], "inserted", *words[900:]])
    )
    assert (
        len(original_digests) > 200
        and len(set(original_digests) - set(shifted_digests)) <= 3
    )
    assert (
        digests("", "before it", " ".join(words), " ", "after")[2] == original_digests
    )


def test_chunking_ignores_whitespace_differences():
    rng = random.Random(5)
    words = generate_words(rng, 300)
    rewrapped_text = "\n " + "".join(
        word + rng.choice([" ", "  ", "\n", "\r\n", "\t"]) for word in words
    )
    original_digests, rewrapped_digests = digests(" ".join(words), rewrapped_text)
    assert len(original_digests) > 30 and rewrapped_digests == original_digests


def test_runs_of_a_repeated_word_produce_matching_chunks():
    first, second = digests(
        "Now " + "again " * 51, "and then " + "again " * 60 + "no more"
    )
    assert sum(digest in first for digest in second) >= 2


def test_keeps_only_first_occurrence_of_long_passages(spark):
    rng, rows = random.Random(7), []
    for i in range(150):
        passage = " ".join(generate_words(rng, 51 if i < 100 else 19))
        for doc_id in (i, 1000 + i):
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [
                            *generate_words(rng, rng.randint(0, 60)),
                            passage,
                            *generate_words(rng, 30),
                        ]
                    ),
                )
            )
    texts = dict(rows)
    deduplicated_rows = remove_repeated_passages(table(spark, rows)).collect()
    assert {
        row.doc_id for row in deduplicated_rows if row.text != texts[row.doc_id]
    } == set(range(1000, 1100))
    for row in deduplicated_rows:
        content = texts[row.doc_id].encode()
        for span in reversed(row.removed_spans):
            removed_text = content[span.start : span.end].decode()
            assert (
                removed_text.strip() in texts[row.doc_id - 1000]
                and len(split_words(removed_text)) == span.words
            )
            content = content[: span.start] + content[span.end :]
        assert row.text == content.decode()


def test_removes_rewrapped_passage_and_preserves_surrounding_whitespace(spark):
    rng = random.Random(9)
    passage = generate_words(rng, 80)
    prefix = "  ".join(generate_words(rng, 30))
    suffix = "\t".join(generate_words(rng, 30))
    rows = [(1, " ".join(passage)), (2, "\r\n".join([prefix, *passage, suffix]))]
    first, second = (
        remove_repeated_passages(table(spark, rows)).orderBy("doc_id").collect()
    )
    assert (
        first.text == rows[0][1]
        and second.text.startswith(prefix)
        and second.text.endswith(suffix)
    )
    assert len(split_words(second.text)) == 140 - second.removed_spans[0].words < 90


def test_handles_edge_cases_and_empty_input(spark):
    passage = " ".join(generate_words(random.Random(8), 80))
    rows = make_edge_case_documents() + [(40, f"{passage} between {passage}")]
    deduplicated_rows = remove_repeated_passages(
        table(spark, rows, clashing=True)
    ).collect()
    changed_texts = {
        row.doc_id: row.text for row in deduplicated_rows if row.removed_spans
    }
    assert len(deduplicated_rows) == len(rows) and preserves_conflicting_columns(
        deduplicated_rows
    )
    assert all(
        (row.doc_id, row.text) in rows
        for row in deduplicated_rows
        if not row.removed_spans
    )
    assert changed_texts.pop(40).count(passage) == 1 and changed_texts == {
        7: "",
        None: "",
    }
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_full_table_removals_agree_with_brute_force_ngram_search(spark, small_dir):
    docs_df = read_corpus_table(spark, small_dir, "documents").select("doc_id", "text")
    texts = dict(docs_df.orderBy("doc_id").collect())

    def count_repeated_words(ngram_size):
        """Count the words in each document that are covered by a previously seen n-gram."""
        seen_hashes, counts = set(), {}
        for doc_id, text in texts.items():
            words = split_words(text)
            covered_positions = set()
            for start in range(len(words) - ngram_size + 1):
                if (
                    ngram_hash := hash(tuple(words[start : start + ngram_size]))
                ) in seen_hashes:
                    covered_positions.update(range(start, start + ngram_size))
                seen_hashes.add(ngram_hash)
            counts[doc_id] = len(covered_positions)
        return counts

    deduplicated_rows = remove_repeated_passages(docs_df).collect()
    removed_counts = {
        row.doc_id: len(split_words(texts[row.doc_id])) - len(split_words(row.text))
        for row in deduplicated_rows
    }
    expected_counts = count_repeated_words(51)
    max_counts = count_repeated_words(5)
    assert (
        np.mean(
            [removed_counts[doc_id] > 0 for doc_id in texts if expected_counts[doc_id]]
        )
        >= 0.9
    )
    assert sum(
        min(removed_counts[doc_id], expected_counts[doc_id]) for doc_id in texts
    ) >= 0.9 * sum(expected_counts.values())
    assert all(removed_counts[doc_id] <= max_counts[doc_id] for doc_id in texts)
