import random
from collections import Counter, defaultdict

import pytest

from tests.compare import to_multiset
from tests.llm.corpora import (
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_words,
    table,
    split_words,
)
from tillroll.llm import jaccard_join
from tillroll.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tillroll.llm.jobs import read_corpus_table, similarity_components


def reference_jaccard_join(rows, width, percent):
    """Cluster rows by exact Jaccard similarity, counting all shingle overlaps with a full inverted index."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    clusters = [{row_idx} for row_idx in range(len(rows))]
    for row_idx, (_, text) in enumerate(rows):
        words = split_words((text or "").encode().lower().decode())
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
        for other_idx, overlap in Counter(
            other_idx
            for shingle in shingle_sets[-1]
            for other_idx in inverted_index[shingle]
        ).items():
            if 100 * overlap >= percent * (
                len(shingle_sets[-1]) + len(shingle_sets[other_idx]) - overlap
            ):
                merged = clusters[row_idx] | clusters[other_idx]
                for member in merged:
                    clusters[member] = merged
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row_idx)
    cluster_doc_ids = (
        [rows[member][0] for member in members if rows[member][0] is not None]
        for members in clusters
    )
    return to_multiset(
        (row[0], len(shingles), min(doc_ids, default=None))
        for row, shingles, doc_ids in zip(
            rows, shingle_sets, cluster_doc_ids, strict=True
        )
    )


def generate_borderline_texts(rng):
    """Generate clusters and chains of edited copies on both sides of any threshold, plus texts sharing boilerplate."""
    boilerplate, texts = generate_words(rng, 60), []
    for size in (1, 3, 5, 8, 20, 30, 45, 60, 90, 150):
        variants = [generate_words(rng, size)]
        for _ in range(40):
            words = list(rng.choice([variants[0], variants[-1]]))
            for _ in range(rng.randint(1, 2)):
                pos = rng.randint(0, len(words))
                words[pos : pos + rng.randint(0, 1)] = rng.choices(
                    boilerplate[:3], k=rng.randint(0, 1)
                )
            variants.append(words)
        texts += variants[size % 2 :]
    texts += [boilerplate + generate_words(rng, rng.randint(0, 15)) for _ in range(60)]
    texts += [rng.choices("ab", k=rng.randint(0, 30)) for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("width", "percent", "group_tokens"),
    [(4, 85, 100_000), (5, 80, 600), (2, 60, 2000)],
)
def test_clusters_match_exact_jaccard_reference(
    spark, monkeypatch, width, percent, group_tokens
):
    monkeypatch.setattr(jaccard_join, "GROUP_TOKENS", group_tokens)
    rows = list(enumerate(generate_borderline_texts(random.Random(percent))))
    clusters_df = cluster_near_duplicates(table(spark, rows), width, percent).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert to_multiset(clusters_df) == reference_jaccard_join(rows, width, percent)


def test_handles_edge_cases_and_similarity_equal_to_threshold(spark):
    words = generate_words(random.Random(11), 14)
    rows = make_edge_case_documents() + [(63, "ONE\t")]
    rows += [
        (60, " ".join(words)),
        (61, " ".join(words[:12])),
        (62, " ".join(words[3:])),
    ]
    docs_df = table(spark, rows, clashing=True)
    assert to_multiset(
        cluster_near_duplicates(docs_df).select("doc_id", "n_shingles", "component_id")
    ) == reference_jaccard_join(rows, 5, 80)
    deduped_rows = drop_near_duplicates(docs_df).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        [1, 2, 3, None, None, 4, 5, 5, 6, 8, 9, 2**62, 60, 62]
    )
    assert preserves_conflicting_columns(deduped_rows)


def test_handles_full_and_empty_tables(spark, small_dir):
    rows = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(
        similarity_components(spark, small_dir)
    ) == reference_jaccard_join(rows, 4, 85)
    assert drop_near_duplicates(table(spark, [])).collect() == []
