import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import to_multiset
from tests.llm.corpora import make_edge_case_documents, table, split_words
from tillroll.llm import source_mixing
from tillroll.llm.jobs import mixed_word_counts, read_corpus_table
from tillroll.llm.source_mixing import (
    build_block_texts,
    mix_sources,
    permute_index,
    sample_shard_counts,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def compute_capped_targets(source_sizes: Counter) -> dict:
    """Cap each source's target at twice its size, redistributing the excess until no target exceeds its cap."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        budget = Fraction(3, 2) * sum(source_sizes.values()) - sum(targets.values())
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not sources_over_cap:
            return targets | allocations
        for source in sources_over_cap:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(sampled_rows: list, input_rows: list[tuple]) -> None:
    source_sizes = Counter()
    sampled_totals = Counter()
    for _, text, source in input_rows:
        source_sizes[source] += len(split_words(text))
    targets = compute_capped_targets(source_sizes)
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in sampled_rows
    ) == to_multiset((i, len(split_words(t)), s) for i, t, s in input_rows)
    for row in sampled_rows:
        sampled_totals[row.source] += row.taken
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        epochs = row.target / max(row.source_size, 1)
        assert int(epochs) * row.size <= row.taken <= min(int(epochs) + 1, 2) * row.size
    assert all(
        abs(sampled_totals[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_permute_index_is_a_key_dependent_permutation_for_every_size(spark):
    cases_df = spark.range(1, 40).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS index"
    )
    permuted_cols = (
        permute_index(col("index"), col("size"), lit(key)).alias(f"key{key}")
        for key in (1, 2)
    )
    rows = cases_df.select("*", *permuted_cols).collect()
    for key in ("key1", "key2"):
        assert to_multiset((row.size, row[key]) for row in rows) == to_multiset(
            (row.size, row["index"]) for row in rows
        )
    assert (
        sum(row.key1 == row["index"] or row.key1 == row.key2 for row in rows)
        < len(rows) / 6
    )


def test_shard_counts_are_multinomial_and_never_exceed_remaining():
    rng = np.random.default_rng(0)
    remaining = np.array([5000, 2000, 1000, 0])
    counts = np.array([sample_shard_counts(rng, remaining, 80) for _ in range(4000)])
    probs = remaining / remaining.sum()
    assert counts.mean(axis=0) == pytest.approx(80 * probs, rel=0.02)
    assert counts.var(axis=0) == pytest.approx(80 * probs * (1 - probs), rel=0.1)
    assert sample_shard_counts(rng, np.array([3, 0, 1, 2]), 6).tolist() == [3, 0, 1, 2]


def test_blocks_match_sampled_word_counts_and_shards_are_balanced(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "SHARDS_PER_DEAL", 3)
    rng = random.Random(4)
    rows = [
        (
            doc_id,
            " ".join(f"{doc_id}:{position}" for position in range(rng.randint(0, 60))),
            rng.choice("aaaabbccde"),
        )
        for doc_id in range(150)
    ]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    mix = mix_sources(docs_df, (5, 2, 1), share=1.5, block_words=16, shard_blocks=25)
    sampled_rows = mix.taken().collect()
    blocks = build_block_texts(mix, docs_df).collect()
    assert_meets_targets(sampled_rows, rows)

    word_counts = Counter(word for block in blocks for word in block.text.split())
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert max(word_counts.values()) == 2 and words_per_doc == Counter(
        {row.doc_id: row.taken for row in sampled_rows}
    )
    length_counts = Counter(len(block.text.split()) for block in blocks)
    assert max(length_counts) == 16 and length_counts[16] >= len(blocks) - 2 * 5
    shard_sizes = Counter(block.shard for block in blocks)
    assert (
        sorted(shard_sizes) == list(range(len(shard_sizes)))
        and min(shard_sizes.values()) + 1 >= max(shard_sizes.values()) <= 25
    )
    assert all(block.slot < shard_sizes[block.shard] for block in blocks)

    repartitioned_mix = mix_sources(
        docs_df.repartition(5), (5, 2, 1), share=1.5, block_words=16, shard_blocks=25
    )
    assert to_multiset(build_block_texts(repartitioned_mix, docs_df)) == to_multiset(
        blocks
    )


def test_handles_edge_cases_and_empty_input(spark):
    sources = ["é", "Z", None, "", "a"]
    rows = [
        (*row, sources[(row[0] or 0) % 5]) for row in make_edge_case_documents()
    ] + [(10, None, "hollow")]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA, clashing=True).selectExpr(
        "*", "1 AS size", "2 AS target", "3 AS taken"
    )
    assert_meets_targets(
        mix_sources(docs_df, (5, 2, 1), share=1.5).taken().collect(), rows
    )
    assert mix_sources(table(spark, [], DOCUMENTS_SCHEMA), (1,)).taken().collect() == []


def test_named_weights_exclude_unlisted_sources_and_respect_epoch_cap(spark):
    rows = [(1, "a b c", "wanted"), (2, "d e f g", "other"), (3, "h", None)]
    mix = mix_sources(
        table(spark, rows, DOCUMENTS_SCHEMA), {"wanted": 0.1}, share=4, most_passes=3
    )
    assert to_multiset(mix.taken().select("doc_id", "target", "taken")) == to_multiset(
        [(1, 9, 9), (2, 0, 0), (3, 0, 0)]
    )
    assert "Broadcast" not in mix.blocks._jdf.queryExecution().executedPlan().toString()


def test_full_table_meets_source_targets(spark, small_dir):
    rows = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_meets_targets(mixed_word_counts(spark, small_dir).collect(), rows)
