import random

import numpy as np
import pytest

from tests.compare import to_multiset
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_prose,
    get_reference_sql_rows,
    table,
    write_corpus,
)
from tillroll.llm.filter_audit import (
    REPEATED,
    audit_filters,
    failure_masks,
    count_survivors_by_subset,
)
from tillroll.llm.jobs import filter_order_steps

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality long, toxic long"


@pytest.mark.parametrize("n_filters", [1, 3, 5, 7])
def test_survivor_counts_match_brute_force_for_every_subset(n_filters):
    rng = np.random.default_rng(n_filters)
    masks = rng.permutation(2**n_filters)[: 2**n_filters * 3 // 4]
    weights = rng.integers(0, 2**40, (len(masks), 3))
    expected = [
        weights[masks & subset == 0].sum(axis=0) for subset in range(2**n_filters)
    ]
    assert np.array_equal(
        count_survivors_by_subset(masks, weights, n_filters), expected
    )


def test_two_filter_audit_matches_hand_computed_values(spark):
    rows = [
        (1, "a", "en"),
        (2, "a", "en"),
        (3, "a b", "en"),
        (4, "a b", "en"),
        (5, "c", "en"),
    ]
    labels_df = table(spark, [(2, 1, 0), (4, 1, 1), (4, 0, 1)], LABELS_SCHEMA)
    steps_df = audit_filters(
        table(spark, rows, DOCUMENTS_SCHEMA),
        labels_df,
        {"S": "size(words) < 2", "R": REPEATED},
    )
    assert sorted(tuple(row)[1:] for row in steps_df.collect()) == [
        ("RS", 1, 3, 2, 0, 1, 2, 1, 3),
        ("RS", 2, 1, 2, 1, 2, 0, 0, 5),
        ("SR", 1, 2, 3, 0, 2, 1, 0, 5),
        ("SR", 2, 1, 1, 1, 1, 1, 1, 3),
    ]


def test_failure_masks_at_filter_thresholds(spark):
    words = [f"w{i}" for i in range(200)]
    expected_masks = {
        " ".join(words): 0,
        " ".join(words[1:]): 0b00001,
        " ".join(words[:100] * 2): 0,
        " ".join(words[:100] * 2 + ["w0"]): 0b00010,
        "ABC" + "é" * 97: 0b00001,
        "ABC" + "é" * 96: 0b00101,
        "a|b": 0b01001,
    }
    masks_df = failure_masks(
        table(
            spark,
            [(doc_id, text, None) for doc_id, text in enumerate(expected_masks)],
            DOCUMENTS_SCHEMA,
        )
    )
    assert [row.mask for row in masks_df.orderBy("doc_id").collect()] == list(
        expected_masks.values()
    )


def test_edge_cases_match_reference_sql(spark, tmp_path):
    rng = random.Random(3)
    rows = (
        make_edge_case_documents()
        + [(100 + i, "BUY $ " * 150) for i in range(40)]
        + [(50, generate_prose(rng, 30))]
    )
    docs_df = table(
        spark,
        [(*row, rng.choice(["en", "", None, "de"])) for row in rows],
        DOCUMENTS_SCHEMA,
        clashing=True,
    )
    docs_df = docs_df.selectExpr("*", "'mine' AS part", "1 AS mask", "'x' AS words")
    labels = [
        (4, 1, 0),
        (4, 1, 1),
        (7, None, 1),
        (None, 1, 1),
        (101, 1, None),
        (999, 1, 1),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=docs_df.toArrow(),
        labels=table(spark, labels, LABELS_SCHEMA).toArrow(),
    )
    steps = to_multiset(filter_order_steps(spark, data_dir))
    assert len(steps) == 3 * 600 and steps == to_multiset(
        get_reference_sql_rows(filter_order_steps, data_dir, "documents", "labels")
    )


def test_handles_empty_tables(spark):
    assert (
        audit_filters(
            table(spark, [], DOCUMENTS_SCHEMA), table(spark, [(1, 1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )
    unlabelled_df = audit_filters(
        table(spark, [(1, None, None)], DOCUMENTS_SCHEMA),
        table(spark, [], LABELS_SCHEMA),
    )
    assert to_multiset(
        unlabelled_df.select("part", "good_lost", "toxic_lost")
    ) == to_multiset([("", 0, 0)] * 600)


def test_full_table_matches_reference_sql(spark, small_dir):
    expected = get_reference_sql_rows(
        filter_order_steps, small_dir, "documents", "labels"
    )
    assert to_multiset(filter_order_steps(spark, small_dir)) == to_multiset(expected)
