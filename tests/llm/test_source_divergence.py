import random

from tests.compare import to_multiset
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_prose,
    get_reference_sql_rows,
    table,
    write_corpus,
)
from tillroll.llm import source_divergence, term_vectors
from tillroll.llm.jobs import source_divergences
from tillroll.llm.source_divergence import audit_sources
from tillroll.llm.term_vectors import term_counts

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def test_term_counts_lowercase_only_ascii_and_require_three_documents(spark):
    rows = [
        (1, "Éa_B2b éA", "en", "x"),
        (1, "Éa_B2b éA", "en", "x"),
        (2, "ÉA b rare rare rare", "en", None),
    ]
    counts_df, terms_df = term_counts(
        table(spark, [(3, "b", "de", "x"), *rows], DOCUMENTS_SCHEMA)
    )
    counts_df = counts_df.join(terms_df, "term_id").select(
        "lang", "source", "term", "count"
    )
    assert to_multiset(counts_df) == to_multiset(
        [
            ("en", "x", "Éa", 2),
            ("en", "x", "b", 4),
            ("en", "", "Éa", 1),
            ("en", "", "b", 1),
        ]
    )


def test_two_sources_with_tied_terms_match_hand_computed_values(spark):
    rows = [(1, "z z é é", "en", "x"), (2, "a", "en", "y")]
    x_probs = [142857143, 428571429]
    y_probs = [500000001, 250000001]
    lang_probs = [250000001, 375000001]

    def chi_square_divergence(p, q):
        return (p[0] - q[0]) ** 2 // q[0] + 2 * ((p[1] - q[1]) ** 2 // q[1])

    audit_df = audit_sources(
        table(spark, rows, DOCUMENTS_SCHEMA), least_documents=1, most_terms=1
    )
    assert sorted(tuple(row)[1:] for row in audit_df.collect()) == [
        ("x", "pair", "y", chi_square_divergence(x_probs, y_probs), 1),
        ("x", "term", "z", (x_probs[1] - lang_probs[1]) ** 2 // lang_probs[1], 1),
        ("y", "pair", "x", chi_square_divergence(y_probs, x_probs), 1),
        ("y", "term", "a", (y_probs[0] - lang_probs[0]) ** 2 // lang_probs[0], 1),
    ]


def test_edge_cases_match_reference_sql_with_partitioned_terms_and_pairs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(term_vectors, "TERMS_PER_VECTORIZER", 4000)
    monkeypatch.setattr(source_divergence, "SOURCES_PER_BLOCK", 2)
    rng = random.Random(9)
    rows = make_edge_case_documents() + [
        (20 + i, f"{generate_prose(rng, 5)} {'long' * 50}") for i in range(30)
    ]
    rows = [
        (*row, rng.choice(["", None]), rng.choice(["a", "b", "é", "", None, "Z"]))
        for row in rows
    ]
    rows += [
        (60, "123", None, "no terms"),
        (61, "few", "xx", "a"),
        (62, None, "xx", "b"),
        (63, "?", "yy", "a"),
    ]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA, clashing=True).selectExpr(
        "*", "1 AS terms", "2 AS features", "3 AS p"
    )
    data_dir = write_corpus(tmp_path, documents=docs_df.toArrow())
    audit_rows = to_multiset(source_divergences(spark, data_dir))
    assert audit_rows == to_multiset(
        get_reference_sql_rows(source_divergences, data_dir, "documents")
    )
    assert ("xx", "b", "pair", "a", 0, 1) in audit_rows


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(table(spark, [], DOCUMENTS_SCHEMA)).collect() == []


def test_full_table_matches_reference_sql(spark, small_dir):
    audit_df = source_divergences(spark, small_dir)
    assert audit_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert to_multiset(audit_df) == to_multiset(
        get_reference_sql_rows(source_divergences, small_dir, "documents")
    )
