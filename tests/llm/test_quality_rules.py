import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import to_multiset
from tests.llm.corpora import (
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_prose,
    table,
    split_words,
)
from tillroll.llm.jobs import quality_verdicts, read_corpus_table
from tillroll.llm.quality_rules import (
    drop_low_quality,
    fit_vote_model,
    fit_insult_lexicon,
    score_quality,
)

SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_text_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_signals_match_reference_on_edge_cases(spark):
    rows = make_edge_case_documents() + [
        (20, "a b c d e a b c d e f"),
        (21, "x\nx\n x\n\n\nx\r"),
    ]
    rows += [(22, "a a a a a a"), (23, "a a a")]
    scored_df = score_quality(table(spark, rows, clashing=True))
    assert to_multiset(scored_df.select("doc_id", *SIGNAL_COLUMNS)) == to_multiset(
        (doc_id, *reference_text_signals(text)) for doc_id, text in rows
    )
    assert scored_df.filter("kept AND base_failed OR kept IS NULL").isEmpty()


def test_vote_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random(200_000) < 0.7, 1, -1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    votes = (
        np.where(rng.random((len(true_labels), 5)) < accuracies, 1, -1)
        * true_labels[:, None]
    )
    votes *= rng.random(votes.shape) < 0.7
    model = fit_vote_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good == pytest.approx(
        accuracies, abs=0.04
    ) and model.on_bad == pytest.approx(accuracies, abs=0.04)
    model_predictions = model.probabilities(votes) > 0.5
    baseline_predictions = (votes >= 0).all(axis=1)
    assert np.mean(model_predictions == (true_labels == 1)) > np.mean(
        baseline_predictions == (true_labels == 1)
    )


@pytest.mark.parametrize("junk", [0, 30])
def test_keeps_documents_failing_one_rule_and_drops_those_failing_many(spark, junk):
    rng = random.Random(2)
    rows = [(doc_id, generate_prose(rng, 8)) for doc_id in range(200)] + [
        (200, generate_prose(rng, 8).replace(".", ""))
    ]
    rows += [
        (300 + i, generate_prose(rng, 8).replace(" ", "### ")) for i in range(junk)
    ]
    filtered_rows = drop_low_quality(table(spark, rows, clashing=True)).collect()
    assert sorted(row.doc_id for row in filtered_rows) == list(
        range(201)
    ) and preserves_conflicting_columns(filtered_rows)


def test_verdicts_agree_with_held_out_labels(spark, small_dir):
    labels_df = read_corpus_table(spark, small_dir, "labels")
    labelled_df = (
        quality_verdicts(spark, small_dir).drop("quality").join(labels_df, "doc_id")
    )
    rows = labelled_df.filter("n_words >= 10").collect()
    assert np.mean([row.kept for row in rows if row.quality == 1]) > 0.98
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.05


def test_drops_well_formed_abusive_text_but_keeps_isolated_insult_words(spark):
    rng = random.Random(3)
    # The insults are synthetic test data.
    rows = [(doc_id, generate_prose(rng, 8)) for doc_id in range(50)] + [
        (50, f"{generate_prose(rng, 8)} That was a stupid mistake."),
        (51, f"{generate_prose(rng, 80)} A stupid mistake had a pathetic end."),
        (52, f"{generate_prose(rng, 8)} You are a pathetic IDIOT!"),
        (53, f"{generate_prose(rng, 8)} Du Trottel, du Depp."),
        (54, None),
    ]
    assert sorted(
        row.doc_id for row in drop_low_quality(table(spark, rows)).collect()
    ) == [*range(52), 53]
    german_scored_df = score_quality(table(spark, rows), insults=["trottel", "depp"])
    assert [
        row.doc_id for row in german_scored_df.filter("abusive IS NOT FALSE").collect()
    ] == [53]


def test_only_documents_labelled_toxic_are_flagged_abusive(spark, small_dir):
    labels_df = read_corpus_table(spark, small_dir, "labels").select("doc_id", "toxic")
    abusive_rows = (
        quality_verdicts(spark, small_dir)
        .filter("abusive")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert {row.toxic for row in abusive_rows} == {1}


def test_insult_lexicon_is_fitted_on_bounded_label_sample(spark):
    rng = random.Random(8)
    # The insults are synthetic test data. Duplicate texts count once, so their other words stay out of the lexicon.
    rows = [
        (
            n,
            f"Das ist Text {n}."
            + " Du Knilch, du Wicht!" * (n < 6)
            + " Du da." * (n % 2),
        )
        for n in range(30)
    ]
    rows += [(100 + n, "Kopie Knilch") for n in range(9)] + [
        (None, generate_prose(rng, 1)),
        (200, None),
    ]
    labels = [(doc_id, int("Knilch" in (text or ""))) for doc_id, text in rows] + [
        (0, 0),
        (7, None),
    ]
    documents = table(spark, rows, clashing=True)
    labels = table(spark, labels, "doc_id long, toxic long")
    assert fit_insult_lexicon(documents, labels) == ["knilch", "wicht"]
    assert fit_insult_lexicon(documents, labels, most_labels=3) == []


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(table(spark, [])).collect() == []
