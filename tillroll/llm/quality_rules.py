"""Quality filtering by weak supervision: heuristic rules vote, and their accuracies are estimated from the corpus.

Each rule labels a document good or bad, or abstains. Expectation-maximisation then estimates, without labels,
each rule's accuracy on good and on bad documents (Dawid and Skene, 1979), and documents are filtered on their
posterior probability of being good. This keeps a single noisy rule from rejecting a good document.

The model cannot distinguish documents with identical votes, so Spark aggregates the corpus into counts per
vote pattern (at most 3^n patterns for n rules) and the model is fitted to those counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    btrim,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.frames import WORD_PATTERN, checkpoint_to_parquet, select_keyed_text
from tillroll.llm.text_signals import WORD_PUNCTUATION, INSULTS, compute_text_signals

GOOD, ABSTAIN, BAD = 1, 0, -1

# Caps the vote pattern table at about half a million rows.
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """SQL predicates on `compute_text_signals` columns. The rule abstains if neither holds and votes bad if both do."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("length", "n_words < 10", "n_words >= 50"),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars <= 7 * n_words",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule("letters", "n_letters < 0.7 * word_chars", "n_letters >= 0.85 * word_chars"),
    Rule(
        "letterless_words",
        "n_letterless > 0.2 * n_words",
        "n_letterless <= 0.05 * n_words",
    ),
    Rule("capitals", "n_capitals > 0.4 * n_letters", "n_capitals <= 0.1 * n_letters"),
    Rule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_dup_lines = 0 AND n_lines > 1",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words <= 0.05 * n_words",
    ),
    Rule("stutters", "n_stutters > 0.2 * n_words", "n_stutters <= 0.05 * n_words"),
    Rule(
        "sentence_ends",
        "n_ended_lines < 0.12 * n_lines",
        "n_ended_lines >= 0.6 * n_lines",
    ),
    Rule(
        "stop_words",
        "n_stop_words < 2 AND n_words >= 50",
        "n_stop_words >= 0.1 * n_words",
    ),
    Rule("insults", "n_insults > 0", "n_insults = 0"),
)

# Hard filter: texts that are too short to score or highly repetitive are rejected regardless of the votes.
BASE_FAILED_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Abusive text can be well written, so the quality score misses it. A single insult or a low density is not flagged.
ABUSIVE_CONDITION = "n_insults >= 2 AND 200 * n_insults >= n_words"

# Priors, weighted as this fraction of the corpus. They stop a corpus with no bad documents from being split into
# two classes anyway, and they scale with corpus size, so the fit depends only on the distribution of documents.
_PRIOR_WEIGHT = 0.004
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_BAD = 0.6


@dataclass(frozen=True)
class VoteModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good, and the log-odds weights of each rule's good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.maximum(np.log(self.on_good / (1 - self.on_bad)), 0),
            np.minimum(np.log((1 - self.on_good) / self.on_bad), 0),
        )

    def probabilities(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of being good for each vote pattern."""
        intercept, good_weights, bad_weights = self.weights()
        return 1 / (
            1
            + np.exp(
                -(
                    intercept
                    + (patterns == GOOD) @ good_weights
                    + (patterns == BAD) @ bad_weights
                )
            )
        )

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability of being good as a Spark column."""
        intercept, good_weights, bad_weights = self.weights()
        log_odds_terms = (
            when(vote == GOOD, float(good_weight))
            .when(vote == BAD, float(bad_weight))
            .otherwise(0.0)
            for vote, good_weight, bad_weight in zip(
                votes, good_weights, bad_weights, strict=True
            )
        )
        return 1 / (1 + exp(-sum(log_odds_terms, lit(intercept))))


def fit_vote_model(
    patterns: np.ndarray, counts: np.ndarray, max_iterations: int = 500
) -> VoteModel:
    """Fit the model by expectation-maximisation on distinct vote patterns and their document counts."""
    frequencies = counts / max(counts.sum(), 1)
    n_rules = patterns.shape[1]
    model = VoteModel(
        _PRIOR_GOOD_SHARE,
        np.full(n_rules, _PRIOR_ON_GOOD),
        np.full(n_rules, _PRIOR_ON_BAD),
    )

    def smooth_rate(successes, trials, prior: float):
        return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)

    for _ in range(max_iterations):
        posteriors = model.probabilities(patterns)
        good_mass = frequencies * posteriors
        bad_mass = frequencies * (1 - posteriors)
        model = VoteModel(
            smooth_rate(good_mass.sum(), frequencies.sum(), _PRIOR_GOOD_SHARE),
            smooth_rate(
                good_mass @ (patterns == GOOD),
                good_mass @ (patterns != ABSTAIN),
                _PRIOR_ON_GOOD,
            ),
            smooth_rate(
                bad_mass @ (patterns == BAD),
                bad_mass @ (patterns != ABSTAIN),
                _PRIOR_ON_BAD,
            ),
        )
        if np.allclose(model.probabilities(patterns), posteriors, rtol=0, atol=1e-9):
            break
    return model


def fit_rule_accuracies(signals: DataFrame, rules: Sequence[Rule] = RULES) -> VoteModel:
    """Fit a vote model for `rules` on the `compute_text_signals` rows that pass the base filter.

    Including rows that fail it would only train the model to detect them again, at the expense of subtler defects.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules may vote")
    eligible = signals.filter(~expr(BASE_FAILED_CONDITION))
    votes = eligible.select(
        *(rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules))
    )
    pattern_counts = np.array(
        sorted(votes.groupBy(*votes.columns).count().collect()), np.int64
    ).reshape(-1, len(rules) + 1)
    return fit_vote_model(pattern_counts[:, :-1], pattern_counts[:, -1])


def fit_insult_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    most_labels: int = 50_000,
    max_words: int = 20_000,
    min_toxic_texts: int = 4,
    min_precision: float = 0.75,
) -> list[str]:
    """Return words that predict toxicity, fitted on a deterministic sample of at most `most_labels` labelled ids.

    A word qualifies if it occurs in at least `min_toxic_texts` distinct toxic texts, and at least `min_precision`
    of the labelled texts containing it are toxic. The top `max_words` by toxic text count are returned, with ties
    broken lexicographically. `labels` has columns `doc_id` and `toxic`; a text is toxic if any of its labels is 1,
    and label rows containing a null are dropped.
    """
    doc_labels = labels.select(
        col("doc_id").cast("long"), (col("toxic") == 1).alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = doc_labels.orderBy(xxhash64("doc_id")).limit(most_labels)
    texts = (
        select_keyed_text(documents)
        .join(broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    words = regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    stripped_words = array_distinct(
        transform(
            array_distinct(words), lambda word: btrim(word, lit(WORD_PUNCTUATION))
        )
    )
    counts = texts.select("toxic", explode(stripped_words).alias("word")).groupBy(
        "word"
    )
    counts = counts.agg(count_if("toxic").alias("n_toxic"), count("*").alias("n_texts"))
    toxic_words = counts.filter(
        f"word <> '' AND n_toxic >= {min_toxic_texts} AND n_toxic >= {min_precision} * n_texts"
    )
    return [
        row.word
        for row in toxic_words.orderBy(desc("n_toxic"), "word")
        .limit(max_words)
        .collect()
    ]


def score_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    insults: Sequence[str] = INSULTS,
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Return each row's key and text signals, plus `base_failed`, `kept`, `quality`, `objected` and `abusive`.

    `quality` is the posterior probability of being good, and `objected` lists the rules that voted bad. A row is
    kept if its quality is at least `min_probability` and it does not match `BASE_FAILED_CONDITION`. Regardless of
    quality, it is flagged `abusive` if it has a high density of `insults`, which are single lowercase words. The
    default list is English; use `fit_insult_lexicon` to build one for any language. The `carried` columns are
    passed through from the input.

    Null and empty texts fail the base filter and are not abusive. Texts are never truncated, duplicate rows are
    each counted and returned, and other columns are ignored. Empty input gives an empty result.
    """
    signals = checkpoint_to_parquet(
        compute_text_signals(documents, insults, carried), "signals"
    )
    quality = fit_rule_accuracies(signals, rules).probability(
        [rule.vote() for rule in rules]
    )
    failed_rules = array_compact(
        array(*(when(expr(rule.bad), rule.name) for rule in rules))
    )
    return signals.select(
        "*",
        expr(BASE_FAILED_CONDITION).alias("base_failed"),
        (~expr(BASE_FAILED_CONDITION) & (quality >= min_probability)).alias("kept"),
        quality.alias("quality"),
        failed_rules.alias("objected"),
        expr(ABUSIVE_CONDITION).alias("abusive"),
    )


def drop_low_quality(documents: DataFrame, **options) -> DataFrame:
    """Return the documents that `score_quality` marks as kept and not abusive, unchanged. No text is shuffled."""
    scored = score_quality(documents, carried=[struct("*").alias("row")], **options)
    return scored.filter("kept AND NOT abusive").select("row.*")
