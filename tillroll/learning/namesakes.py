"""Probabilistic record linkage of duplicate accounts, using every name in each account's history.

Word order is ignored. Two names are similar if they are equal after deleting at most one character from each,
which covers a missing, extra, substituted or transposed letter, or after spell-correcting their otherwise unseen
words the same way. Similar names therefore share a blocking key, which avoids pairwise comparison. Similarity alone
is not enough, since unrelated people share common names. Each account is scored as a duplicate of a matching account
versus a new person whose name is drawn from the words of all other names (after Fellegi and Sunter, 1969).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    exp,
    explode,
    length,
    lit,
    log,
    lower,
    nullif,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    substr,
    translate,
    when,
    xxhash64,
)

from tillroll.functions.text import null_if_missing
from tillroll.operators.joins import join_to_aggregate
from tillroll.operators.linking import connected_components
from tillroll.sources.folders import materialise

# Priors: the fraction of accounts that are duplicates, and the fraction of duplicates that are misspelled.
DUPLICATE_ACCOUNT_RATE = 0.05
MISSPELLING_RATE = 0.5
_TYPOS_PER_CHARACTER = 2
# Smoothing pseudocount for a word that appears in no other account.
_UNSEEN_WORD_WEIGHT = 0.02
# Likelihood ratio of a shared signup date for duplicate accounts versus unrelated accounts.
_SAME_DAY_ODDS = 100
# Short words and numbers have too many valid near matches to be spell-corrected.
_CORRECTABLE_WORD_PATTERN = r"^\p{L}{4,}$"

_ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiinoooooouuuuyy"
_TITLES = ("dr", "jr", "md", "mr", "mrs", "ms", "phd", "prof", "sr")
_PLACEHOLDERS = ("anonymous", "customer", "guest", "test", "unknown")


def normalize_name(name: Column) -> Column:
    """Lowercase a name, strip accents, punctuation and titles, and sort its words. Null if empty or a placeholder."""
    unaccented = regexp_replace(
        translate(lower(null_if_missing(name)), _ACCENTED_CHARS, _UNACCENTED_CHARS),
        r"\p{M}",
        "",
    )
    words = array_remove(split(unaccented, r"[^\p{L}\p{N}]+"), "")
    key = array_join(
        array_sort(F.filter(words, lambda word: ~word.isin(*_TITLES))), " "
    )
    return when(~arrays_overlap(words, lit(list(_PLACEHOLDERS))), nullif(key, lit("")))


def _explode_deletion_variants(df: DataFrame, text: Column) -> DataFrame:
    """Emit one hashed `variant` row for the original text and one for each single-character deletion."""
    position, spelling = col("at"), col("spelled")
    # Never delete an initial: a different initial indicates a different person, not a typo.
    is_initial = substr(
        concat(lit(" "), spelling, lit(" ")), position + 1, lit(3)
    ).like(" _ ")
    return (
        df.withColumn("spelled", text)
        .withColumn("at", explode(sequence(lit(0), length(spelling))))
        .filter(~is_initial)
        .withColumn(
            "variant",
            xxhash64(
                concat(
                    substr(spelling, lit(1), position), substr(spelling, position + 2)
                )
            ),
        )
    )


def _find_variant_representatives(variants_df: DataFrame) -> DataFrame:
    """For each `own` value that shares a variant with a greater value, return the greatest such value as `leader`."""
    representatives_df = variants_df.groupBy("variant").agg(
        F.max("own").alias("leader"), F.min("own").alias("last")
    )
    matched_df = join_to_aggregate(
        variants_df, representatives_df.filter("leader <> last"), "variant", "inner"
    ).filter("leader <> own")
    return matched_df.groupBy("own").agg(F.max("leader").alias("leader"))


def _compute_name_stats(accounts_df: DataFrame, n_accounts: int) -> DataFrame:
    """Compute statistics per name `key`.

    Returns the account count (`bearers`), the lowest customer id (`first`), the log of the expected number of
    unrelated accounts with that name (`log_strangers`) and the spell-corrected name (`corrected`).
    """
    names_df = accounts_df.groupBy("key").agg(
        count_distinct("customer_id").alias("bearers"),
        F.min("customer_id").alias("first"),
    )
    words_df = names_df.withColumn("word", explode(array_distinct(split("key", " "))))
    word_counts_df = materialise(
        words_df.groupBy("word").agg(F.sum("bearers").alias("users")), "words"
    )
    correctable_df = word_counts_df.filter(
        col("word").rlike(_CORRECTABLE_WORD_PATTERN)
    ).withColumn("own", struct("users", "word"))
    corrections_df = _find_variant_representatives(
        _explode_deletion_variants(correctable_df, col("word"))
    ).selectExpr("own.word", "leader.word AS commoner")
    n_other_accounts = col("users") - col("bearers")
    word_frequency = (n_other_accounts + _UNSEEN_WORD_WEIGHT) / n_accounts
    corrected_word = coalesce(when(n_other_accounts == 0, col("commoner")), "word")
    return (
        join_to_aggregate(
            words_df,
            word_counts_df.join(corrections_df, "word", "left"),
            "word",
            "inner",
        )
        .groupBy("key", "bearers", "first")
        .agg(
            F.round(F.sum(log(word_frequency)) + math.log(n_accounts), 6).alias(
                "log_strangers"
            ),
            array_join(array_sort(collect_list(corrected_word)), " ").alias(
                "corrected"
            ),
        )
    )


def _find_similar_names(names_df: DataFrame) -> DataFrame:
    """For each `key` with a similar and more probable name, return the most probable such name as `close`."""
    # Identify each name by its hash, since a long name explodes into many variants.
    is_full_name = col("key").contains(" ").alias("is_full")
    name_hash = xxhash64("key").alias("name")
    ranked_df = names_df.withColumn(
        "own", struct(is_full_name, "log_strangers", "bearers", "first", name_hash)
    )
    word_orders = explode(
        array_distinct(array("key", array_join(reverse(split("key", " ")), " ")))
    )
    variants_df = _explode_deletion_variants(ranked_df, word_orders).select(
        "variant", "own"
    )
    variants_df = variants_df.union(ranked_df.select(xxhash64("corrected"), "own"))
    return (
        _find_variant_representatives(variants_df)
        .filter("leader.is_full")
        .selectExpr("own.name", "leader AS close")
    )


def _build_match_edges(accounts_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Return one `match` row per candidate for each account and name.

    The candidates are the lowest account id with the same name, with the same name and signup date,
    and with a similar name.
    """
    enriched_names_df = names_df.withColumn("name", xxhash64("key")).join(
        _find_similar_names(names_df), "name", "left"
    )
    same_day_df = accounts_df.groupBy("key", "signup_date").agg(
        F.min("customer_id").alias("twin")
    )

    def score_match(candidate_col: str, rate: Column, is_eligible: Column) -> Column:
        """Score the probability that an account is a duplicate rather than unrelated, given the duplicate rate."""
        probability = 1 / (1 + exp(col("log_strangers") - log(rate)))
        scored_match = struct(
            probability.alias("probability"), col(candidate_col).alias("account")
        )
        return when(
            is_eligible & (col(candidate_col) != col("customer_id")), scored_match
        )

    exact_match_rate = DUPLICATE_ACCOUNT_RATE * (1 - MISSPELLING_RATE)
    is_full_name = col("key").contains(" ")
    typo_rate = (
        DUPLICATE_ACCOUNT_RATE
        * MISSPELLING_RATE
        / (_TYPOS_PER_CHARACTER * length("key"))
    )
    matches = array(
        score_match("first", exact_match_rate * (col("bearers") - 1), is_full_name),
        score_match("twin", lit(exact_match_rate * _SAME_DAY_ODDS), is_full_name),
        score_match("close.first", typo_rate * col("close.bearers"), lit(True)),
    )
    candidates_df = join_to_aggregate(
        join_to_aggregate(accounts_df, same_day_df, ["key", "signup_date"]),
        enriched_names_df,
        "key",
        "inner",
    )
    return candidates_df.select(
        "customer_id", "customer_name", explode(matches).alias("match")
    )


def find_probable_duplicates(
    accounts_df: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Return one row per account in a group of probable duplicates, given rows of id, name and signup date.

    A group is a connected component of edges scoring at least `min_probability`. `group_id` is its lowest id
    and `n_accounts` its size. `matched_customer_id` and `probability` describe the account's best outgoing edge,
    and are null if it only has incoming edges.
    """
    keyed_df = accounts_df.filter("customer_id IS NOT NULL").withColumn(
        "key", normalize_name(col("customer_name"))
    )
    keyed_df = keyed_df.filter("key IS NOT NULL").groupBy(
        "customer_id", "key", "signup_date"
    )
    keyed_df = materialise(
        keyed_df.agg(F.min("customer_name").alias("customer_name")), "accounts"
    )
    names_df = materialise(
        _compute_name_stats(
            keyed_df, max(keyed_df.select("customer_id").distinct().count(), 1)
        ),
        "names",
    )
    accepted_match = when(col("match.probability") >= min_probability, col("match"))
    edges_df = materialise(
        _build_match_edges(keyed_df, names_df).withColumn("match", accepted_match),
        "links",
    )
    components_df = connected_components(
        edges_df.selectExpr("customer_id AS a", "match.account AS b")
    )
    best_matches_df = edges_df.groupBy("customer_id").agg(
        F.max(struct("match", "customer_name")).alias("best")
    )
    members_df = materialise(
        best_matches_df.join(
            components_df.withColumnRenamed("node", "customer_id"), "customer_id"
        ),
        "members",
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("n_accounts")
    )
    return join_to_aggregate(members_df, groups_df, "component", "inner").select(
        "group_id",
        "n_accounts",
        "customer_id",
        "best.customer_name",
        col("best.match.account").alias("matched_customer_id"),
        F.round("best.match.probability", 4).alias("probability"),
    )
