"""Term distribution divergence between the sources of a language, and each source's most distinctive terms.

A group is one source in one language. It assigns each vocabulary term a smoothed frequency `p`, in parts per
billion. The divergence of `p` from `q` is Pearson's chi-square, (p - q)^2 / q, computed in integer arithmetic
so that results are exact.

All terms missing from a group have the same frequency, its floor. A pair's sum over the full vocabulary can thus
be computed sparsely: first from each group's histogram of frequencies, assuming the groups have no terms in common,
and then with a correction for the terms they do share. No dense vocabulary-sized vector is ever materialised.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    sequence,
    struct,
    xxhash64,
)

from tillroll.llm.frames import checkpoint_to_parquet
from tillroll.llm.term_vectors import term_counts, select_grouped_texts
from tillroll.operators.joins import join_to_aggregate
from tillroll.operators.ranking import top_k_per_group

SCALE = 1_000_000_000

# The self-join pairs blocks of about this many sources, so no single task gets all pairs of a hot join key.
SOURCES_PER_BLOCK = 64

_GROUP_COLUMNS = ["lang", "source"]


def _smoothed_share(count: str, total: str) -> Column:
    """Return a term's add-one smoothed share of `total`. The value is irrelevant if the vocabulary is empty."""
    return expr(
        f"1 + (CAST({count} + 1 AS DECIMAL(20, 0)) * {SCALE}) div greatest({total} + n_terms, 1)"
    )


def _chi_square_term(p: Column, q: Column) -> Column:
    return call_function("div", (p - q) * (p - q), q)


def _self_join_sources(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Pair each row with every other row of its `key`, prefixing right-side columns `other_`. Requires `n_sources`."""
    n_blocks = ceil(col("n_sources") / SOURCES_PER_BLOCK)

    def build_join_side(prefix: str, opposite_prefix: str) -> DataFrame:
        return rows.select(
            key,
            pmod(xxhash64("group"), n_blocks).alias(f"{prefix}block"),
            explode(sequence(lit(0), n_blocks - 1)).alias(f"{opposite_prefix}block"),
            *(col(name).alias(prefix + name) for name in ("group", *columns)),
        )

    pairs = build_join_side("", "other_").join(
        build_join_side("other_", "").hint("merge"), [key, "block", "other_block"]
    )
    return pairs.filter("group <> other_group")


def _compute_pair_metrics(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Return the divergence (`value`) of each `group` from each `other_group` in the same language."""
    floor = col("floor")
    other_floor = col("other_floor")

    def delta_from_floors(p: Column, q: Column) -> Column:
        return _chi_square_term(p, q) - _chi_square_term(floor, other_floor)

    def sum_over_histogram(column: str, value_fn: Callable[[Column], Column]) -> Column:
        total = aggregate(
            column,
            lit(0).cast("long"),
            lambda acc, bucket: acc + bucket["n"] * value_fn(bucket["p"]),
        )
        return coalesce(total, lit(0))

    # Frequencies sum to about `SCALE`, so a group has at most about 45,000 distinct values.
    histograms = shares.groupBy("group", "p").agg(F.count("*").alias("n"))
    histograms = histograms.groupBy("group").agg(
        collect_list(struct("p", "n")).alias("levels")
    )
    disjoint_divergence = (
        col("n_terms") * _chi_square_term(floor, other_floor)
        + sum_over_histogram("levels", lambda p: delta_from_floors(p, other_floor))
        + sum_over_histogram("other_levels", lambda q: delta_from_floors(floor, q))
    )
    all_pairs = _self_join_sources(
        groups.join(histograms, "group", "left"), "lang", "n_terms", "floor", "levels"
    )

    p, q = col("p"), col("other_p")
    correction = (
        delta_from_floors(p, q)
        - delta_from_floors(p, other_floor)
        - delta_from_floors(floor, q)
    )
    shared_terms = _self_join_sources(shares, "term_id", "p", "floor")
    partial_sums = all_pairs.select(
        "group", "other_group", disjoint_divergence.alias("value")
    )
    partial_sums = partial_sums.union(
        shared_terms.groupBy("group", "other_group").agg(F.sum(correction))
    )
    return partial_sums.groupBy("group", "other_group").agg(
        F.sum("value").alias("value")
    )


def audit_sources(
    documents: DataFrame, least_documents: int = 3, most_terms: int = 200
) -> DataFrame:
    """Return two rankings (`part`) per `lang` and `source`, as `item`, `value` and `rank`, by descending value.

    Rows with `part` 'pair' list every other source in the language and the group's divergence from it, over all
    terms that occur in at least `least_documents` rows of the language. Rows with `part` 'term' list the group's
    `most_terms` overrepresented terms that contribute most to its divergence from the language as a whole.

    Null texts, languages and sources are treated as empty strings, and texts are never truncated. A group with no
    terms is still paired, and a language with an empty vocabulary has values of 0. Ties are broken by ascending
    item in UTF-8 order. Duplicate rows are all counted, and other columns are ignored. Empty input gives an empty
    result.
    """
    counts, vocabulary = term_counts(documents, least_documents)
    terms = counts.groupBy("term_id", "lang").agg(
        F.sum("count").alias("in_lang"), F.count("*").alias("n_sources")
    )
    terms = checkpoint_to_parquet(terms, "terms")
    totals = (
        select_grouped_texts(documents)
        .select(*_GROUP_COLUMNS, lit(0).alias("count"))
        .unionByName(counts.drop("term_id"))
    )
    totals = totals.groupBy(*_GROUP_COLUMNS).agg(F.sum("count").alias("total"))
    lang_stats = totals.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.count("*").alias("n_sources")
    )
    lang_stats = lang_stats.join(
        terms.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left"
    ).fillna(0)
    derived_columns = {
        "group": monotonically_increasing_id(),
        "floor": _smoothed_share("0", "total"),
    }
    groups = checkpoint_to_parquet(
        join_to_aggregate(totals, lang_stats, "lang", "inner").withColumns(
            derived_columns
        ),
        "groups",
    )

    enriched_counts = counts.join(terms.drop("lang").hint("merge"), "term_id").join(
        groups.drop("n_sources"), _GROUP_COLUMNS
    )
    shares = enriched_counts.withColumns(
        {
            "p": _smoothed_share("count", "total"),
            "q": _smoothed_share("in_lang", "lang_total"),
        }
    )
    shares = checkpoint_to_parquet(
        shares.select("group", "term_id", "n_sources", "p", "q", "floor"), "shares"
    )

    # Filter to the top-ranked terms, including ties, before the join, since only those need their term strings.
    top_terms = shares.filter("p > q").select(
        "group", "term_id", _chi_square_term(col("p"), col("q")).alias("value")
    )
    top_terms = top_terms.withColumn(
        "rank", rank().over(Window.partitionBy("group").orderBy(desc("value")))
    )
    top_terms = top_terms.filter(col("rank") <= most_terms).join(
        vocabulary.toDF("term_id", "item").hint("merge"), "term_id"
    )
    other_sources = groups.selectExpr("group AS other_group", "source AS item")
    pairs = _compute_pair_metrics(groups, shares).join(other_sources, "other_group")

    def rank_items(scores: DataFrame, part: str, limit: int) -> DataFrame:
        top_items = top_k_per_group(
            scores, ["group"], [desc("value"), asc("item")], limit
        )
        joined = top_items.join(groups.select("group", *_GROUP_COLUMNS), "group")
        return joined.select(
            *_GROUP_COLUMNS,
            lit(part).alias("part"),
            "item",
            "value",
            col("place").alias("rank"),
        )

    return rank_items(pairs, "pair", 2**31 - 1).union(
        rank_items(top_terms, "term", most_terms)
    )
