"""Exact near-duplicate clustering by n-gram Jaccard similarity, using a token-group matrix.

Based on Li, Yu and Koudas (LES3, 2021). Similar sets are grouped, and each group's token union is stored.
A query's overlap with the union is an upper bound on its overlap with any member, so members are compared only
with queries that pass this bound. None of the following steps introduces false negatives:

1. Deduplicate identical sets and prune those with too many unique tokens (`shingle_sets`).
2. Count token frequencies in the remaining sets. Each set keeps its shared tokens, rarest first.
3. Pick the most typical set of each MinHash bucket as its lead. Partition sets with the same leads into groups of
   bounded size, and compare each group with its leads and its own members. Sets connected to the same lead need no
   further comparison, so the cost of a dense cluster of near-duplicates is linear in its size.
4. Self-join the matrix, which maps rare tokens to groups, to find the other groups that each set must probe.
   Filter the queries against those groups' unions, and fetch members only where at least one query qualifies.

Every edge is therefore found by comparing queries with a group's members (`token_groups`).
Sets just below the similarity threshold with many others still cost one comparison per pair of groups.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    arrays_zip,
    bit_length,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillroll.llm.frames import (
    KEY_COLUMNS,
    MaterializeFn,
    ddl_to_arrow_schema,
    map_batch_slices,
    only,
    place,
    checkpoint_to_parquet,
    sanitize_text,
    join_on_document_key,
    exclude_documents,
    working_space,
)
from tillroll.llm.shingle_sets import (
    to_arrow_list_array,
    deduplicate_sets,
    compute_set_signatures,
    compute_shingle_sets,
)
from tillroll.llm.token_groups import (
    Sets,
    find_group_edges,
    filter_candidate_queries,
    split_group_by_lead,
)
from tillroll.operators.joins import join_to_aggregate
from tillroll.operators.linking import connected_components

# Target number of tokens per group. Each set counts as at least _MIN_WEIGHT, which also bounds the member count.
GROUP_TOKENS = 100_000
_MIN_WEIGHT = 200

_NUM_MINHASHES = 3
_SETS_SCHEMA = ", ".join(f"{name} array<long>" for name in Sets._fields)
_PARTS_SCHEMA = f"{_SETS_SCHEMA}, lead long, roots array<long>, union array<long>, probing array<long>, indexed array<long>"


def _flat_map_groups(
    groups: DataFrame, func: Callable[[dict], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Flat-map `func` over the rows, passing each as a dict with array columns converted to NumPy arrays."""
    schema = ddl_to_arrow_schema(schema_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, values = batch.schema.names, (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            rows = (
                dict(zip(names, row, strict=True)) for row in zip(*values, strict=True)
            )
            yield pa.RecordBatch.from_pylist(
                [output_row for row in rows for output_row in func(row)], schema
            )

    return groups.mapInArrow(process_batches, schema_ddl)


def _sets_from_row(row: dict, prefix: str = "") -> Sets:
    return Sets(*(row[prefix + name] for name in Sets._fields))


def _recompute_full_sets(
    documents: DataFrame, sets: DataFrame, width: int
) -> DataFrame:
    """Recompute the `tokens` of candidate sets from their texts, which is cheaper than storing every set."""
    candidates = sets.filter("may_link").select(*KEY_COLUMNS, "set_id")
    texts = join_on_document_key(
        documents.select("doc_id", "text"), candidates, "inner"
    )
    return map_batch_slices(
        texts.select("set_id", sanitize_text().alias("text")).dropDuplicates(
            ["set_id"]
        ),
        lambda batch: {
            "tokens": to_arrow_list_array(compute_shingle_sets(batch["text"], width))
        },
        "set_id long, tokens array<long>",
    )


def _rank_tokens_by_frequency(whole: DataFrame, percent: int) -> DataFrame:
    """Return each set's `size`, its shared `tokens` (rarest first) and its two prefix lengths within those tokens.

    For any two similar sets, the larger set's `probing` prefix overlaps the smaller set's `indexed` prefix.
    """
    tokens = whole.select(
        "set_id",
        size("tokens").cast("long").alias("size"),
        explode("tokens").alias("token"),
    )
    token_counts = tokens.groupBy("token").count().filter("count > 1")
    num_shared = size("tokens")
    ranked_sets = (
        join_to_aggregate(tokens, token_counts, "token", "inner")
        .groupBy("set_id", "size")
        .agg(
            sort_array(collect_list(struct("count", "token")))["token"].alias("tokens"),
            (F.sum(bit_length(F.bin("count"))) / col("size")).alias("typicality"),
        )
        .withColumn(
            "probing",
            (num_shared - expr(f"({percent} * size + 99) div 100") + 1).cast("int"),
        )
        .withColumn(
            "indexed",
            num_shared
            - expr(f"(2 * {percent} * size + {99 + percent}) div {100 + percent}")
            + 1,
        )
        .filter("probing > 0")
    )
    frequent_tokens = F.slice("tokens", "probing", num_shared)

    def min_hash(seed: int) -> Column:
        return array_min(
            transform(frequent_tokens, lambda token: xxhash64(token, lit(seed)))
        )

    return ranked_sets.withColumn(
        "min_hashes", array(*map(min_hash, range(_NUM_MINHASHES)))
    )


def _assign_groups(ranked_sets: DataFrame) -> DataFrame:
    """Assign each `set_id` to exactly one `group` as a member (`is_member`) and to any groups it leads (`is_lead`)."""
    weight = greatest(size("tokens"), lit(_MIN_WEIGHT)).alias("weight")
    bucketed_sets = ranked_sets.select(
        "set_id", "typicality", weight, explode("min_hashes").alias("min_hash")
    )
    leads = bucketed_sets.groupBy("min_hash").agg(
        F.max(struct("typicality", "set_id"))["set_id"].alias("lead")
    )
    set_leads = (
        join_to_aggregate(bucketed_sets, leads, "min_hash", "inner")
        .groupBy("set_id", "weight")
        .agg(sort_array(collect_set("lead")).alias("leads"))
    )
    num_blocks = least(ceil(F.sum("weight") / GROUP_TOKENS), count("*")).alias("blocks")
    assignments = join_to_aggregate(
        set_leads, set_leads.groupBy("leads").agg(num_blocks), "leads", "inner"
    ).select(
        xxhash64("leads", pmod("set_id", "blocks")).alias("group"),
        col("set_id").alias("member"),
        "leads",
        explode(array_union("leads", array("set_id"))).alias("set_id"),
    )
    return assignments.groupBy("group", "set_id").agg(
        expr("any(set_id = member) AS is_member"),
        expr("any(array_contains(leads, set_id)) AS is_lead"),
    )


def _build_groups(ranked_sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per `group` produced by `split_group_by_lead`. Each `unit` needs no further internal comparison.

    Groups connected to the same lead form one unit; every other group is its own unit.
    """
    metadata_columns = ("is_member", "is_lead", "typicality", "probing", "indexed")
    set_struct = struct(
        "set_id",
        "size",
        size("tokens").cast("long").alias("length"),
        "tokens",
        *metadata_columns,
    )
    grouped = (
        _assign_groups(ranked_sets)
        .join(ranked_sets.hint("merge"), "set_id")
        .groupBy("group")
    )
    grouped = grouped.agg(collect_list(set_struct).alias("seats")).selectExpr(
        "seats.set_id AS ids",
        "seats.size AS sizes",
        "seats.length AS lengths",
        "flatten(seats.tokens) AS tokens",
        *(f"seats.{name} AS {name}" for name in metadata_columns),
    )
    subgroups = _flat_map_groups(
        grouped,
        lambda row: split_group_by_lead(_sets_from_row(row), row, percent),
        _PARTS_SCHEMA,
    )
    group_id = array_min("ids")
    return subgroups.withColumns(
        {
            "group": group_id,
            "unit": coalesce("lead", xxhash64(group_id)),
            "least_size": array_min("sizes"),
        }
    )


def _find_candidate_group_pairs(groups: DataFrame) -> DataFrame:
    """Return the group pairs that the matrix cannot prune, as query group (`asking`) and target `group`."""
    probing, indexed = (
        groups.select(explode(column).alias("token"), col("unit").alias(name))
        .distinct()
        .hint("rebalance")
        for column, name in (("probing", "a"), ("indexed", "b"))
    )
    unit_pairs = (
        probing.join(indexed, "token")
        .filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
    unit_groups = groups.select("unit", "group")
    pairs = (
        unit_pairs.distinct()
        .join(unit_groups.toDF("a", "asking"), "a")
        .join(unit_groups.toDF("b", "group"), "b")
    )
    return pairs.select("asking", "group")


def _lookup_groups(
    groups: DataFrame, wanted: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Select `columns` from the groups referenced by `key` in `wanted`. The rows are too wide to broadcast."""
    keyed_groups = groups.select(col("group").alias(key), *columns)
    return keyed_groups.join(wanted.select(key), key, "left_semi").hint("merge")


def _filter_queries_by_bound(
    pairs: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Return each pair's query sets that pass the target `group`'s overlap bound, without shuffling its members.

    Pairs with no qualifying query are dropped.
    """

    def apply_bound(row: dict) -> Iterator[dict]:
        queries = filter_candidate_queries(
            _sets_from_row(row), row["union"], row["least_size"], percent
        )
        if len(queries.ids):
            yield {"group": row["group"], **queries._asdict()}

    queries = pairs.join(
        _lookup_groups(groups, pairs, "asking", *Sets._fields), "asking"
    )
    unions = _lookup_groups(groups, pairs, "group", "union", "least_size")
    return _flat_map_groups(
        queries.join(unions, "group"), apply_bound, f"group long, {_SETS_SCHEMA}"
    )


def _build_similarity_edges(
    groups: DataFrame, percent: int, step: MaterializeFn
) -> DataFrame:
    """Return intra- and inter-group edges `a`-`b` with the same connected components as the full similarity graph."""

    def find_edges(row: dict) -> Iterator[dict]:
        return (
            {"a": a, "b": b}
            for a, b in find_group_edges(
                _sets_from_row(row, "query_"), _sets_from_row(row), percent
            )
        )

    pairs = step(_find_candidate_group_pairs(groups), "group-pairs")
    queries = step(
        _filter_queries_by_bound(pairs, groups, percent), "qualifying-queries"
    )
    queries = queries.withColumnsRenamed(
        {name: f"query_{name}" for name in Sets._fields}
    )
    members = _lookup_groups(groups, queries, "group", *Sets._fields)
    inter_group_edges = _flat_map_groups(
        queries.join(members, "group"), find_edges, "a long, b long"
    )
    return groups.select(inline(arrays_zip("ids", "roots")).alias("a", "b")).union(
        inter_group_edges
    )


def _find_component_representatives(
    documents: DataFrame, sets: DataFrame, width: int, percent: int, step: MaterializeFn
) -> DataFrame:
    """Map each `set_id` to the sort key of the `first` document in its connected component."""
    ranked_sets = step(
        _rank_tokens_by_frequency(
            step(_recompute_full_sets(documents, sets, width), "whole-sets"), percent
        ),
        "ranked-sets",
    )
    edges = _build_similarity_edges(
        step(_build_groups(ranked_sets, percent), "groups"), percent, step
    )

    labelled = sets.join(
        connected_components(edges).withColumnRenamed("node", "set_id"),
        "set_id",
        "left",
    )
    labelled = step(
        labelled.select(
            "set_id", *KEY_COLUMNS, coalesce("component", "set_id").alias("component")
        ),
        "labels",
    )
    representatives = labelled.groupBy("component").agg(F.min(place()).alias("first"))
    return join_to_aggregate(labelled, representatives, "component", "inner").select(
        "set_id", "first"
    )


def cluster_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster near-duplicates, returning each row's key, `n_shingles`, `component_id` and `is_first` flag.

    Two documents match if their sets of `width`-word shingles have a Jaccard similarity of at least `percent`.
    `component_id` is the minimum `doc_id` in the connected component, and is null only if all its ids are null.
    `is_first` marks the component's earliest document. Shingles and sets are compared by 56- and 64-bit hashes.

    A text with fewer than `width` words is a single shingle. Null texts and texts without words match nothing, and
    long texts are not truncated. There is one output row per input row; sharing an id is not a match, and duplicate
    rows get the same result. Other columns are ignored. Empty input returns an empty result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "the width must be positive and the similarity between 1 and 100 percent"
        )
    with working_space(documents.sparkSession, "jaccard-join") as step:
        signatures = step(compute_set_signatures(documents, width, percent), "outlines")
        representatives = _find_component_representatives(
            documents, step(deduplicate_sets(signatures), "sets"), width, percent, step
        )
        first_key = coalesce("first", place())
        clusters = join_to_aggregate(signatures, representatives, "set_id").select(
            *KEY_COLUMNS,
            "n_shingles",
            first_key["doc_id"].alias("component_id"),
            (first_key == place()).alias("is_first"),
        )
        return checkpoint_to_parquet(clusters, "classes")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one unchanged row for the earliest document of each cluster from `cluster_near_duplicates`."""
    key_counts = (
        cluster_near_duplicates(documents, width, percent)
        .groupBy(*KEY_COLUMNS, "is_first")
        .count()
    )
    duplicate_keys = checkpoint_to_parquet(
        key_counts.filter("NOT is_first OR count > 1"), "surplus-documents"
    )
    unique_docs = exclude_documents(documents, duplicate_keys)
    repeated_first_keys = duplicate_keys.filter("is_first")
    if repeated_first_keys.isEmpty():
        return unique_docs
    duplicate_rows = only(documents, repeated_first_keys).select(
        struct("*").alias("row")
    )
    return unique_docs.union(
        duplicate_rows.groupBy("row.doc_id", "row.text")
        .agg(first("row").alias("row"))
        .select("row.*")
    )
