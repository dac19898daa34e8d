"""Link accounts that share an email address, directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when, xxhash64

from tillroll.functions.numbers import total, sum_or_zero
from tillroll.functions.text import normalised_email
from tillroll.operators.joins import join_to_aggregate
from tillroll.sources.folders import materialise


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "inline(array(named_struct('node', a, 'other', b), named_struct('node', b, 'other', a)))"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `a`-`b` with its connected `component`.

    Uses randomised contraction: each iteration maps every node to whichever of itself and its neighbours has
    the lowest hash, then relabels the edges. The graph shrinks by a constant factor per iteration on average, so
    even a long chain takes a logarithmic number of iterations (Boegeholz, Brand and Todor, ICDE 2020). The
    neighbours of a high-degree node are only aggregated with `min_by`, never collected into a list.
    """
    edges_df = materialise(edges_df.select("a", "b").filter("a <> b"), "edges")
    mappings = []
    while not edges_df.isEmpty():
        # Use each salt twice: a hub takes its lowest-hash neighbour's label, so the next iteration merges the rest.
        salt = lit(len(mappings) // 2)
        # XXH64 is a bijection on 64-bit integers, so no two nodes have the same hash.
        min_hash_node = when(
            xxhash64(salt, "other") < xxhash64(salt, "node"), col("other")
        ).otherwise(col("node"))
        mapping_df = (
            _symmetrise_edges(edges_df)
            .groupBy("node")
            .agg(
                min_by(min_hash_node, xxhash64(salt, min_hash_node)).alias("component")
            )
        )
        mappings.append(materialise(mapping_df, "moves"))
        contracted_df = (
            edges_df.join(mappings[-1].toDF("a", "new_a"), "a")
            .join(mappings[-1].toDF("b", "new_b"), "b")
            .filter("new_a <> new_b")
        )
        edges_df = materialise(
            contracted_df.selectExpr(
                "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
            ).distinct(),
            "edges",
        )

    # Each label is a node of its own component, so labels from different iterations cannot collide.
    labels_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        labels_df = join_to_aggregate(
            mapping_df, labels_df.toDF("component", "final"), "component"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels_df


def find_account_components(customers_df: DataFrame) -> DataFrame:
    """Label each `customer_id` with a `component` shared by all ids transitively linked by email address."""
    valid_df = customers_df.filter("customer_id IS NOT NULL")
    accounts_df = materialise(
        valid_df.select(
            "customer_id", normalised_email(col("email")).alias("address")
        ).distinct(),
        "addresses",
    )
    with_email_df = accounts_df.filter("address IS NOT NULL")
    # Link each account to the lowest id with the same email, so a placeholder address adds only one edge per id.
    shared_emails_df = (
        with_email_df.groupBy("address")
        .agg(F.min("customer_id").alias("b"), count("*").alias("n"))
        .filter("n > 1")
    )
    edges_df = join_to_aggregate(
        with_email_df, shared_emails_df, "address", "inner"
    ).withColumnRenamed("customer_id", "a")
    labels_df = connected_components(edges_df).withColumnRenamed("node", "customer_id")
    ids_df = accounts_df.select("customer_id").distinct()
    return ids_df.join(labels_df, "customer_id", "left").select(
        "customer_id", coalesce("component", "customer_id").alias("component")
    )


def summarise_linked_accounts(
    customers_df: DataFrame, warehouse_df: DataFrame
) -> DataFrame:
    """Return each `customer_id` with the lowest id, account count and total spend of its linked group."""
    members_df = materialise(find_account_components(customers_df), "accounts")
    spend_df = warehouse_df.groupBy("customer_id").agg(
        total("order_amount").alias("spend")
    )
    groups_df = (
        members_df.join(spend_df, "customer_id", "left")
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("group_id"),
            count("*").alias("n_accounts"),
            sum_or_zero("spend").alias("group_spend"),
        )
    )
    return join_to_aggregate(members_df, groups_df, "component", "inner").drop(
        "component"
    )
