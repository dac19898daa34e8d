"""Cluster-based recommendation of items that a customer has not ordered yet.

Customers are clustered by the items they buy, and each is recommended the most popular items in their cluster.
This avoids a customer-item cross join and expanding baskets into item pairs: for a customer with `d` items, the
top five unseen items are among the first `d + 5` of a ranked list, so the cost is linear in the purchases.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_set,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillroll.learning.training import training_rows
from tillroll.operators.joins import join_to_aggregate
from tillroll.operators.ranking import with_running_totals, top_k_per_group

NUM_RECOMMENDATIONS = 5
NUM_TASTE_CLUSTERS = 24
NUM_TASTE_FEATURES = 2**13
# Sentinel cluster id for the global popularity ranking shared by all customers.
GLOBAL_CLUSTER_ID = -1
# Each cluster's counts are smoothed with this many average customers, which stabilizes small clusters.
_PRIOR_CUSTOMERS = 20
_RANK_BATCH_SIZE = 10_000


def cluster_customers(
    purchases_df: DataFrame,
    n_clusters: int = NUM_TASTE_CLUSTERS,
    n_features: int = NUM_TASTE_FEATURES,
) -> tuple[PipelineModel | None, DataFrame]:
    """Run spherical k-means on distinct `customer_id` and `item` rows, with IDF weighting to favour rare items.

    Returns the model (None if there are no purchases) and each customer's cluster id `taste` and `n_items`.
    Items are first hashed into `n_features` buckets, which bounds the array size even for a house account.
    """
    profiles_df = purchases_df.groupBy("customer_id").agg(
        collect_set(pmod(xxhash64("item"), lit(n_features))).alias("terms"),
        count("*").alias("n_items"),
    )
    n_customers = purchases_df.select("customer_id").distinct().count()
    if n_customers == 0:
        return None, profiles_df.select("customer_id", lit(0).alias("taste"), "n_items")
    stages = [
        HashingTF(
            inputCol="terms", outputCol="bought", numFeatures=n_features, binary=True
        ),
        IDF(inputCol="bought", outputCol="weighted"),
        # Append a small constant to avoid a zero vector for customers who only buy items that everyone buys.
        VectorAssembler(inputCols=["weighted", "tilt"], outputCol="features"),
        KMeans(
            k=n_clusters,
            seed=0,
            maxIter=15,
            distanceMeasure="cosine",
            predictionCol="taste",
        ),
    ]
    profiles_df = profiles_df.withColumn("tilt", lit(1e-3))
    with training_rows(profiles_df, n_customers) as cached_df:
        model = Pipeline(stages=stages).fit(cached_df)
    return model, model.transform(profiles_df).select("customer_id", "taste", "n_items")


def rank_items(purchases_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Return each item's `score` and `rank` per cluster. `GLOBAL_CLUSTER_ID` ranks all items by buyer count."""
    prior_weight = _PRIOR_CUSTOMERS / max(assignments_df.count(), 1)
    cluster_counts_df = (
        purchases_df.join(assignments_df, "customer_id")
        .groupBy("taste", "item")
        .agg(count("*").alias("buyers"))
    )
    priors_df = purchases_df.groupBy("item").agg(
        (count("*") * prior_weight).alias("prior")
    )
    scored_df = cluster_counts_df.join(priors_df, "item").select(
        "taste", "item", (col("buyers") + col("prior")).alias("score")
    )
    scored_df = scored_df.unionByName(
        priors_df.select(
            lit(GLOBAL_CLUSTER_ID).alias("taste"), "item", col("prior").alias("score")
        )
    )
    return with_running_totals(
        scored_df, [desc("score"), asc("item")], {"rank": lit(1)}, within=["taste"]
    )


def generate_unseen_candidates(
    assignments_df: DataFrame,
    rankings_df: DataFrame,
    purchases_df: DataFrame,
    k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return enough unseen items per customer to cover the top `k` of both their cluster's and the global ranking."""
    max_rank = col("n_items") + k
    candidate_ranks_df = (
        assignments_df.select(
            "customer_id",
            max_rank.alias("depth"),
            explode(array("taste", lit(GLOBAL_CLUSTER_ID))).alias("taste"),
        )
        .withColumn("start", explode(sequence(lit(1), "depth", lit(_RANK_BATCH_SIZE))))
        .withColumn(
            "rank",
            explode(
                sequence("start", least("depth", col("start") + _RANK_BATCH_SIZE - 1))
            ),
        )
        .select("customer_id", "taste", "rank")
    )
    # Ranks past the end of a ranking get a null item. With an inner join, Spark might broadcast the exploded rows
    # because it underestimates their count.
    return join_to_aggregate(candidate_ranks_df, rankings_df, ["taste", "rank"]).join(
        purchases_df, ["customer_id", "item"], "left_anti"
    )


def select_top_items(
    candidates_df: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's top `k` candidates, with their rank as `place`."""
    scored_df = candidates_df.groupBy("customer_id", "item").agg(
        F.max("score").alias("score")
    )
    top_k_df = top_k_per_group(
        scored_df, ["customer_id"], [desc("score"), asc("item")], k
    )
    return top_k_df.filter("item IS NOT NULL").select("customer_id", "place", "item")
