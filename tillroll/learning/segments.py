"""Customer segmentation: k-means on recency, frequency and monetary (RFM) features."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillroll.learning.training import training_rows
from tillroll.session import run_concurrently

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("recency_days", "order_days", "total_spend")
_NUM_RESTARTS = 4


def _log_features() -> list[Column]:
    return [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in FEATURE_COLUMNS
    ]


@dataclass(frozen=True)
class Segmentation:
    """The mean and standard deviation of each log feature, and the segment centroids in standardized space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def point(self) -> list[Column]:
        """Return the standardized feature columns. A zero-variance feature maps to 0."""
        feature_stats = zip(_log_features(), self.means, self.deviations, strict=True)
        return [
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in feature_stats
        ]

    def place(self, rfm_df: DataFrame) -> DataFrame:
        """Assign each customer the `segment` with the nearest centroid, including customers not seen in training."""
        if not self.centres:
            return rfm_df.withColumn("segment", lit(None).cast("int"))
        scaled_cols = [f"_axis{axis}" for axis in range(len(FEATURE_COLUMNS))]
        squared_distances = array(
            *(
                sum(
                    (col(name) - coord) ** 2
                    for name, coord in zip(scaled_cols, centroid, strict=True)
                )
                for centroid in self.centres
            )
        )
        nearest_segment = (
            array_position("_distances", array_min("_distances")) - 1
        ).cast("int")
        distances_df = rfm_df.withColumns(
            dict(zip(scaled_cols, self.point(), strict=True))
        ).withColumn("_distances", squared_distances)
        return distances_df.select(*rfm_df.columns, nearest_segment.alias("segment"))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as a single-row DataFrame."""
        return spark.range(1, numPartitions=1).select(
            lit(self.means).cast("array<double>").alias("means"),
            lit(self.deviations).cast("array<double>").alias("deviations"),
            lit(self.centres).cast("array<array<double>>").alias("centres"),
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Segmentation":
        """Deserialize a model from the output of `as_table`."""
        return cls(**df.first().asDict())


def fit_segments(rfm_df: DataFrame, n_segments: int = NUM_SEGMENTS) -> Segmentation:
    """Return the best of several seeded k-means runs. Segments are numbered by ascending centroid spend."""
    n_customers = rfm_df.count()
    if n_customers == 0:
        return Segmentation(
            [0.0] * len(FEATURE_COLUMNS), [0.0] * len(FEATURE_COLUMNS), []
        )
    with training_rows(rfm_df, n_customers) as cached_df:
        # Round away floating-point differences caused by the order in which partial sums are merged.
        moments = (
            array(*(F.round(agg_fn(feature), 9) for feature in _log_features()))
            for agg_fn in (avg, stddev_pop)
        )
        means, stddevs = cached_df.agg(*moments).first()
        feature_vector = array_to_vector(
            array(*Segmentation(means, stddevs, centres=[]).point())
        )
        features_df = cached_df.select(feature_vector.alias("features"))

        def fit_kmeans(seed: int) -> tuple[int, float, list[list[float]]]:
            """Return the empty segment count, the mean cost and the centroids. Runs are compared in that order."""
            model = KMeans(
                k=n_segments, seed=seed, initSteps=4, maxIter=100, tol=0.005
            ).fit(features_df)
            clusters = zip(
                model.clusterCenters(), model.summary.clusterSizes, strict=False
            )
            nonempty_centroids = sorted(
                (centroid.round(9).tolist() for centroid, size in clusters if size),
                key=lambda coords: coords[::-1],
            )
            return (
                n_segments - len(nonempty_centroids),
                round(model.summary.trainingCost / n_customers, 9),
                nonempty_centroids,
            )

        *_, centroids = min(
            run_concurrently(
                rfm_df.sparkSession,
                *(partial(fit_kmeans, seed) for seed in range(_NUM_RESTARTS)),
            )
        )
    return Segmentation(means, stddevs, centroids)
