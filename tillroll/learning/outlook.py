"""Repeat-purchase and spend prediction for the next 90 days.

Both models train on customer features as of one horizon before the cutoff, labelled with the outcomes up to
the cutoff. They then score features as of the cutoff, so later orders cannot leak into a prediction.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from tillroll.functions.numbers import sum_or_zero
from tillroll.learning.training import training_rows
from tillroll.sources.folders import materialise, new_scratch_path

HORIZON_DAYS = 90
MAX_TYPICAL_ORDER_DAYS = 2.5
_YEAR_DAYS = 365
_COUNT_WINDOWS = (30, HORIZON_DAYS, 180, _YEAR_DAYS)
# Added to a customer's tenure, so that a single recent order does not imply a daily order rate.
_GRACE_DAYS = 30
_DECIMALS = 6


def standings(customer_days_df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Build customer feature snapshots as of one horizon before the cutoff and as of the cutoff, in a single pass.

    Each row has the point-in-time features and the labels observed over the following horizon: `ordered_again`
    and `actual_spend`.
    """
    snapshot_dates = [cutoff - timedelta(HORIZON_DAYS), cutoff]
    days_ago = datediff("as_of", "order_date")
    spend = col("day_spend")
    in_history = days_ago > 0
    in_horizon = days_ago.between(1 - HORIZON_DAYS, 0)
    # The geometric mean is robust to outliers such as a misplaced decimal point or a bulk order.
    typical_spend = F.round(exp(avg(when(in_history & (spend > 0), log(spend)))), 2)
    features_df = (
        customer_days_df.withColumn("as_of", explode(lit(snapshot_dates)))
        .groupBy("as_of", "customer_id")
        .agg(
            F.min(when(in_history, days_ago)).alias("recency"),
            F.max(when(in_history, days_ago)).alias("age"),
            count_if(in_history).alias("order_days"),
            *(
                count_if(days_ago.between(1, window)).alias(f"order_days_{window}")
                for window in _COUNT_WINDOWS
            ),
            sum_or_zero(when(days_ago.between(1, HORIZON_DAYS), spend)).alias(
                "prior_spend"
            ),
            coalesce(typical_spend, lit(0.0)).alias("usual_spend"),
            bool_or(in_horizon).alias("ordered_again"),
            count_if(in_horizon).alias("actual_order_days"),
            sum_or_zero(when(in_horizon, spend)).alias("actual_spend"),
        )
    )
    snapshots_df = materialise(features_df.filter("order_days > 0"), "standings")
    train_df, scoring_df = (
        snapshots_df.filter(col("as_of") == as_of).drop("as_of")
        for as_of in snapshot_dates
    )
    return train_df, scoring_df


def _build_activity_features() -> Column:
    recency = col("recency")
    age = col("age")
    order_days = col("order_days")
    log_features = [
        log1p(name)
        for name in (
            "recency",
            "age",
            "order_days",
            *(f"order_days_{w}" for w in _COUNT_WINDOWS),
        )
    ]
    missed_orders = recency * order_days / (age + _GRACE_DAYS)
    return array_to_vector(
        array(*log_features, log_features[0] ** 2, missed_orders / (1 + missed_orders))
    )


def _add_prior_examples(train_df: DataFrame) -> DataFrame:
    """Add two synthetic customers: one who ordered yesterday and reordered, and one who churned a year ago.

    They act as a prior: their influence shrinks as the data grows, and they keep the fit defined for a short history.
    """
    is_retained = col("id") == 0
    days_since_order = when(is_retained, 1).otherwise(_YEAR_DAYS)
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        (col("id") - 2).alias("customer_id"),
        days_since_order.alias("recency"),
        days_since_order.alias("age"),
        lit(1).alias("order_days"),
        *(
            (days_since_order <= window).cast("int").alias(f"order_days_{window}")
            for window in _COUNT_WINDOWS
        ),
        lit(1.0).alias("usual_spend"),
        *(
            is_retained.cast("int").alias(name)
            for name in ("prior_spend", "actual_order_days", "actual_spend")
        ),
        is_retained.alias("ordered_again"),
    )
    return train_df.unionByName(prior_df)


@dataclass(frozen=True)
class RepeatModel:
    """Repeat-purchase classifier: a logistic regression on a customer's recency, tenure and order-day counts."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> "RepeatModel":
        """Fit the model on a labelled customer snapshot."""
        with training_rows(
            _add_prior_examples(train_df), train_df.count()
        ) as cached_df:
            labelled_df = cached_df.select(
                _build_activity_features().alias("features"),
                col("ordered_again").cast("double").alias("label"),
            )
            model = cls(
                LogisticRegression(
                    regParam=1e-3, maxIter=30, tol=1e-5, family="binomial"
                ).fit(labelled_df)
            )
        # A newly fitted model's training summary references the session, which is not serializable once it has
        # observed a query, as it does on every data load. Saving and reloading the model drops the summary.
        return model.stored_at(new_scratch_path(train_df.sparkSession, "repeat-model"))

    def stored_at(self, folder: str) -> "RepeatModel":
        """Save the model to a new folder and return the reloaded copy."""
        self.regression.save(folder)
        return self.load(folder)

    @classmethod
    def load(cls, folder: str) -> "RepeatModel":
        """Load a saved model."""
        return cls(LogisticRegressionModel.load(folder))

    def score(self, customers_df: DataFrame) -> DataFrame:
        """Add the `probability` of an order within the horizon."""
        scored_df = self.regression.transform(
            customers_df.withColumn("features", _build_activity_features())
        )
        return scored_df.select(
            *customers_df.columns,
            F.round(vector_to_array("probability")[1], _DECIMALS).alias("probability"),
        )


def _expected_order_rates() -> list[Column]:
    """Return the recent and trailing-year order days per horizon, each weighted by the repeat-purchase probability."""
    observed_days = least(col("age") + _GRACE_DAYS, lit(_YEAR_DAYS))
    order_rates = (
        col(f"order_days_{HORIZON_DAYS}"),
        col(f"order_days_{_YEAR_DAYS}") * HORIZON_DAYS / observed_days,
    )
    return [col("probability") * rate for rate in order_rates]


@dataclass(frozen=True)
class SpendModel:
    """Two-stage spend model: the repeat-purchase probability, then a linear regression on normalized spend.

    Normalizing by each customer's typical order-day spend keeps outliers and a house account from dominating the fit.
    """

    repeat: RepeatModel
    blend: LinearRegressionModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, max_spend_ratio: float = MAX_TYPICAL_ORDER_DAYS
    ) -> "SpendModel":
        """Fit on a labelled customer snapshot, capping normalized spend at `max_spend_ratio` per order day."""
        repeat_model = RepeatModel.fit(train_df)
        order_rates = _expected_order_rates()
        normalized_spend = greatest(col("actual_spend") / col("usual_spend"), lit(0.0))
        labelled_df = (
            repeat_model.score(_add_prior_examples(train_df))
            .filter("usual_spend > 0")
            .select(
                "customer_id",
                array_to_vector(array(*order_rates)).alias("features"),
                least(
                    normalized_spend, col("actual_order_days") * max_spend_ratio
                ).alias("label"),
                # Use inverse-variance weights, since the variance of a count grows with its mean.
                (1 / (sum(order_rates) / len(order_rates) + 1)).alias("weight"),
            )
        )
        with training_rows(labelled_df, train_df.count()) as cached_df:
            regression = LinearRegression(
                fitIntercept=False, regParam=1e-3, weightCol="weight", solver="normal"
            )
            return cls(repeat_model, regression.fit(cached_df))

    def stored_at(self, folder: str) -> "SpendModel":
        """Save the model to a new folder and return the reloaded copy."""
        self.repeat.regression.save(f"{folder}/repeat")
        self.blend.save(f"{folder}/blend")
        return self.load(folder)

    @classmethod
    def load(cls, folder: str) -> "SpendModel":
        """Load a saved model."""
        return cls(
            RepeatModel.load(f"{folder}/repeat"),
            LinearRegressionModel.load(f"{folder}/blend"),
        )

    def score(self, customers_df: DataFrame) -> DataFrame:
        """Add `predicted_spend`. It is 0, the median outcome, when the repeat-purchase probability is below 0.5.

        As a customer approaches daily ordering, order-day counts become less informative, so the prediction
        gives more weight to their prior spend.
        """
        scored_df = self.repeat.score(customers_df).withColumn(
            "features", array_to_vector(array(*_expected_order_rates()))
        )
        modelled_spend = greatest("prediction", lit(0.0)) * col("usual_spend")
        prior_spend = greatest(col("prior_spend").cast("double"), lit(0.0))
        prior_weight = (col(f"order_days_{HORIZON_DAYS}") / HORIZON_DAYS) ** 2
        predicted_spend = when(
            col("probability") >= 0.5,
            F.round(
                prior_weight * prior_spend + (1 - prior_weight) * modelled_spend, 2
            ),
        )
        return self.blend.transform(scored_df).select(
            *customers_df.columns,
            predicted_spend.otherwise(0.0).alias("predicted_spend"),
        )
