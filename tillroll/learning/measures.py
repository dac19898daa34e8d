"""Exact evaluation metrics. Ranks are derived from value counts, so heavily tied scores collapse to a single row."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
)

from tillroll.operators.joins import join_to_aggregate
from tillroll.operators.ranking import with_running_totals


def _rank_predictor_values(
    df: DataFrame, columns: Sequence[str], label_col: str | None = None
) -> DataFrame:
    """Return the row count `n`, the number of `positives` and the average `rank` per `predictor` and `value`."""
    is_positive = col(label_col) if label_col else lit(False)
    values_df = df.select(
        is_positive.alias("positive"), *(col(name).cast("double") for name in columns)
    )
    histogram_df = (
        values_df.unpivot("positive", list(columns), "predictor", "value")
        .groupBy("predictor", "value")
        .agg(count("*").alias("n"), count_if("positive").alias("positives"))
    )
    cumulative_df = with_running_totals(
        histogram_df, [col("value")], {"up_to": col("n")}, within=["predictor"]
    )
    return cumulative_df.withColumn("rank", col("up_to") - (col("n") - 1) / 2)


def compute_roc_auc(
    df: DataFrame, predictor_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return `auc` per `predictor`: the probability that a positive row outranks a negative one. Ties count as half."""
    n_positive = F.sum("positives").cast("double")
    n_negative = F.sum(col("n") - col("positives")).cast("double")
    u_statistic = (
        F.sum(col("rank") * col("positives")) - n_positive * (n_positive + 1) / 2
    )
    return (
        _rank_predictor_values(df, predictor_cols, label_col)
        .groupBy("predictor")
        .agg(try_divide(u_statistic, n_positive * n_negative).alias("auc"))
    )


def rank_correlation(
    df: DataFrame, predictor_cols: Sequence[str], actual_col: str
) -> DataFrame:
    """Return each `predictor`'s Spearman `rank_correlation` with the actual value, using average ranks for ties."""
    ranks_df = _rank_predictor_values(df, [*predictor_cols, actual_col])
    actual_ranks_df = ranks_df.filter(col("predictor") == actual_col).selectExpr(
        "value AS actual", "rank AS actual_rank"
    )
    values_df = df.select(
        col(actual_col).cast("double").alias("actual"),
        *(col(name).cast("double") for name in predictor_cols)
    )
    paired_df = join_to_aggregate(values_df, actual_ranks_df, "actual").unpivot(
        "actual_rank", list(predictor_cols), "predictor", "value"
    )
    stddev_product = stddev_pop("rank") * stddev_pop("actual_rank")
    correlation = try_divide(covar_pop("rank", "actual_rank"), stddev_product).alias(
        "rank_correlation"
    )
    return (
        join_to_aggregate(paired_df, ranks_df, ["predictor", "value"])
        .groupBy("predictor")
        .agg(correlation)
    )


def compute_mean_errors(
    df: DataFrame, predictor_cols: Sequence[str], actual_col: str
) -> DataFrame:
    """Return the `mean_absolute_error` and `mean_squared_error` per `predictor`."""
    errors_df = df.select(
        *(
            (col(name).cast("double") - col(actual_col).cast("double")).alias(name)
            for name in predictor_cols
        )
    )
    error = col("error")
    return (
        errors_df.unpivot([], list(predictor_cols), "predictor", "error")
        .groupBy("predictor")
        .agg(
            avg(F.abs(error)).alias("mean_absolute_error"),
            avg(error * error).alias("mean_squared_error"),
        )
    )


def hits(
    recommendations: Mapping[str, DataFrame], purchases_df: DataFrame
) -> DataFrame:
    """Count recommendations (`offers`) per `predictor`, and their `hits` among the distinct customer-item purchases."""
    tagged_dfs = (
        df.withColumn("predictor", lit(name)) for name, df in recommendations.items()
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .join(
            purchases_df.withColumn("hit", lit(True)), ["customer_id", "item"], "left"
        )
        .groupBy("predictor")
        .agg(count("*").alias("offers"), count("hit").alias("hits"))
    )
