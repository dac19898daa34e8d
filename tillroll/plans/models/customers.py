"""Customer models. Jobs save their model and write any evaluation metrics to `<output>/quality`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tillroll.learning import measures, recommendations
from tillroll.learning.outlook import RepeatModel, SpendModel, standings
from tillroll.learning.segments import Segmentation, fit_segments
from tillroll.operators.buyers import compute_rfm_metrics
from tillroll.operators.revenue import spend_by_customer_and_day
from tillroll.sources.folders import materialise
from tillroll.sources.stage import new_run_tag
from tillroll.sources.tables import read_history
from tillroll.sources.workspace import Workspace

# Models train only on orders before this date, which holds out the last quarter of the history for evaluation.
CUTOFF_DATE = date(2024, 10, 1)
QUALITY = "quality"


def _new_model_folder(workspace: Workspace) -> str:
    return workspace.path(f"models/{new_run_tag()}")


def customer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM).

    The scaling parameters and centroids are saved so that new customers can be assigned to a segment later.
    """
    rfm_metrics = compute_rfm_metrics(read_history(spark, data_dir))
    model_table = Workspace(spark, output).write(
        "segmentation", fit_segments(rfm_metrics).as_table(spark)
    )
    return Segmentation.from_table(model_table).place(rfm_metrics)


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Return each customer's probability of ordering within 90 days from the cutoff, with the actual outcome.

    The quality report compares ROC AUC against a recency baseline, and mean squared error against the best
    constant probability.
    """
    workspace = Workspace(spark, output)
    train_df, test_df = standings(
        spend_by_customer_and_day(read_history(spark, data_dir)), cutoff
    )
    model = RepeatModel.fit(train_df).stored_at(_new_model_folder(workspace))
    predictions = model.score(test_df).select(
        "customer_id", "probability", "ordered_again", "recency"
    )
    predictions = workspace.write("predictions", predictions)

    base_rate = predictions.agg(avg(col("ordered_again").cast("int"))).first()[0]
    eval_df = predictions.withColumns(
        {"latest_order": -col("recency"), "best_constant": lit(base_rate)}
    )
    auc = measures.compute_roc_auc(
        eval_df, ["probability", "latest_order"], "ordered_again"
    )
    errors = measures.compute_mean_errors(
        eval_df, ["probability", "best_constant"], "ordered_again"
    ).drop("mean_absolute_error")
    workspace.write(QUALITY, auc.join(errors, "predictor", "full"))
    return predictions.drop("recency")


def predict_customer_spend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Return each customer's predicted spend for the 90 days from the cutoff, with their prior and actual spend.

    The quality report compares mean absolute error and rank correlation against a prior-spend baseline.
    """
    workspace = Workspace(spark, output)
    train_df, test_df = standings(
        spend_by_customer_and_day(read_history(spark, data_dir)), cutoff
    )
    model = SpendModel.fit(train_df).stored_at(_new_model_folder(workspace))
    predictions = model.score(test_df).select(
        "customer_id", "prior_spend", "predicted_spend", "actual_spend"
    )
    predictions = workspace.write("predictions", predictions)

    predictors = ["predicted_spend", "prior_spend"]
    errors = measures.compute_mean_errors(predictions, predictors, "actual_spend").drop(
        "mean_squared_error"
    )
    workspace.write(
        QUALITY,
        errors.join(
            measures.rank_correlation(predictions, predictors, "actual_spend"),
            "predictor",
        ),
    )
    return predictions


def recommend_items(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Recommend the top five items that each customer had not ordered before the cutoff, in rank order.

    The quality report counts hits (recommended items that were ordered later) and compares them against a
    popularity baseline.
    """
    workspace = Workspace(spark, output)
    purchases = (
        read_history(spark, data_dir)
        .select("customer_id", "item", (col("order_date") < cutoff).alias("earlier"))
        .dropna()
    )
    # An item ordered before the cutoff cannot be a hit, so keep only the first period of each customer-item pair.
    pairs = materialise(
        purchases.groupBy("customer_id", "item").agg(F.max("earlier").alias("earlier")),
        "purchases",
    )
    train_df = pairs.filter("earlier").drop("earlier")
    test_df = pairs.filter("NOT earlier").drop("earlier")

    model, assignments = recommendations.cluster_customers(train_df)
    assignments = workspace.write("tastes/members", assignments)
    rankings = workspace.write(
        "tastes/rankings", recommendations.rank_items(train_df, assignments)
    )
    if model is not None:
        model.save(_new_model_folder(workspace))
    candidates = recommendations.generate_unseen_candidates(
        assignments, rankings, train_df
    )
    recommended = workspace.write(
        "recommendations", recommendations.select_top_items(candidates)
    )

    most_popular = recommendations.select_top_items(
        candidates.filter(col("taste") == recommendations.GLOBAL_CLUSTER_ID)
    )
    workspace.write(
        QUALITY,
        measures.hits(
            {"recommended": recommended, "most_popular": most_popular}, test_df
        ),
    )
    return recommended
