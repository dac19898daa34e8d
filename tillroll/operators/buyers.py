"""Customer analytics: RFM (recency, frequency, monetary) scores, cohort retention and monthly buyer lifecycle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lit,
    row_number,
    when,
)

from tillroll.functions.dates import month_start, calendar_months_between
from tillroll.functions.numbers import total, sum_or_zero
from tillroll.operators.calendars import fill_calendar_gaps
from tillroll.operators.ranking import with_running_totals
from tillroll.operators.revenue import spend_by_customer_and_day
from tillroll.schemas import TOTAL
from tillroll.sources.folders import materialise

SCORE_LEVELS = 5


def compute_rfm_metrics(warehouse: DataFrame) -> DataFrame:
    """Return `recency_days` (relative to the latest order of any customer), `order_days` and `total_spend` per id."""
    per_customer = (
        spend_by_customer_and_day(warehouse)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            count("*").alias("order_days"),
            total("day_spend").alias("total_spend"),
        )
    )
    customer_metrics = materialise(per_customer, "habits")
    latest_order_date = lit(customer_metrics.agg(F.max("last_order")).first()[0]).cast(
        "date"
    )
    return customer_metrics.select(
        "customer_id",
        datediff(latest_order_date, "last_order").alias("recency_days"),
        "order_days",
        "total_spend",
    )


def with_rfm_scores(rfm_metrics: DataFrame) -> DataFrame:
    """Add exact quintile scores from 1 to 5: one extra point for each full 20% of customers who rank strictly lower.

    Only the score thresholds are collected to the driver, which avoids a skewed join on a value that
    most customers share.
    """
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_days"),
        "m_score": col("total_spend"),
    }
    ranking_values = {score: metric.cast(TOTAL) for score, metric in metrics.items()}
    histogram = (
        rfm_metrics.withColumns(ranking_values)
        .unpivot([], list(ranking_values), "score", "merit")
        .groupBy("score", "merit")
        .agg(count("*").alias("n"))
    )
    cumulative_counts = with_running_totals(
        histogram, [col("merit")], {"up_to": col("n")}, within=["score"]
    )
    level = expr(f"{SCORE_LEVELS} * (up_to - n) DIV {max(rfm_metrics.count(), 1)}") + 1
    thresholds = (
        cumulative_counts.groupBy("score", level.alias("level"))
        .agg(F.min("merit").alias("start"))
        .collect()
    )
    scores = {score: lit(1) for score in ranking_values}
    for score, quintile, threshold in sorted(thresholds):
        scores[score] = when(ranking_values[score] >= threshold, quintile).otherwise(
            scores[score]
        )
    return rfm_metrics.withColumns(scores)


def compute_cohort_retention(warehouse: DataFrame) -> DataFrame:
    """Return cohort size, buyer count, retention rate and revenue by signup month and months since signup."""
    monthly_spend = (
        warehouse.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", month_start(col("order_date")).alias("order_month"))
        .agg(
            F.min("signup_date").alias("signup_date"),
            total("order_amount").alias("spend"),
        )
    )
    # Window partitions stay small: each customer has at most one row per month here.
    customer_window = Window.partitionBy("customer_id").orderBy("order_month")
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cohort_members = monthly_spend.withColumns(
        {
            "cohort_month": month_start(F.min("signup_date").over(unbounded_window)),
            "is_first": row_number().over(customer_window) == 1,
        }
    ).filter("cohort_month IS NOT NULL")
    months_since = calendar_months_between(
        col("cohort_month"), col("order_month")
    ).alias("months_since")
    cohort_activity = cohort_members.groupBy("cohort_month", months_since).agg(
        count_if("is_first").alias("joined"),
        count("*").alias("n_buyers"),
        sum_or_zero("spend").alias("revenue"),
    )
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.sum("joined").over(Window.partitionBy("cohort_month"))
    )
    retention = (col("n_buyers") / col("cohort_size")).alias("retention")
    return with_cohort_size.filter("months_since >= 0").select(
        "cohort_month", "months_since", "cohort_size", "n_buyers", retention, "revenue"
    )


def compute_monthly_buyer_lifecycle(warehouse: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed buyers for every month from the first to the last active month."""
    month = col("order_month")
    active_months = (
        warehouse.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .select("customer_id", month_start(col("order_date")).alias("order_month"))
        .distinct()
    )
    months_since_previous = calendar_months_between(
        lag(month).over(Window.partitionBy("customer_id").orderBy(month)), month
    )
    counts = (
        active_months.withColumn("away", months_since_previous)
        .groupBy(month)
        .agg(
            count_if(expr("away IS NULL")).alias("n_new"),
            count_if(expr("away = 1")).alias("n_retained"),
            count_if(expr("away > 1")).alias("n_returned"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per month.
    previous_active = lag(expr("n_new + n_retained + n_returned"), default=0).over(
        Window.orderBy(month)
    )
    return fill_calendar_gaps(counts, "order_month", "MONTH").withColumn(
        "n_lapsed", previous_active - col("n_retained")
    )
