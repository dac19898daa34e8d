"""Pre-load data quality checks on incoming files. Each side of a join is aggregated by key before joining."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    expr,
    length,
    lit,
    max_by,
    min_by,
    nullif,
    percentile,
    struct,
    when,
)

from tillroll.functions.dates import parse_date
from tillroll.functions.numbers import coalesce_zero, total
from tillroll.functions.text import is_missing, null_if_missing
from tillroll.operators.calendars import fill_calendar_gaps
from tillroll.operators.cleaning import IS_GOOD, ValidatedRows
from tillroll.operators.joins import last_per_key, join_to_aggregate, prefilter_by_keys
from tillroll.schemas import TEXT

# An order is expected to be delivered on its order date or the following day.
DUE_WITHIN_DAYS = 1

# Flag a delivery whose row count is above or below the trailing median by more than this factor.
VOLUME_ALERT_FACTOR = 2
VOLUME_BASELINE_DAYS = 14
MAX_BAD_ROW_PERCENT = 2


def profile_columns(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row, null, missing-value marker and exact distinct counts, and its max string length."""
    value, n = col("value"), col("n")
    unpivoted = raw_df.select(*(col(name).cast(TEXT) for name in columns)).unpivot(
        [], list(columns), "column_name", "value"
    )
    value_counts = unpivoted.groupBy("column_name", value).agg(count("*").alias("n"))
    # Add a zero-count row per column so that every column is profiled even if the table is empty.
    placeholders = raw_df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("n")
    )
    is_string = col("column_name").isin(
        [name for name in columns if raw_df.schema[name].dataType == TEXT]
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("missing", is_missing(value))
        .groupBy("column_name")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(when(value.isNull(), n).otherwise(0)).alias("n_null"),
            F.sum(when(value.isNotNull() & col("missing"), n).otherwise(0)).alias(
                "n_marked"
            ),
            count_if(~col("missing")).alias("n_distinct"),
            F.max(when(is_string & ~col("missing"), length(value))).alias("max_chars"),
        )
    )


def measure_delivery_lag(raw_orders: DataFrame) -> DataFrame:
    """Return row counts and the median, p95 and max lag in days from order to delivery, per delivery date."""
    lag, n = col("lag"), col("n")
    by_lag = raw_orders.groupBy(
        "delivered_on",
        datediff("delivered_on", parse_date(col("order_date"))).alias("lag"),
    )
    # Window partitions stay small: the date range bounds the number of distinct lags per delivery.
    lag_window = Window.partitionBy("delivered_on").orderBy(lag)
    dated_count = when(lag.isNotNull(), n).otherwise(0)
    histogram = by_lag.agg(count("*").alias("n")).withColumns(
        {
            "up_to": F.sum(dated_count).over(lag_window),
            "n_dated": F.sum(dated_count).over(
                lag_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )

    def lag_percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("n_dated") * percent, lag))

    return histogram.groupBy("delivered_on").agg(
        F.sum(n).alias("n_rows"),
        F.max("n_dated").alias("n_dated"),
        F.sum(when(lag > DUE_WITHIN_DAYS, n).otherwise(0)).alias("n_late"),
        lag_percentile(50).alias("median_lag"),
        lag_percentile(95).alias("p95_lag"),
        F.max(lag).alias("max_lag"),
    )


def measure_join_fanout(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return duplicate ids in the cleaned customers, with the rows and spend their join fan-out would add to a load."""
    duplicate_customers = (
        customers.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "customer_name")
        .agg(count("*").alias("n"))
        .groupBy("customer_id")
        .agg(F.sum("n").alias("n_listed"), count("*").alias("n_names"))
        .filter("n_listed > 1")
    )
    order_totals = orders.groupBy("customer_id").agg(
        count("*").alias("n_orders"), total("order_amount").alias("spend")
    )
    n_extra = col("n_listed") - 1
    return (
        duplicate_customers.join(order_totals, "customer_id", "left")
        .fillna(0, ["n_orders"])
        .withColumns(
            {
                "extra_rows": col("n_orders") * n_extra,
                "extra_amount": coalesce_zero(col("spend") * n_extra),
            }
        )
        .drop("spend")
    )


def find_unmatched_orders(
    orders: DataFrame, customers: ValidatedRows, historical_customers: DataFrame
) -> DataFrame:
    """Summarise unmatched orders per customer id, with a reason: 'no_id', 'bad_row', 'dropped' or 'unknown'."""
    order_totals = orders.groupBy("customer_id").agg(
        count("*").alias("n_orders"),
        F.min("delivered_on").alias("first_delivered_on"),
        total("order_amount").alias("total_amount"),
    )
    # The validity flag is null for ids that appear only in earlier files.
    all_ids = customers.flagged.select("customer_id", IS_GOOD).unionByName(
        historical_customers.select("customer_id"), allowMissingColumns=True
    )
    known_ids = all_ids.groupBy("customer_id").agg(
        F.max(IS_GOOD).alias("usable"), lit(True).alias("mentioned")
    )
    reason = (
        when(col("customer_id").isNull(), "no_id")
        .when(col("usable").isNotNull(), "bad_row")
        .when(col("mentioned"), "dropped")
        .otherwise("unknown")
    )
    unmatched = order_totals.join(known_ids, "customer_id", "left").filter(
        "usable IS NOT TRUE"
    )
    return unmatched.select(
        "customer_id",
        reason.alias("reason"),
        "n_orders",
        "first_delivered_on",
        "total_amount",
    )


def find_customers_without_orders(
    raw_customers: DataFrame, buyer_ids: DataFrame
) -> DataFrame:
    """Return customers not in `buyer_ids`, with the email and signup date from their latest row."""
    latest_customers = (
        raw_customers.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            max_by(struct("email", "signup_date"), "row_no").alias("last"),
            count("*").alias("n_listed"),
        )
    )
    return latest_customers.join(
        buyer_ids.distinct(), "customer_id", "left_anti"
    ).select(
        "customer_id",
        null_if_missing(col("last.email")).alias("email"),
        parse_date(col("last.signup_date")).alias("signup_date"),
        "n_listed",
    )


def orders_dated_before_signup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return cleaned orders dated before their customer's earliest signup date, with `days_early`."""
    signups = customers.groupBy("customer_id").agg(
        F.min("signup_date").alias("signup_date")
    )
    early_orders = join_to_aggregate(orders, signups, "customer_id", "inner").filter(
        "order_date < signup_date"
    )
    days_early = datediff("signup_date", "order_date").alias("days_early")
    return early_orders.select(
        "row_no", "order_id", "customer_id", "order_date", "signup_date", days_early
    )


def reconcile_orders(
    orders: DataFrame, warehouse: DataFrame, incoming_ids: DataFrame
) -> DataFrame:
    """Compare the latest version of each cleaned order with the warehouse: 'absent', 'equal' or 'differs'.

    All stored rows for an id match the incoming row if and only if their min and max both do, so they
    are aggregated to those two values. `incoming_ids` is used to prefilter the warehouse scan.
    """
    content = struct(
        "customer_id", "order_date", "item", "quantity", "unit_price"
    ).alias("content")
    incoming = orders.filter("order_id IS NOT NULL").select(
        "order_id", "row_no", content, col("order_amount").alias("feed_amount")
    )
    stored = (
        prefilter_by_keys(warehouse, incoming_ids, "order_id")
        .select("order_id", content, "order_amount")
        .groupBy("order_id")
        .agg(
            count("*").alias("n_loaded"),
            F.min("content").alias("least"),
            F.max("content").alias("greatest"),
            total("order_amount").alias("loaded_amount"),
        )
    )
    status = (
        when(col("n_loaded").isNull(), "absent")
        .when(expr("least = content AND greatest = content"), "equal")
        .otherwise("differs")
    )
    return (
        last_per_key(incoming, "order_id")
        .join(stored, "order_id", "left")
        .select(
            "order_id",
            status.alias("status"),
            coalesce("n_loaded", lit(0)).alias("n_loaded"),
            "feed_amount",
            "loaded_amount",
        )
    )


def detect_delivery_anomalies(validated_orders: ValidatedRows) -> DataFrame:
    """Return total and invalid row counts per calendar day, the trailing median row count and an anomaly `alert`.

    Alerts in order of precedence: 'missing', 'many_bad_rows', 'few_rows', 'many_rows'.
    """
    daily_counts = validated_orders.flagged.groupBy("delivered_on").agg(
        count("*").alias("n_rows"), count_if(~col(IS_GOOD)).alias("n_bad")
    )
    # An unpartitioned, row-based window is safe here: there is one row per calendar day.
    baseline_window = Window.orderBy("delivered_on").rowsBetween(
        -VOLUME_BASELINE_DAYS, -1
    )
    n_rows = col("n_rows")
    baseline = col("usual_rows")
    alert = (
        when(n_rows == 0, "missing")
        .when(col("n_bad") * 100 > n_rows * MAX_BAD_ROW_PERCENT, "many_bad_rows")
        .when(n_rows * VOLUME_ALERT_FACTOR < baseline, "few_rows")
        .when(n_rows > baseline * VOLUME_ALERT_FACTOR, "many_rows")
    )
    return (
        fill_calendar_gaps(daily_counts, "delivered_on", "DAY")
        .withColumn(
            "usual_rows", percentile(nullif(n_rows, lit(0)), 0.5).over(baseline_window)
        )
        .withColumn("alert", alert)
    )


def find_corrected_orders(orders: DataFrame) -> DataFrame:
    """Return cleaned orders whose first and last versions differ, with the changed columns and the amount change."""
    compared_columns = (
        "customer_id",
        "order_date",
        "item",
        "quantity",
        "unit_price",
        "order_amount",
    )
    version = struct("delivered_on", *compared_columns)
    first, last = col("first"), col("last")
    changed_columns = concat_ws(
        ",",
        *(when(~first[name].eqNullSafe(last[name]), name) for name in compared_columns)
    )
    return (
        orders.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            count("*").alias("n_versions"),
            min_by(version, "row_no").alias("first"),
            max_by(version, "row_no").alias("last"),
        )
        .select(
            "order_id",
            "n_versions",
            datediff(last["delivered_on"], first["delivered_on"]).alias("days_later"),
            changed_columns.alias("changed_columns"),
            coalesce_zero(
                coalesce_zero(last["order_amount"])
                - coalesce_zero(first["order_amount"])
            ).alias("amount_change"),
        )
        .filter("changed_columns <> ''")
    )
