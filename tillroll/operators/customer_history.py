"""Customer history: the current-state table, SCD Type 2 versions and diffs between snapshots."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import BooleanType

from tillroll.operators.joins import (
    get_latest_customers,
    last_per_key,
    join_to_aggregate,
)
from tillroll.schemas import DAY, ID, TEXT, schema_of

DETAIL_COLUMNS = ("customer_name", "email", "signup_date")
CURRENT_CUSTOMERS_SCHEMA = schema_of(
    customer_id=ID,
    customer_name=TEXT,
    email=TEXT,
    signup_date=DAY,
    first_seen=DAY,
    in_current_file=BooleanType(),
)


def collect_delivery_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct `delivered_on` dates. Safe to collect, as there is at most one per calendar day."""
    return sorted(row[0] for row in df.select("delivered_on").distinct().collect())


def get_delivery_periods(df: DataFrame) -> DataFrame:
    """Return each distinct `delivered_on` date with its `next_delivery`, which is null for the latest one."""
    next_delivery = lead("delivered_on").over(Window.orderBy("delivered_on"))
    return (
        df.select("delivered_on").distinct().withColumn("next_delivery", next_delivery)
    )


def _get_details_by_id(customers_df: DataFrame, struct_name: str) -> DataFrame:
    return get_latest_customers(
        customers_df.select("row_no", "customer_id", *DETAIL_COLUMNS)
    ).select("customer_id", struct(*DETAIL_COLUMNS).alias(struct_name))


def merge_customer_file(
    stored_df: DataFrame, customers_df: DataFrame, delivered_on: date | None
) -> DataFrame:
    """Upsert a cleaned customers file into the current-customers table and return the result.

    Incoming rows overwrite all detail columns, even with nulls. Customers missing from the file are retained.
    """
    joined_df = stored_df.join(
        _get_details_by_id(customers_df, "arrived"), "customer_id", "full"
    )
    in_file = col("arrived").isNotNull()
    return joined_df.select(
        "customer_id",
        *(
            when(in_file, col("arrived")[name]).otherwise(col(name)).alias(name)
            for name in DETAIL_COLUMNS
        ),
        least("first_seen", when(in_file, lit(delivered_on).cast(DAY))).alias(
            "first_seen"
        ),
        in_file.alias("in_current_file"),
    )


def diff_customer_files(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the customers 'added', 'removed' or 'changed' between two cleaned files, with old and new values."""
    joined_df = _get_details_by_id(old_df, "old").join(
        _get_details_by_id(new_df, "new"), "customer_id", "full"
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    value_cols = [
        col(side)[name].alias(f"{side}_{name.removeprefix('customer_')}")
        for name in DETAIL_COLUMNS
        for side in ("old", "new")
    ]
    return joined_df.filter("NOT old <=> new").select(
        "customer_id", change_type.alias("change"), *value_cols
    )


def versions(snapshots_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: numbered versions per customer, with `valid_from` and an exclusive `valid_to`.

    A version ends when a detail column changes or the customer is missing from a delivery. `snapshots_df` holds
    cleaned rows; `periods_df` comes from the raw rows, since a file with no valid rows still counts as a delivery.
    """
    details_df = snapshots_df.filter("customer_id IS NOT NULL").select(
        "customer_id",
        "delivered_on",
        "row_no",
        struct(*DETAIL_COLUMNS).alias("details"),
    )
    daily_df = last_per_key(details_df, "customer_id", "delivered_on").join(
        periods_df, "delivered_on"
    )
    customer_window = Window.partitionBy("customer_id").orderBy("delivered_on")
    is_same_version = (
        lag("next_delivery").over(customer_window) == col("delivered_on")
    ) & (lag("details").over(customer_window) == col("details"))
    numbered_df = daily_df.withColumn(
        "starts", when(is_same_version, 0).otherwise(1)
    ).withColumn("version", F.sum("starts").over(customer_window).cast("int"))
    versions_df = numbered_df.groupBy("customer_id", "version").agg(
        first("details").alias("details"),
        F.min("delivered_on").alias("valid_from"),
        max_by("next_delivery", "delivered_on").alias("valid_to"),
    )
    return versions_df.select(
        "customer_id", "version", "details.*", "valid_from", "valid_to"
    )


def join_customers_as_of(
    orders_df: DataFrame, snapshots_df: DataFrame, periods_df: DataFrame
) -> DataFrame:
    """Join each cleaned order to its customer's rows in the snapshot that was current on its delivery date.

    Each calendar day is first mapped to its snapshot date, `snapshot_on`, which turns the as-of join
    into an equi-join.
    """
    period_end = coalesce(date_sub("next_delivery", 1), "delivered_on")
    calendar_df = periods_df.select(
        col("delivered_on").alias("snapshot_on"),
        explode(sequence("delivered_on", period_end)).alias("delivered_on"),
    )
    latest_date = lit(periods_df.agg(F.max("delivered_on")).first()[0]).cast(DAY)
    dated_orders_df = join_to_aggregate(
        orders_df, calendar_df, "delivered_on"
    ).withColumn(
        "snapshot_on",
        when(col("delivered_on") >= latest_date, latest_date).otherwise(
            col("snapshot_on")
        ),
    )
    customers_df = snapshots_df.select(
        col("delivered_on").alias("snapshot_on"),
        "customer_id",
        "customer_name",
        "signup_date",
    )
    return dated_orders_df.join(customers_df, ["customer_id", "snapshot_on"], "left")
