"""Load strategies for appending the order feed to the warehouse."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, lit

from tillroll.functions.dates import month_start
from tillroll.functions.numbers import coalesce_zero, total
from tillroll.operators.changes import append_new_orders
from tillroll.operators.cleaning import check_customers, check_orders
from tillroll.operators.customer_history import (
    get_delivery_periods,
    join_customers_as_of,
)
from tillroll.operators.joins import warehouse_rows, with_customers
from tillroll.plans.feeds import clean_for_load, read_raw_feeds
from tillroll.schemas import AMOUNT, DAY, ID, TEXT, schema_of
from tillroll.sources.folders import materialise
from tillroll.sources.stage import new_run_tag
from tillroll.sources.stored_table import RUN_COLUMN
from tillroll.sources.tables import read_history, read_table
from tillroll.sources.workspace import HISTORY, Workspace

REPLAY_SCHEMA = schema_of(
    row_no=ID,
    order_id=ID,
    customer_id=ID,
    snapshot_on=DAY,
    customer_name=TEXT,
    signup_date=DAY,
    order_amount=AMOUNT,
)

_TAG_DAYS_SEPARATOR = " delivered "


def month_partitioning() -> dict[str, Column]:
    """Return the spec for partitioning a warehouse by `order_month`."""
    return {"order_month": month_start(col("order_date"))}


def delivery_partitioning() -> dict[str, Column]:
    """Return the spec for partitioning by `delivered_on`, which is null for rows not loaded from a delivery."""
    return {"delivered_on": lit(None).cast(DAY)}


def merge_and_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_tag: str | None = None,
) -> DataFrame:
    """Join valid orders to their customer rows, append them to the history and return the full target table.

    Rows are not deduplicated: rerunning with a different run tag appends the same orders again.
    """
    workspace = Workspace(spark, output)
    run_tag = run_tag or new_run_tag()
    feeds = read_raw_feeds(spark, data_dir)
    target = workspace.warehouse(history_in=data_dir)
    target.append(warehouse_rows(*clean_for_load(workspace, run_tag, *feeds)), run_tag)
    return target.read()


def load_new_orders_only(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append only orders not yet in the warehouse, so reruns are idempotent. Return the appended rows."""
    workspace = Workspace(spark, output)
    run_tag = new_run_tag()
    orders, customers = clean_for_load(
        workspace, run_tag, *read_raw_feeds(spark, data_dir)
    )
    return append_new_orders(
        workspace.warehouse(history_in=data_dir), orders, customers, run_tag
    )


def load_deliveries_atomically(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each day's orders only if all are valid. Return one summary row per day, including failed days.

    All days are validated in one pass, and those that pass are appended in a single commit. Each day gets its own
    run tag and its own partition with the nine warehouse columns. Days already in the target are skipped, so a
    rerun picks up corrected files. The summary is also written to `<output>/runs`.
    """
    workspace = Workspace(spark, output)
    run_tag = new_run_tag()
    raw_orders, raw_customers = read_raw_feeds(spark, data_dir)
    target = workspace.warehouse(layout=delivery_partitioning())
    orders, customers = clean_for_load(workspace, run_tag, raw_orders, raw_customers)

    def aggregate_by_day(
        df: DataFrame, count_alias: str, *extra_aggs: Column
    ) -> DataFrame:
        return df.groupBy("delivered_on").agg(
            count("*").alias(count_alias), *extra_aggs
        )

    reject_counts = aggregate_by_day(workspace.rejects("orders", run_tag), "n_bad")
    daily_counts = (
        aggregate_by_day(raw_orders, "n_rows")
        .join(reject_counts, "delivered_on", "left")
        .fillna(0, ["n_bad"])
    )
    daily_counts = materialise(daily_counts, "deliveries")
    # Read the loaded days from the run tags, since a later correction may move their rows to other partitions.
    loaded_days = {
        day
        for tag in target.tags()
        for day in tag.partition(_TAG_DAYS_SEPARATOR)[2].split()
    }
    # Safe to collect: there is at most one row per calendar day.
    valid_days = (
        row.delivered_on
        for row in daily_counts.filter(
            "n_bad = 0 AND delivered_on IS NOT NULL"
        ).collect()
    )
    days_to_load = sorted(
        day for day in valid_days if day.isoformat() not in loaded_days
    )
    batch = with_customers(
        orders.filter(col("delivered_on").isin(days_to_load)), customers
    )
    # Rows are shuffled, sorted and stored with their tag, so a single tag listing all days would bloat every row.
    tag_prefix = run_tag + _TAG_DAYS_SEPARATOR
    batch = batch.withColumn(
        RUN_COLUMN, concat(lit(tag_prefix), col("delivered_on").cast("string"))
    )
    target.append_runs(batch, [tag_prefix + day.isoformat() for day in days_to_load])

    loaded_totals = aggregate_by_day(
        target.read(), "rows_loaded", total("order_amount").alias("amount_loaded")
    )
    rows_loaded = coalesce("rows_loaded", lit(0))
    run_summary = daily_counts.join(loaded_totals, "delivered_on", "left").select(
        "delivered_on",
        "n_rows",
        "n_bad",
        (col("n_bad") == 0).alias("loaded"),
        rows_loaded.alias("rows_loaded"),
        coalesce_zero("amount_loaded").alias("amount_loaded"),
        F.sum(rows_loaded).over(Window.orderBy("delivered_on")).alias("target_rows"),
    )
    return workspace.write("runs", run_summary)


def partition_warehouse_by_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_tag: str | None = None,
) -> DataFrame:
    """Partition the history by order month and append the feed.

    Returns the existing row count, appended row count and total amount per month. The append only adds files to
    the partitions it has orders for, and filters on `order_month` benefit from partition pruning.
    """
    workspace = Workspace(spark, output)
    run_tag = run_tag or new_run_tag()
    feeds = read_raw_feeds(spark, data_dir)
    history = read_history(spark, data_dir)
    target = workspace.warehouse(layout=month_partitioning())
    target.append(history, HISTORY)
    target.append(warehouse_rows(*clean_for_load(workspace, run_tag, *feeds)), run_tag)

    flagged_rows = target.read_marked(
        run_tag, "added", others=lit(False), written=lit(True)
    )
    return flagged_rows.groupBy("order_month").agg(
        count_if(~col("added")).alias("old_rows"),
        count_if("added").alias("added_rows"),
        total("order_amount").alias("total_amount"),
    )


def replay_loads_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Backfill all days, or a single `day`, joining orders to the customer snapshot as of their delivery date.

    The table is partitioned by delivery date, and a replay overwrites only the days it covers.
    """
    raw_orders = read_table(spark, data_dir, "order_feed")
    snapshots = read_table(spark, data_dir, "customer_snapshots")
    if day is not None:
        raw_orders = raw_orders.filter(col("delivered_on") == day)
    periods = materialise(get_delivery_periods(snapshots), "periods")
    replayed = join_customers_as_of(
        check_orders(raw_orders).good, check_customers(snapshots).good, periods
    )
    target = Workspace(spark, output).table(
        "replayed_loads", REPLAY_SCHEMA, delivery_partitioning()
    )
    replay_days = raw_orders.select("delivered_on").distinct()
    target.rewrite(
        lambda df: df.join(replay_days, "delivered_on", "left_semi"),
        lambda _: replayed,
        new_run_tag(),
    )
    return target.read().drop("delivered_on")
