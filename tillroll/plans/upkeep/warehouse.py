"""Upsert, backfill and deduplicate the stored warehouse, and maintain its spend totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from tillroll.operators import changes
from tillroll.operators.spend import spend_totals, spend_totals_of_load
from tillroll.operators.stored_totals import StoredTotals
from tillroll.plans.feeds import (
    clean_for_load,
    read_valid_customers,
    read_valid_orders,
    read_raw_feeds,
)
from tillroll.sources.stage import new_run_tag
from tillroll.sources.tables import read_history, read_table
from tillroll.sources.workspace import HISTORY, Workspace


def upsert_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected orders into the warehouse by order id; the latest version replaces all earlier rows.

    Returns the full target, with each row marked 'kept', 'replaced' or 'inserted'. Orders without an id cannot be
    merged and are quarantined, as are invalid rows.
    """
    workspace = Workspace(spark, output)
    run_tag = new_run_tag()
    orders, customers = clean_for_load(
        workspace, run_tag, *read_raw_feeds(spark, data_dir)
    )
    workspace.set_aside("orders_without_id", run_tag, orders.filter("order_id IS NULL"))
    return changes.upsert(
        workspace.warehouse(history_in=data_dir), orders, customers, run_tag
    )


def repair_unmatched_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill customer details on rows that were loaded before the customer appeared in the customers file.

    Returns the full target with a `repaired` flag. Rows with a name or signup date are left unchanged, even if stale.
    """
    customers = read_valid_customers(spark, data_dir)
    return changes.backfill_customer_details(
        Workspace(spark, output).warehouse(history_in=data_dir),
        customers,
        new_run_tag(),
    )


def remove_repeated_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the target to undo repeated loads, and return the distinct rows with their `copies` count."""
    return changes.deduplicate_target(
        Workspace(spark, output).warehouse(history_in=data_dir), new_run_tag()
    )


def get_or_create_totals(workspace: Workspace, history: DataFrame) -> StoredTotals:
    """Return the stored table of spend per customer, aggregating the history on first use only."""
    totals = StoredTotals(workspace)
    totals.add(spend_totals(history), HISTORY)
    return totals


def _compute_batch_tag(batch: DataFrame) -> str:
    """Return a tag that fingerprints the batch by its row number range, row count and checksum."""
    min_row_no, max_row_no, row_count, checksum = batch.agg(
        F.min("row_no"), F.max("row_no"), count("*"), bit_xor(xxhash64(*batch.columns))
    ).first()
    return f"rows-{min_row_no}-{max_row_no}-{row_count}-{checksum}"


def refresh_spend_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_tag: str | None = None,
) -> DataFrame:
    """Incrementally update the stored spend per customer from the feed, without rescanning the history.

    Reapplying a batch is a no-op. A batch is identified by `batch_tag`, which defaults to a fingerprint of its rows.
    """
    batch_tag = batch_tag or _compute_batch_tag(
        read_table(spark, data_dir, "order_feed")
    )
    orders = read_valid_orders(spark, data_dir)
    customers = read_valid_customers(spark, data_dir)
    totals = get_or_create_totals(
        Workspace(spark, output), read_history(spark, data_dir)
    )
    totals.add(spend_totals_of_load(orders, customers), batch_tag)
    return totals.read()
