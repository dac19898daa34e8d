"""Write operations on a stored table, using cleaned orders and customers. Each commits atomically under its tag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, lit, when, xxhash64

from tillroll.operators.joins import (
    get_latest_customers,
    first_per_key,
    last_per_key,
    prefilter_by_keys,
    with_current_customer,
)
from tillroll.schemas import WAREHOUSE
from tillroll.sources.folders import materialise
from tillroll.sources.stored_table import RUN_COLUMN, StoredTable


def _get_existing_order_ids(target: StoredTable, incoming: DataFrame) -> DataFrame:
    """Return the target's distinct order ids, prefiltered by `incoming`. Ids not in `incoming` may be included."""
    return (
        prefilter_by_keys(target.read(), incoming, "order_id")
        .select("order_id")
        .distinct()
    )


def append_new_orders(
    target: StoredTable, orders: DataFrame, customers: DataFrame, tag: str
) -> DataFrame:
    """Append and return the first version of each order not yet in the target. Orders without an id are skipped."""
    first_versions = materialise(
        first_per_key(orders.filter("order_id IS NOT NULL"), "order_id"),
        "first-versions",
    )
    new_orders = first_versions.join(
        _get_existing_order_ids(target, first_versions), "order_id", "left_anti"
    )
    target.append(with_current_customer(new_orders, customers), tag)
    return target.read(tag)


def upsert(
    target: StoredTable, orders: DataFrame, customers: DataFrame, tag: str
) -> DataFrame:
    """Upsert the latest version of each order, replacing all stored rows with its id. Orders without an id are skipped.

    Only files containing a matching id are rewritten. Returns the full target with an `action` column:
    'kept', 'replaced' or 'inserted'.
    """
    latest_versions = materialise(
        last_per_key(orders.filter("order_id IS NOT NULL"), "order_id"),
        "latest-versions",
    )
    replaced_ids = materialise(
        _get_existing_order_ids(target, latest_versions).join(
            latest_versions, "order_id", "left_semi"
        ),
        "replaced-ids",
    )
    with_action = latest_versions.join(
        replaced_ids.withColumn("action", lit("replaced")), "order_id", "left"
    )
    incoming = with_current_customer(
        with_action.fillna("inserted", ["action"]), customers
    )

    def find_outdated_rows(stored: DataFrame) -> DataFrame:
        return prefilter_by_keys(stored, replaced_ids, "order_id").join(
            replaced_ids, "order_id", "left_semi"
        )

    def merge_incoming(df: DataFrame) -> DataFrame:
        unchanged = df.join(replaced_ids, "order_id", "left_anti").withColumn(
            "action", lit("kept")
        )
        return unchanged.unionByName(
            incoming.withColumn(RUN_COLUMN, lit(tag)).select(*unchanged.columns)
        )

    target.rewrite(find_outdated_rows, merge_incoming, tag, note="action")
    return target.read_marked(tag, "action", lit("kept"))


def backfill_customer_details(
    target: StoredTable, customers: DataFrame, tag: str
) -> DataFrame:
    """Backfill name and signup date from the customer's latest record on rows where both are null.

    Only files containing a repairable row are rewritten. Returns the full target with a `repaired` flag.
    """
    is_unmatched = col("customer_name").isNull() & col("signup_date").isNull()
    latest_customers = get_latest_customers(
        customers.select("row_no", "customer_id", "customer_name", "signup_date")
    )
    customer_details = materialise(
        target.screen(latest_customers).filter(~is_unmatched).drop("row_no"), "details"
    )

    def find_repairable_rows(stored: DataFrame) -> DataFrame:
        return stored.filter(is_unmatched).join(
            customer_details, "customer_id", "left_semi"
        )

    def backfill_rows(df: DataFrame) -> DataFrame:
        # Matched rows bypass the join, so only unmatched rows are shuffled.
        unchanged = df.filter(~is_unmatched).withColumn("repaired", lit(False))
        backfilled = (
            df.filter(is_unmatched)
            .drop("customer_name", "signup_date")
            .join(customer_details, "customer_id", "left")
        )
        return unchanged.unionByName(
            backfilled.select(
                *WAREHOUSE.names, RUN_COLUMN, (~is_unmatched).alias("repaired")
            )
        )

    target.rewrite(find_repairable_rows, backfill_rows, tag, note="repaired")
    return target.read_marked(tag, "repaired", lit(False))


def deduplicate_target(target: StoredTable, tag: str) -> DataFrame:
    """Overwrite the target with its distinct rows and return them with their original row count, `copies`.

    A row loaded by several runs is no longer attributed to any of them, so it survives a rollback of any one.
    """
    # Compare runs by hash, since aggregating a string column would force a sort of all rows.
    stored = target.read_with_runs()
    run_hash = xxhash64(RUN_COLUMN)
    deduplicated = stored.groupBy(*WAREHOUSE.names).agg(
        count("*").alias("copies"),
        when(F.min(run_hash) == F.max(run_hash), F.min(run_hash)).alias("only_run"),
    )
    runs = target.spark.range(1).select(
        explode(lit([tag, *target.runs()])).alias(RUN_COLUMN)
    )
    target.replace(
        deduplicated.join(broadcast(runs), col("only_run") == run_hash, "left"),
        tag,
        note="copies",
    )
    return target.read_marked(tag, "copies", lit(1).cast("bigint"))
