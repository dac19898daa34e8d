"""Warehouse compaction, customer data erasure and rollback of faulty runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillroll.errors import IncompleteErasureError
from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.control import materialise_with_metrics
from tillroll.operators.customer_history import collect_delivery_dates
from tillroll.operators.joins import with_customers
from tillroll.operators.spend import top_customers
from tillroll.plans.feeds import clean_for_load, read_raw_feeds
from tillroll.plans.loading.appends import month_partitioning
from tillroll.plans.loading.daily import REPORT
from tillroll.sources.folders import exists
from tillroll.sources.stage import new_run_tag
from tillroll.sources.stored_table import RUN_COLUMN, StoredTable
from tillroll.sources.tables import read_history, read_table
from tillroll.sources.workspace import HISTORY, Workspace

MAX_ROWS_PER_FILE = 1_000_000


def compact(target: StoredTable, most_rows: int = MAX_ROWS_PER_FILE) -> list[str]:
    """Atomically compact a warehouse into a few files per order month, preserving its run tags.

    The rewrite is skipped if nothing has changed since the last compaction. Superseded data is deleted if this run
    wrote it; folders from earlier runs are returned for their owner to delete.
    """
    monthly_table = target.laid_out(month_partitioning())
    tag_prefix = f"compacted-{most_rows}-"

    def write_compacted(folder: str) -> None:
        df = monthly_table.read_with_runs()
        month = struct("order_month").alias("month")
        file_counts = df.groupBy(month).agg(
            ceil(count("*") / most_rows).alias("n_files")
        )
        # There is only one row per month, so this is small enough to broadcast.
        file_counts, metrics = materialise_with_metrics(
            file_counts, "month-sizes", files=F.sum("n_files")
        )
        file_index = pmod(xxhash64(*df.columns), "n_files")
        joined_df = df.select("*", month).join(broadcast(file_counts), "month")
        writer = (
            joined_df.repartition(max(metrics["files"], 1), "month", file_index)
            .select(*df.columns)
            .write
        )
        writer.option("maxRecordsPerFile", most_rows).parquet(
            folder, partitionBy="order_month"
        )

    if not any(tag.startswith(tag_prefix) for tag in target.tags()[-1:]):
        monthly_table.replace_files(write_compacted, tag_prefix + new_run_tag())
    return target.remove_replaced()


def withdraw(target: StoredTable, run_tags: Sequence[str]) -> None:
    """Atomically roll back committed runs, even if their rows have since been moved to other files.

    Only files containing those rows are rewritten. The tags can then be reused; unknown tags are ignored.
    """
    known_tags = set(run_tags) & set(target.tags())
    if non_append_tags := sorted(known_tags - set(target.runs())):
        raise ValueError(
            f"only appends can be withdrawn, unlike {', '.join(non_append_tags)}"
        )
    if known_tags:
        should_delete = col(RUN_COLUMN).isin(sorted(known_tags))
        should_keep = isnull(RUN_COLUMN) | ~should_delete
        target.rewrite(
            lambda df: df.filter(should_delete),
            lambda df: df.filter(should_keep),
            new_run_tag(),
            forget=known_tags,
        )


def erase(workspace: Workspace, target: StoredTable, requests: DataFrame) -> None:
    """Erase the requested customers' names and signup dates from the workspace's warehouse and report.

    The ids are persisted first, so that later loads cannot restore the values. A customer's rows can be in any file,
    so the whole table is then rewritten unless nothing is left to erase. Batch requests before calling this.

    Superseded data is deleted if this run wrote it. If folders from earlier runs remain, raises
    `IncompleteErasureError` listing them; delete those and retry.
    """
    erased_table = workspace.erased_customers()
    new_ids = (
        requests.select("customer_id")
        .dropna()
        .distinct()
        .join(erased_table.read(), "customer_id", "left_anti")
    )
    if not new_ids.isEmpty():
        erased_table.append(new_ids, new_run_tag())
    pii_df = target.read().filter(
        "customer_name IS NOT NULL OR signup_date IS NOT NULL"
    )
    if (
        target.hides_rows()
        or not pii_df.join(erased_table.read(), "customer_id", "left_semi").isEmpty()
    ):
        target.replace(target.read_with_runs(), new_run_tag())
    if exists(workspace.spark, workspace.path(REPORT)):
        workspace.publish(REPORT, top_customers(target.read()))
    if stale_folders := target.remove_replaced():
        raise IncompleteErasureError(
            f"the erasure is incomplete until these folders are removed: {', '.join(stale_folders)}"
        )


def compact_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    most_rows: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Compact a warehouse of small daily files and return its rows, unchanged, each with its `data_file`."""
    target = Workspace(spark, output).warehouse()
    target.laid_out({"order_day": col("order_date")}).append(
        read_history(spark, data_dir), HISTORY
    )
    compact(target, most_rows)
    return target.read_with_files("data_file")


def erase_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply customer erasure requests, keeping the orders, and return the full target with an `erased` flag."""
    workspace = Workspace(spark, output)
    target = workspace.warehouse()
    target.append(read_history(spark, data_dir), HISTORY)
    erase(workspace, target, read_table(spark, data_dir, "erasure_requests"))
    erased_flags = workspace.erased_customers().read().withColumn("erased", lit(True))
    return (
        target.read()
        .join(erased_flags, "customer_id", "left")
        .fillna(False, ["erased"])
    )


def roll_back_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each delivery as a run, roll back those with rejects, and return removed and remaining totals by customer."""
    workspace = Workspace(spark, output)
    run_tag = new_run_tag()
    raw_orders, raw_customers = read_raw_feeds(spark, data_dir)
    target = workspace.warehouse(history_in=data_dir)
    batch = with_customers(
        *clean_for_load(workspace, run_tag, raw_orders, raw_customers)
    )
    batch = batch.withColumn(RUN_COLUMN, col("delivered_on").cast("string"))
    target.append_runs(batch, [str(day) for day in collect_delivery_dates(raw_orders)])

    # Rows count +1 before the rollback and -1 after it, so retained rows cancel out.
    before_df = target.read()
    withdraw(
        target,
        [
            str(day)
            for day in collect_delivery_dates(workspace.rejects("orders", run_tag))
        ],
    )
    combined_df = before_df.withColumn("left", lit(0)).unionByName(
        target.read().withColumn("left", lit(1))
    )
    sign = 1 - 2 * col("left")
    amount = col("order_amount")
    return combined_df.groupBy("customer_id").agg(
        F.sum(sign).alias("rows_removed"),
        sum_or_zero(when(sign > 0, amount).otherwise(-amount)).alias("amount_removed"),
        F.sum("left").alias("rows_left"),
        sum_or_zero(when(sign < 0, amount)).alias("amount_left"),
    )
