"""Entry points that replay a data directory's feeds through the streaming jobs.

Each feed is written to an inbox in `arrivals` chunks, in delivery date order. After each chunk the job
resumes from its checkpoint and stops again, as it would under a scheduler. When a workspace is reused,
only rows whose `row_no` has not yet been delivered are added, regardless of their delivery date.
"""

import math
from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.operators.cleaning import check_customers
from tillroll.operators.customer_history import collect_delivery_dates
from tillroll.plans.feeds import read_valid_customers
from tillroll.plans.upkeep.warehouse import get_or_create_totals
from tillroll.schemas import TABLES
from tillroll.session import run_concurrently
from tillroll.sources.stage import new_run_tag
from tillroll.sources.tables import read_history, read_table
from tillroll.sources.workspace import Workspace
from tillroll.streaming.corrections import CorrectedSpend
from tillroll.streaming.inbox import Inbox
from tillroll.streaming.load import IncrementalLoad, LiveTopCustomers
from tillroll.streaming.matching import LateCustomerMatcher
from tillroll.streaming.resends import ResendDeduplicator
from tillroll.streaming.revenue import DailyRevenue
from tillroll.streaming.spells import PurchaseSessionizer

DEFAULT_ARRIVALS = 2


class FeedReplay:
    """Replays the named feeds of a data directory into a workspace, with one inbox per feed."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output: str | None, *feed_names: str
    ):
        self.workspace = Workspace(spark, output)
        self.feeds = [read_table(spark, data_dir, name) for name in feed_names]
        self.inboxes = [
            Inbox(spark, self.workspace.path(f"inbox/{name}"), TABLES[name])
            for name in feed_names
        ]

    def run(self, run_job: Callable[[], None], arrivals: int) -> None:
        """Split the feeds evenly by delivery date into up to `arrivals` chunks, calling `run_job` after delivering each."""
        undelivered_dfs = [
            inbox.undelivered(feed_df, "row_no")
            for inbox, feed_df in zip(self.inboxes, self.feeds, strict=True)
        ]
        delivery_dates = collect_delivery_dates(
            reduce(
                DataFrame.union, (df.select("delivered_on") for df in undelivered_dfs)
            )
        )
        chunk_size = max(math.ceil(len(delivery_dates) / arrivals), 1)
        for start in range(0, max(len(delivery_dates), 1), chunk_size):
            targets = zip(self.inboxes, undelivered_dfs, strict=True)
            chunk_dates = delivery_dates[start : start + chunk_size]
            run_concurrently(
                self.workspace.spark,
                *(
                    partial(_deliver_days, inbox, df, chunk_dates)
                    for inbox, df in targets
                ),
            )
            run_job()


def _deliver_days(inbox: Inbox, rows: DataFrame, days: list[date]) -> None:
    """Deliver the rows for `days`. The first delivery is written even if `days` is empty, so the directory exists."""
    if days or not inbox.deliveries():
        inbox.deliver_next(rows.filter(col("delivered_on").isin(days)))


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arrivals: int = DEFAULT_ARRIVALS,
) -> DataFrame:
    """Clean, join and append each incoming order file exactly once, and return the target table."""
    replay = FeedReplay(spark, data_dir, output, "order_feed")
    workspace = replay.workspace
    validation_result = check_customers(read_table(spark, data_dir, "customer_feed"))
    customers_df, _ = run_concurrently(
        spark,
        lambda: workspace.write("clean/customers", validation_result.good),
        lambda: workspace.set_aside("customers", new_run_tag(), validation_result.bad),
    )
    job = IncrementalLoad(
        workspace, *replay.inboxes, customers_df, workspace.warehouse()
    )
    replay.run(job.catch_up, arrivals)
    # Simulate a scheduled run with no new files, which is a no-op.
    job.catch_up()
    return job.target.read()


def stream_top_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arrivals: int = DEFAULT_ARRIVALS,
) -> DataFrame:
    """Update the top-ten report from historical totals plus incoming orders, and return the final report."""
    replay = FeedReplay(spark, data_dir, output, "order_feed")
    customers_df, totals = run_concurrently(
        spark,
        lambda: replay.workspace.write(
            "clean/customers", read_valid_customers(spark, data_dir)
        ),
        lambda: get_or_create_totals(replay.workspace, read_history(spark, data_dir)),
    )
    job = LiveTopCustomers(replay.workspace, *replay.inboxes, customers_df, totals)
    replay.run(job.catch_up, arrivals)
    return job.report()


def stream_drop_resent_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arrivals: int = DEFAULT_ARRIVALS,
) -> DataFrame:
    """Drop duplicate rows that the source resends within a week, and return the remaining rows unchanged."""
    replay = FeedReplay(spark, data_dir, output, "order_feed")
    job = ResendDeduplicator(replay.workspace, *replay.inboxes)
    replay.run(job.catch_up, arrivals)
    return job.kept.read()


def stream_corrected_spend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arrivals: int = DEFAULT_ARRIVALS,
) -> DataFrame:
    """Maintain spend per customer as orders are resent and corrected, counting only each order's latest version."""
    replay = FeedReplay(spark, data_dir, output, "order_feed")
    job = CorrectedSpend(replay.workspace, *replay.inboxes)
    replay.run(job.catch_up, arrivals)
    return job.spend()


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arrivals: int = DEFAULT_ARRIVALS,
) -> DataFrame:
    """Aggregate revenue by order date, counting orders that arrive more than a week late separately."""
    replay = FeedReplay(spark, data_dir, output, "order_feed")
    job = DailyRevenue(replay.workspace, *replay.inboxes)
    replay.run(job.catch_up, arrivals)
    return job.totals.read().drop("closed")


def stream_buying_spells(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arrivals: int = DEFAULT_ARRIVALS,
) -> DataFrame:
    """Group each customer's incoming orders into sessions that end after a week of inactivity."""
    replay = FeedReplay(spark, data_dir, output, "order_feed")
    job = PurchaseSessionizer(replay.workspace, *replay.inboxes)
    replay.run(job.catch_up, arrivals)
    return job.spells.read()


def stream_match_late_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arrivals: int = DEFAULT_ARRIVALS,
) -> DataFrame:
    """Join incoming orders to customer snapshots, buffering each order up to 30 days for a late-arriving customer."""
    replay = FeedReplay(spark, data_dir, output, "order_feed", "customer_snapshots")
    job = LateCustomerMatcher(replay.workspace, *replay.inboxes, customers_lag_days=0)
    replay.run(job.catch_up, arrivals)
    job.close()
    return job.matched.read()
