"""Streaming deduplication of order rows resent by the source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    date_sub,
    datediff,
    lag,
    lead,
    lit,
)
from pyspark.sql.types import StructType

from tillroll.schemas import DAY, ORDER_FEED, ORDER_FIELDS, schema_of
from tillroll.sources.folders import materialise
from tillroll.sources.workspace import Workspace
from tillroll.streaming.inbox import Inbox, process_available

DEDUP_WINDOW_DAYS = 7


class ResendDeduplicator:
    """Drops a raw order row if an identical one, kept or dropped, arrived in the preceding `DEDUP_WINDOW_DAYS` days.

    Files must arrive in delivery date order. `dropDuplicatesWithinWatermark` is unsuitable: it keeps an
    arbitrary copy, and dropped duplicates do not extend the state's expiry. Instead, a state table stores
    the latest occurrence of each recent row, and entries too old to match are evicted.
    """

    def __init__(self, workspace: Workspace, orders: Inbox):
        self.workspace = workspace
        self.orders = orders
        self.kept = workspace.table("kept_orders", ORDER_FEED)
        self.recent = workspace.table(
            "recent_orders", StructType([*ORDER_FIELDS, *schema_of(delivered_on=DAY)])
        )

    def catch_up(self) -> None:
        """Deduplicate the files that have arrived since the last call."""
        process_available(
            self.orders.stream(), self.workspace.path("progress/resends"), self.apply
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Deduplicate one micro-batch. State is committed last, so a retry reads the same state as the first attempt."""
        if self.recent.holds(tag):
            return
        # Reduce each distinct row to one occurrence per day, however many duplicates it has.
        first_per_day_df = batch_df.groupBy(*ORDER_FIELDS.names, "delivered_on").agg(
            F.min("row_no").alias("row_no")
        )
        dedup_window = Window.partitionBy(*ORDER_FIELDS.names).orderBy(
            "delivered_on", asc_nulls_first("row_no")
        )
        occurrences_df = first_per_day_df.unionByName(
            self.recent.read(), allowMissingColumns=True
        ).withColumns(
            {
                "quiet_days": datediff(
                    "delivered_on", lag("delivered_on").over(dedup_window)
                ),
                "is_last": lead("delivered_on").over(dedup_window).isNull(),
            }
        )
        occurrences_df = materialise(occurrences_df, "sightings")
        is_new = col("quiet_days").isNull() | (col("quiet_days") > DEDUP_WINDOW_DAYS)
        self.kept.append(occurrences_df.filter(col("row_no").isNotNull() & is_new), tag)

        max_delivery_date = lit(
            occurrences_df.agg(F.max("delivered_on")).first()[0]
        ).cast(DAY)
        is_unexpired = col("delivered_on") >= date_sub(
            max_delivery_date, DEDUP_WINDOW_DAYS
        )
        self.recent.replace(occurrences_df.filter(col("is_last") & is_unexpired), tag)
