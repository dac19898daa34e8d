"""Streaming aggregation of spend per customer that handles duplicate and corrected orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillroll.functions.numbers import total
from tillroll.operators.cleaning import check_orders
from tillroll.operators.joins import last_per_key, prefilter_by_keys
from tillroll.schemas import AMOUNT, COUNT, ID, TOTAL, schema_of
from tillroll.sources.folders import materialise
from tillroll.sources.workspace import Workspace
from tillroll.streaming.inbox import Inbox, process_available

_VERSIONS_SCHEMA = schema_of(
    order_id=ID, row_no=ID, customer_id=ID, order_amount=AMOUNT
)
_TOTALS_SCHEMA = schema_of(customer_id=ID, n_orders=COUNT, n_amounts=COUNT, spend=TOTAL)


def _to_signed_deltas(orders: DataFrame, sign: int) -> DataFrame:
    return orders.select(
        "customer_id",
        lit(sign).alias("n_orders"),
        when(col("order_amount").isNotNull(), sign).otherwise(0).alias("n_amounts"),
        (col("order_amount") * sign).alias("spend"),
    )


class CorrectedSpend:
    """Aggregates spend from each order's latest version (highest `row_no`), regardless of arrival order.

    Each batch adds its newer versions to the totals and retracts the ones they supersede. Versions are
    appended, so the cost scales with the batch and the order ids it touches. Every `compact_every` batches the
    versions table is compacted: superseded versions are dropped and the rest are sorted by order id.
    """

    def __init__(self, workspace: Workspace, orders: Inbox, compact_every: int = 100):
        self.workspace = workspace
        self.orders = orders
        self.compact_every = compact_every
        self.versions = workspace.table("order_versions", _VERSIONS_SCHEMA)
        self.totals = workspace.table("corrected_totals", _TOTALS_SCHEMA)

    def catch_up(self) -> None:
        """Process the files that have arrived since the last call."""
        process_available(
            self.orders.stream(),
            self.workspace.path("progress/corrections"),
            self.apply,
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Process one micro-batch. Versions are committed last, so a replay sees the same ones as the first attempt."""
        if self.versions.holds(tag):
            return
        valid_df = check_orders(batch_df).good.select(*_VERSIONS_SCHEMA.names)
        incoming_df = last_per_key(valid_df.filter("order_id IS NOT NULL"), "order_id")
        existing_df = last_per_key(
            prefilter_by_keys(self.versions.read(), batch_df, "order_id"), "order_id"
        )
        joined_df = incoming_df.join(
            existing_df.select("order_id", struct("*").alias("displaced")),
            "order_id",
            "left",
        )
        upserts_df = materialise(
            joined_df.filter("displaced IS NULL OR row_no > displaced.row_no"),
            "winners",
        )
        deltas_df = (
            _to_signed_deltas(upserts_df, 1)
            .unionByName(
                _to_signed_deltas(
                    upserts_df.filter("displaced IS NOT NULL").select("displaced.*"), -1
                )
            )
            .unionByName(_to_signed_deltas(valid_df.filter("order_id IS NULL"), 1))
        )
        totals_df = (
            self.totals.read()
            .unionByName(deltas_df)
            .groupBy("customer_id")
            .agg(
                F.sum("n_orders").alias("n_orders"),
                F.sum("n_amounts").alias("n_amounts"),
                total("spend").alias("spend"),
            )
        )
        self.totals.replace(totals_df.filter("n_orders > 0"), tag)
        if (len(self.versions.tags()) + 1) % self.compact_every:
            self.versions.append(upserts_df, tag)
        else:
            latest_df = last_per_key(
                self.versions.read().union(upserts_df.select(*_VERSIONS_SCHEMA.names)),
                "order_id",
            )
            self.versions.replace(latest_df.orderBy("order_id"), tag)

    def spend(self) -> DataFrame:
        """Return each customer's deduplicated order count and total spend, which is null if all amounts are null."""
        return self.totals.read().select(
            "customer_id",
            "n_orders",
            when(col("n_amounts") > 0, col("spend")).alias("total_spend"),
        )
