"""Stream-stream join of orders to customer snapshots, allowing for late-arriving customers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    greatest,
    lag,
    lead,
    least,
    lit,
    when,
)

from tillroll.operators.cleaning import check_customers, check_orders
from tillroll.operators.conform import create_empty_df
from tillroll.operators.joins import last_per_key, join_to_aggregate
from tillroll.schemas import DAY, ID, INT, TEXT, schema_of
from tillroll.sources.folders import materialise
from tillroll.sources.workspace import Workspace
from tillroll.streaming.inbox import Inbox, process_available

MATCH_WINDOW_DAYS = 30

MATCHED_SCHEMA = schema_of(
    row_no=ID, customer_id=ID, customer_row_no=ID, customer_name=TEXT, days_waited=INT
)
_ORDERS_SCHEMA = schema_of(row_no=ID, customer_id=ID, delivered_on=DAY)
_LISTINGS_SCHEMA = schema_of(
    row_no=ID, customer_id=ID, delivered_on=DAY, customer_name=TEXT
)


def match_nearest_listing(orders: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Join each order to its customer's latest listing as of the delivery date, else to the earliest later one.

    Only listings (customer snapshot rows) within `MATCH_WINDOW_DAYS` of the delivery date can match.
    `listings_df` must have one row per customer and day. Each is assigned a validity interval; the
    intervals do not overlap, so the range join finds at most one listing per order.
    """
    delivery_date = col("delivered_on")
    customer_window = Window.partitionBy("customer_id").orderBy("delivered_on")
    previous_expiry = date_add(
        lag(delivery_date).over(customer_window), MATCH_WINDOW_DAYS + 1
    )
    intervals_df = listings_df.select(
        col("customer_id").alias("listed_id"),
        col("row_no").alias("customer_row_no"),
        "customer_name",
        delivery_date.alias("listed_on"),
        least(
            delivery_date,
            greatest(date_sub(delivery_date, MATCH_WINDOW_DAYS), previous_expiry),
        ).alias("serves_from"),
        least(
            date_add(delivery_date, MATCH_WINDOW_DAYS),
            date_sub(lead(delivery_date).over(customer_window), 1),
        ).alias("serves_to"),
    )
    join_condition = (col("customer_id") == col("listed_id")) & delivery_date.between(
        col("serves_from"), col("serves_to")
    )
    days_waited = when(col("listed_on") <= delivery_date, 0).otherwise(
        datediff("listed_on", delivery_date)
    )
    return join_to_aggregate(orders, intervals_df, join_condition).select(
        *orders.columns,
        "customer_row_no",
        "customer_name",
        days_waited.alias("days_waited"),
    )


class LateCustomerMatcher:
    """Appends each valid order exactly once, as soon as no future file can change its match.

    Files must arrive in each inbox in delivery date order. A day of the customer stream is complete once
    a later day has arrived. Set `customers_lag_days` if customer files never lag order files by more than
    that many days; the order stream then also advances the watermark that finalises matches.
    """

    def __init__(
        self,
        workspace: Workspace,
        orders: Inbox,
        customers: Inbox,
        customers_lag_days: int | None = None,
    ):
        self.workspace = workspace
        self.orders = orders
        self.customers = customers
        self.customers_lag_days = customers_lag_days
        self.matched = workspace.table("matched_orders", MATCHED_SCHEMA)
        self.waiting = workspace.table("waiting_orders", _ORDERS_SCHEMA)
        self.listings = workspace.table("recent_listings", _LISTINGS_SCHEMA)

    def catch_up(self) -> None:
        """Process the files that have arrived in both inboxes since the last call."""
        if self.matched.holds(self._closing_tag()):
            self.close()
        orders_stream = self.orders.stream().withColumn("is_order", lit(True))
        customers_stream = self.customers.stream().withColumn("is_order", lit(False))
        combined_stream = orders_stream.unionByName(
            customers_stream, allowMissingColumns=True
        )
        process_available(
            combined_stream,
            self.workspace.path("progress/late_customers"),
            self._apply_both,
        )

    def apply(self, orders: DataFrame, customers: DataFrame, tag: str) -> None:
        """Process one micro-batch of cleaned rows. Listings are committed last, so a retry has all the state it needs."""
        if self.listings.holds(tag):
            return
        all_listings_df = (
            customers.select(*_LISTINGS_SCHEMA.names)
            .filter("customer_id IS NOT NULL")
            .unionByName(self.listings.read())
        )
        listings_df = materialise(
            last_per_key(all_listings_df, "customer_id", "delivered_on"), "listings"
        )
        pending_orders_df = orders.select(*_ORDERS_SCHEMA.names).unionByName(
            self.waiting.read()
        )
        candidates_df = materialise(
            match_nearest_listing(pending_orders_df, listings_df), "matches"
        )

        max_listing_date = _get_max_delivery_date(listings_df)
        max_order_delivery_date = _get_max_delivery_date(candidates_df)
        watermark = lit(max_listing_date).cast(DAY)
        if max_order_delivery_date and self.customers_lag_days is not None:
            watermark = greatest(
                watermark,
                lit(max_order_delivery_date - timedelta(self.customers_lag_days)),
            )
        resolution_date = date_add(
            "delivered_on", coalesce("days_waited", lit(MATCH_WINDOW_DAYS))
        )
        is_final = col("customer_id").isNull() | coalesce(
            resolution_date < watermark, lit(False)
        )
        self.matched.append(candidates_df.filter(is_final), tag)
        self.waiting.replace(candidates_df.filter(~is_final), tag)

        # Future orders are delivered no earlier than the latest one, so listings too old to match can be evicted.
        min_pending_date = (
            candidates_df.filter(~is_final).agg(F.min("delivered_on")).first()[0]
            or max_order_delivery_date
        )
        if min_pending_date:
            listings_df = listings_df.filter(
                col("delivered_on") >= min_pending_date - timedelta(MATCH_WINDOW_DAYS)
            )
        self.listings.replace(listings_df, tag)

    def close(self) -> None:
        """Flush the pending orders with their current match, if any, once both streams have ended."""
        tag = self._closing_tag()
        self.matched.append(
            match_nearest_listing(self.waiting.read(), self.listings.read()), tag
        )
        self.waiting.replace(create_empty_df(self.workspace.spark, _ORDERS_SCHEMA), tag)

    def _apply_both(self, batch_df: DataFrame, tag: str) -> None:
        self.apply(
            check_orders(batch_df.filter("is_order")).good,
            check_customers(batch_df.filter("NOT is_order")).good,
            tag,
        )

    def _closing_tag(self) -> str:
        return f"close-{len(self.listings.tags())}"


def _get_max_delivery_date(df: DataFrame) -> date | None:
    return df.agg(F.max("delivered_on")).first()[0]
