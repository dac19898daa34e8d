"""Incremental order load and the downstream top-ten customers report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.operators.cleaning import check_orders
from tillroll.operators.joins import warehouse_rows
from tillroll.operators.spend import best_of, spend_totals_of_load
from tillroll.operators.stored_totals import StoredTotals
from tillroll.plans.loading.daily import REPORT
from tillroll.sources.database import DatabaseTable
from tillroll.sources.stored_table import StoredTable
from tillroll.sources.workspace import Workspace
from tillroll.streaming.inbox import Inbox, process_available


@dataclass(frozen=True)
class IncrementalLoad:
    """Cleans incoming order files, joins them to the cleaned `customers` and appends them to the target."""

    workspace: Workspace
    orders: Inbox
    customers: DataFrame
    target: StoredTable | DatabaseTable

    def catch_up(self) -> None:
        """Load the files that have arrived since the last call."""
        process_available(
            self.orders.stream(), self.workspace.path("progress/load"), self.apply
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Load one micro-batch of raw orders, quarantining invalid rows."""
        validation_result = check_orders(batch_df)
        self.workspace.set_aside("orders", tag, validation_result.bad)
        self.target.append(warehouse_rows(validation_result.good, self.customers), tag)


@dataclass(frozen=True)
class LiveTopCustomers:
    """Adds incoming orders to the stored spend `totals` and overwrites the report after each micro-batch.

    Product returns can lower a total, so totals are stored for all customers, not just the current top ten.
    """

    workspace: Workspace
    orders: Inbox
    customers: DataFrame
    totals: StoredTotals

    def catch_up(self) -> None:
        """Process the files that have arrived since the last call."""
        process_available(
            self.orders.stream(),
            self.workspace.path("progress/top_customers"),
            self.apply,
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Update the totals from one micro-batch of raw orders and republish the report."""
        self.totals.add(
            spend_totals_of_load(check_orders(batch_df).good, self.customers), tag
        )
        self.workspace.publish(REPORT, best_of(self.totals.read()))

    def report(self) -> DataFrame:
        """Return the most recently published report."""
        return self.workspace.read(REPORT)
