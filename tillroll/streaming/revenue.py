"""Streaming revenue aggregation by order date, with late-arriving orders counted separately."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, when
from pyspark.sql.types import BooleanType

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.cleaning import check_orders
from tillroll.schemas import COUNT, DAY, TOTAL, schema_of
from tillroll.session import run_concurrently
from tillroll.sources.folders import checkpoint_reliably
from tillroll.sources.workspace import Workspace
from tillroll.streaming.inbox import Inbox, process_available

ALLOWED_LATENESS_DAYS = 7
_DAILY_REVENUE_SCHEMA = schema_of(
    order_date=DAY,
    n_orders=COUNT,
    revenue=TOTAL,
    n_late=COUNT,
    late_amount=TOTAL,
    closed=BooleanType(),
)


class DailyRevenue:
    """Maintains a table of daily totals and a side output of late orders.

    An order is late if it is delivered more than `ALLOWED_LATENESS_DAYS` days after its order date.
    Lateness is computed per row rather than from a watermark, so it does not depend on batch boundaries
    and no late row is dropped. The aggregation state is one row per calendar day.
    """

    def __init__(self, workspace: Workspace, orders: Inbox):
        self.workspace = workspace
        self.orders = orders
        self.totals = workspace.table("daily_revenue", _DAILY_REVENUE_SCHEMA)

    def catch_up(self) -> None:
        """Process the files that have arrived since the last call."""
        run_concurrently(
            self.workspace.spark, self._update_totals, self._write_late_orders
        )

    def late_orders(self) -> DataFrame:
        """Return the cleaned orders that exceeded the allowed lateness."""
        return self.workspace.read("late_orders")

    def _dated_orders(self) -> DataFrame:
        orders_stream = check_orders(self.orders.stream()).good.filter(
            "order_date IS NOT NULL"
        )
        return orders_stream.withColumn(
            "late", datediff("delivered_on", "order_date") > ALLOWED_LATENESS_DAYS
        )

    def _write_late_orders(self) -> None:
        writer = (
            self._dated_orders()
            .filter("late")
            .drop("late")
            .writeStream.trigger(availableNow=True)
        )
        writer.option("checkpointLocation", self.workspace.path("progress/late_orders"))
        writer.start(self.workspace.path("late_orders"), "parquet").awaitTermination()

    def _update_totals(self) -> None:
        is_late = col("late")
        amount = col("order_amount")
        daily_totals_stream = (
            self._dated_orders()
            .groupBy("order_date")
            .agg(
                count_if(~is_late).alias("n_orders"),
                sum_or_zero(when(~is_late, amount)).alias("revenue"),
                count_if(is_late).alias("n_late"),
                sum_or_zero(when(is_late, amount)).alias("late_amount"),
                F.max("delivered_on").alias("last_delivery"),
            )
        )
        process_available(
            daily_totals_stream,
            self.workspace.path("progress/daily_revenue"),
            self._store,
            mode="complete",
        )

    def _store(self, daily_totals_df: DataFrame, tag: str) -> None:
        # Spark only commits a batch's state when it is evaluated, so force evaluation even if the table skips this tag.
        checkpointed_df = checkpoint_reliably(daily_totals_df)
        max_delivery_date = F.max("last_delivery").over(Window.partitionBy())
        self.totals.replace(
            checkpointed_df.withColumn(
                "closed",
                datediff(max_delivery_date, "order_date") > ALLOWED_LATENESS_DAYS,
            ),
            tag,
        )
