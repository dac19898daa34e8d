"""Purchase sessionization: group each customer's orders into sessions, splitting on gaps longer than a week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, datediff, when

from tillroll.functions.dates import month_start
from tillroll.functions.numbers import total
from tillroll.operators.cleaning import check_orders
from tillroll.operators.revenue import spend_by_customer_and_day
from tillroll.schemas import COUNT, DAY, ID, TOTAL, schema_of
from tillroll.sources.folders import materialise
from tillroll.sources.workspace import Workspace
from tillroll.streaming.inbox import Inbox, process_available

SESSION_GAP_DAYS = 7
SESSIONS_SCHEMA = schema_of(
    customer_id=ID, first_date=DAY, last_date=DAY, n_orders=COUNT, spend=TOTAL
)


def merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most `SESSION_GAP_DAYS` days apart.

    The number of sessions per customer is bounded by the number of calendar days.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        "first_date", "last_date"
    )
    max_previous_end_date = F.max("last_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = when(
        datediff("first_date", max_previous_end_date) <= SESSION_GAP_DAYS, 0
    ).otherwise(1)
    numbered_df = sessions_df.withColumn("starts", new_session_flag).withColumn(
        "spell", F.sum("starts").over(customer_window)
    )
    merged_df = numbered_df.groupBy("customer_id", "spell").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("n_orders").alias("n_orders"),
        total("spend").alias("spend"),
    )
    return merged_df.drop("spell")


class PurchaseSessionizer:
    """Maintains a table of purchase sessions, which an order can extend or merge however late it arrives.

    A session window would require a watermark and therefore drop late orders. Instead, each micro-batch is
    aggregated by customer and day, and only files containing a session within `SESSION_GAP_DAYS` of those
    rows are rewritten. Sessions are partitioned by end month, so unaffected older months are not rewritten.
    """

    def __init__(self, workspace: Workspace, orders: Inbox):
        self.workspace = workspace
        self.orders = orders
        self.spells = workspace.table("buying_spells", SESSIONS_SCHEMA)
        self._by_month = self.spells.laid_out(
            {"last_month": month_start(col("last_date"))}
        )

    def catch_up(self) -> None:
        """Process the files that have arrived since the last call."""
        process_available(
            self.orders.stream(), self.workspace.path("progress/spells"), self.apply
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Merge one micro-batch of raw orders into the sessions table."""
        single_day_sessions_df = spend_by_customer_and_day(
            check_orders(batch_df).good
        ).selectExpr(
            "customer_id",
            "order_date AS first_date",
            "order_date AS last_date",
            "n_rows AS n_orders",
            "day_spend AS spend",
        )
        new_sessions_df = materialise(single_day_sessions_df, "customer-days")
        join_keys_df = new_sessions_df.selectExpr(
            "customer_id AS buyer", "first_date AS day"
        )
        within_session_gap = (col("customer_id") == col("buyer")) & col("day").between(
            date_sub("first_date", SESSION_GAP_DAYS),
            date_add("last_date", SESSION_GAP_DAYS),
        )
        self._by_month.rewrite(
            lambda stored_df: stored_df.join(
                join_keys_df, within_session_gap, "left_semi"
            ),
            lambda affected_df: merge_sessions(
                affected_df.select(*SESSIONS_SCHEMA.names).unionByName(new_sessions_df)
            ),
            tag,
        )
