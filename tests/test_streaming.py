"""Test that streaming jobs produce the same results regardless of batching, restarts or crashes."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.compare import assert_matches_reference_sql, to_multiset
from tests.shops import customer, day, order
from tillroll.plans.feeds import read_valid_customers
from tillroll.schemas import CUSTOMER_SNAPSHOTS, ORDER_FEED
from tillroll.sources.tables import read_table
from tillroll.sources.workspace import Workspace
from tillroll.streaming import replays
from tillroll.streaming.corrections import CorrectedSpend
from tillroll.streaming.csv_inbox import IncrementalCsvLoad
from tillroll.streaming.inbox import Inbox
from tillroll.streaming.matching import LateCustomerMatcher
from tillroll.streaming.resends import ResendDeduplicator
from tillroll.streaming.revenue import DailyRevenue
from tillroll.streaming.spells import PurchaseSessionizer

JOBS = [
    replays.incremental_load,
    replays.stream_top_customers,
    replays.stream_drop_resent_orders,
    replays.stream_corrected_spend,
    replays.stream_daily_revenue,
    replays.stream_buying_spells,
    replays.stream_match_late_customers,
]


def run_for_all_jobs(check):
    with ThreadPoolExecutor(len(JOBS)) as pool:
        list(pool.map(check, JOBS))


def test_incremental_load_appends_only_new_days(spark, shop, output):
    orders = [order(n, on=n) for n in range(7)]
    for num_delivered in (0, 3, 3, 7):
        loaded_df = replays.incremental_load(
            spark, shop(order_feed=orders[:num_delivered]), output
        )
        assert sorted(row.order_id for row in loaded_df.collect()) == list(
            range(num_delivered)
        )


@pytest.fixture
def workspace(spark, output):
    return Workspace(spark, output)


@pytest.fixture
def inbox(spark, workspace):
    return Inbox(spark, workspace.path("orders"), ORDER_FEED)


def deliver(inbox, name, *rows):
    inbox.deliver(
        inbox.spark.createDataFrame(
            [[row.get(c) for c in inbox.schema.names] for row in rows], inbox.schema
        ),
        name,
    )


def test_corrections_and_sessions_are_independent_of_arrival_order(
    spark, odd_dir, workspace, inbox
):
    feed_df = read_table(spark, odd_dir, "order_feed")
    spend_job = CorrectedSpend(workspace, inbox, compact_every=2)
    sessionizer = PurchaseSessionizer(workspace, inbox)
    for bucket in range(3):
        inbox.deliver(
            feed_df.filter(pmod(F.hash("row_no"), lit(3)) == bucket), f"part{bucket}"
        )
        spend_job.catch_up()
        sessionizer.catch_up()
    assert_matches_reference_sql(
        spend_job.spend(), replays.stream_corrected_spend, odd_dir
    )
    assert_matches_reference_sql(
        sessionizer.spells.read(), replays.stream_buying_spells, odd_dir
    )


def test_incremental_csv_load_is_idempotent(spark, shop, workspace, tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    customers_df = read_valid_customers(spark, shop(customer_feed=[customer(1)]))
    job = IncrementalCsvLoad(
        workspace, str(inbox_dir), customers_df, workspace.warehouse()
    )
    row_counts = []
    for file_name in ("monday.csv", None, "tuesday.csv"):
        if file_name:
            lines = [
                "order_id,customer_id,order_date,item,quantity,unit_price",
                "1,1,2025-01-01,a,1,2",
                "2,1,soon,a,1,2",
            ]
            (inbox_dir / file_name).write_text("\n".join(lines))
        job.catch_up()
        row_counts.append(job.target.read().count())
    assert row_counts == [1, 1, 2]
    assert workspace.rejects("order_records").count() == 2


def test_csv_load_tolerates_reordered_columns_and_malformed_files(
    spark, shop, workspace, tmp_path
):
    # Some of these files are intentionally malformed.
    files = {
        "north [1].csv": "clerk,unit_price,quantity,item,order_date,customer_id,order_id\nx,2,3,bolt,2025-01-01,1,1\n",
        "south.csv": 'order_id,customer_id,order_date,item,quantity,unit_price\n2,1,,5" nail,1,1\n3,1,,a,1,1\n',
        "west.csv": "order_id,item\n4,bolt\n",
        "empty.csv": "",
    }
    (tmp_path / "inbox").mkdir()
    for file_name, content in files.items():
        (tmp_path / "inbox" / file_name).write_text(content)
    job = IncrementalCsvLoad(
        workspace,
        str(tmp_path / "inbox"),
        read_valid_customers(spark, shop()),
        workspace.warehouse(),
    )
    job.catch_up()
    assert to_multiset(
        job.target.read().select("order_id", "order_amount")
    ) == to_multiset([(1, 6), (3, 1)])
    rejected_rows = workspace.rejects("order_records").collect()
    reasons = {Path(row.file_name).name: row.reason for row in rejected_rows}
    assert reasons == {"south.csv": "malformed", "west.csv": "absent_column"}


def test_sessionizer_does_not_rewrite_old_month_partitions(workspace, inbox):
    job = PurchaseSessionizer(workspace, inbox)
    deliver(inbox, "first", order(1, row_no=1), order(2, row_no=2, on=70))
    job.catch_up()
    deliver(inbox, "second", order(3, row_no=3, on=72))
    job.catch_up()
    assert to_multiset(
        job.spells.read().select("first_date", "n_orders")
    ) == to_multiset([(day(0), 1), (day(70), 2)])
    assert len(list(Path(job.spells.path).rglob("last_month=2025-01-01/part-*"))) == 1


def test_duplicate_extends_state_ttl_and_expired_state_is_evicted(workspace, inbox):
    job = ResendDeduplicator(workspace, inbox)
    for offset in (0, 7, 14, 22):
        deliver(
            inbox,
            f"day{offset}",
            order(1, row_no=offset, delivered_on=day(offset)),
            order(100 + offset, row_no=100 + offset, on=offset),
        )
        job.catch_up()
    assert sorted(
        row.row_no for row in job.kept.read().filter("order_id = 1").collect()
    ) == [0, 22]
    assert {row.delivered_on for row in job.recent.read().collect()} == {day(22)}


def test_late_orders_go_to_side_output_and_daily_windows_close(workspace, inbox):
    job = DailyRevenue(workspace, inbox)
    deliver(
        inbox,
        "all",
        *(order(n, row_no=n, delivered_on=day(n)) for n in (0, 7, 8)),
        order(9, row_no=9, on=8),
    )
    job.catch_up()
    amount = Decimal("10.00")
    assert to_multiset(job.totals.read()) == to_multiset(
        [(day(0), 2, 2 * amount, 1, amount, True), (day(8), 1, amount, 0, 0, False)]
    )
    assert [row.order_id for row in job.late_orders().collect()] == [8]


def test_orders_are_buffered_while_customer_stream_lags(spark, workspace, inbox):
    customer_inbox = Inbox(spark, workspace.path("customers"), CUSTOMER_SNAPSHOTS)
    job = LateCustomerMatcher(workspace, inbox, customer_inbox)
    deliver(
        inbox,
        "all",
        order(1, row_no=1),
        order(2, 2, row_no=2),
        order(3, None, row_no=3),
        order(4, row_no=4, on=90),
    )
    emitted_row_nos = []
    for row_no, (day_offset, customer_id) in enumerate(
        [(5, 1), (5, 1), (30, 9), (31, 9)]
    ):
        deliver(
            customer_inbox,
            f"file{row_no}",
            customer(
                customer_id, row_no=row_no, delivered_on=day(0) + timedelta(day_offset)
            ),
        )
        job.catch_up()
        emitted_row_nos.append({row.row_no for row in job.matched.read().collect()})
    assert emitted_row_nos == [{3}, {3}, {1, 3}, {1, 2, 3}]
    assert job.matched.read().filter("row_no = 1").collect() == [
        (1, 1, 1, "Ada Byron", 5)
    ]
    job.close()
    assert (
        job.matched.read().count(),
        job.waiting.read().count(),
        job.listings.read().count(),
    ) == (4, 0, 0)
