"""Test the persisted output of write jobs and their behaviour on reruns."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_matches_reference_sql, to_multiset
from tests.shops import customer, day, loaded, order
from tillroll.plans.exchange.files import csv_files_to_warehouse
from tillroll.plans.loading.appends import (
    month_partitioning,
    load_deliveries_atomically,
    load_new_orders_only,
    merge_and_load,
    partition_warehouse_by_month,
    replay_loads_as_of,
)
from tillroll.plans.upkeep.customers import upsert_customers
from tillroll.plans.upkeep.housekeeping import withdraw
from tillroll.plans.upkeep.warehouse import (
    refresh_spend_totals,
    remove_repeated_loads,
    repair_unmatched_rows,
    upsert_orders,
)
from tillroll.sources.stored_table import RUN_COLUMN
from tillroll.sources.workspace import Workspace


def test_merge_and_load_appends_once_per_run_tag(spark, shop, output):
    data_dir = shop(order_feed=[order(2)], customer_orders=[loaded(1)])
    assert [
        merge_and_load(spark, data_dir, output, tag).count() for tag in ("a", "a", "b")
    ] == [2, 2, 3]


def test_load_new_orders_only_is_idempotent(spark, odd_dir, output):
    assert not load_new_orders_only(spark, odd_dir, output).isEmpty()
    rows_before = to_multiset(Workspace(spark, output).warehouse().read())
    assert load_new_orders_only(spark, odd_dir, output).isEmpty()
    assert to_multiset(Workspace(spark, output).warehouse().read()) == rows_before


def test_upsert_orders_is_idempotent(spark, odd_dir, output):
    first_run_rows = to_multiset(upsert_orders(spark, odd_dir, output).drop("action"))
    second_run_df = upsert_orders(spark, odd_dir, output)
    assert to_multiset(second_run_df.drop("action")) == first_run_rows
    assert second_run_df.filter("action = 'inserted'").isEmpty()
    assert not Workspace(spark, output).rejects("orders_without_id").isEmpty()


def test_repair_unmatched_rows_is_idempotent(spark, odd_dir, output):
    first_run_df = repair_unmatched_rows(spark, odd_dir, output)
    assert not first_run_df.filter("repaired").isEmpty()
    assert to_multiset(repair_unmatched_rows(spark, odd_dir, output)) == to_multiset(
        first_run_df.withColumn("repaired", lit(False))
    )


def test_remove_repeated_loads_is_idempotent(spark, odd_dir, output):
    first_run_df = remove_repeated_loads(spark, odd_dir, output)
    assert to_multiset(remove_repeated_loads(spark, odd_dir, output)) == to_multiset(
        first_run_df.withColumn("copies", lit(1))
    )


def test_upsert_customers_is_idempotent(spark, odd_dir, output):
    upsert_customers(spark, odd_dir, output)
    assert_matches_reference_sql(
        upsert_customers(spark, odd_dir, output), upsert_customers, odd_dir
    )


def test_spend_totals_apply_each_batch_once_and_history_only_on_first_run(
    spark, shop, output
):
    first_dir = shop(
        customer_feed=[customer(1)], order_feed=[order(2)], customer_orders=[loaded(1)]
    )
    second_dir = shop(
        customer_feed=[customer(1)],
        order_feed=[order(3, price="1.50")],
        customer_orders=[loaded(9, 9)],
    )
    for data_dir, tag in [
        (first_dir, "monday"),
        (first_dir, "monday"),
        (second_dir, "tuesday"),
    ]:
        totals_df = refresh_spend_totals(spark, data_dir, output, tag)
    assert totals_df.collect() == [(1, "Ada Byron", 3, Decimal("21.50"))]


def test_spend_totals_deduplicate_untagged_batches_by_content(spark, shop, output):
    first_dir = shop(order_feed=[order(1)])
    second_dir = shop(order_feed=[order(2, price="1.50")])
    totals = [
        refresh_spend_totals(spark, data_dir, output).first()[3]
        for data_dir in (first_dir, first_dir, second_dir, first_dir)
    ]
    assert totals == [Decimal(amount) for amount in ("10", "10", "11.5", "11.5")]


def test_corrected_delivery_loads_without_duplicating_other_deliveries(
    spark, shop, output
):
    invalid_dir = shop(
        order_feed=[order(1, on=0), order(2, on=1), order(3, on=1, price="free")]
    )
    corrected_dir = shop(order_feed=[order(1, on=0), order(2, on=1), order(3, on=1)])
    assert to_multiset(
        load_deliveries_atomically(spark, invalid_dir, output).select(
            "loaded", "target_rows"
        )
    ) == to_multiset([(True, 1), (False, 1)])
    assert_matches_reference_sql(
        load_deliveries_atomically(spark, corrected_dir, output),
        load_deliveries_atomically,
        corrected_dir,
    )


def test_run_column_length_is_independent_of_days_per_commit(spark, shop, tmp_path):
    run_column_lengths = []
    for n_days in (1, 40):
        data_dir = shop(order_feed=[order(n, on=n) for n in range(n_days)])
        output = str(tmp_path / str(n_days))
        assert_matches_reference_sql(
            load_deliveries_atomically(spark, data_dir, output),
            load_deliveries_atomically,
            data_dir,
        )
        target = Workspace(spark, output).warehouse()
        assert len(target.load_folders()) == 1
        run_column_lengths.append(
            {len(row[RUN_COLUMN]) for row in target.read_with_runs().collect()}
        )
    assert run_column_lengths[0] == run_column_lengths[1]


def test_rolled_back_delivery_reloads_without_duplicating_other_deliveries(
    spark, shop, output
):
    data_dir = shop(order_feed=[order(n, on=n) for n in range(3)])
    load_deliveries_atomically(spark, data_dir, output)
    target = Workspace(spark, output).warehouse()
    withdraw(target, [tag for tag in target.runs() if tag.endswith(str(day(1)))])
    assert to_multiset(target.read().select("order_id")) == to_multiset([(0,), (2,)])
    load_deliveries_atomically(spark, data_dir, output)
    assert to_multiset(target.read().select("order_id")) == to_multiset(
        [(0,), (1,), (2,)]
    )


def test_append_skips_other_month_partitions_and_read_prunes_them(spark, shop, output):
    history = [
        loaded(1, order_date=date(2024, 5, 2)),
        loaded(2),
        loaded(3, order_date=None),
    ]
    data_dir = shop(
        customer_orders=history, order_feed=[order(4, order_date="2024-06-30")]
    )
    partition_warehouse_by_month(spark, data_dir, output)
    assert len(list(Path(output).rglob("order_month=2024-05-01/part-*"))) == 1
    target = Workspace(spark, output).warehouse(layout=month_partitioning())
    for other_month_file in Path(output).rglob("order_month=2024-05-01/part-*"):
        other_month_file.write_bytes(b"unreadable on purpose")
    assert to_multiset(
        target.read().filter("order_month = '2024-06-01'").select("order_id")
    ) == to_multiset([(2,), (4,)])


def test_replay_overwrites_only_the_requested_day(spark, shop, output):
    snapshots = [customer(1, delivered_on=day(0))]
    first_dir = shop(
        customer_snapshots=snapshots, order_feed=[order(n, on=n) for n in range(3)]
    )
    updated_orders = [order(10, on=0), order(11, on=1), order(12, on=2, price="free")]
    second_dir = shop(customer_snapshots=snapshots, order_feed=updated_orders)
    replay_loads_as_of(spark, first_dir, output)
    assert {
        row.order_id
        for row in replay_loads_as_of(spark, second_dir, output, day(1)).collect()
    } == {0, 11, 2}
    assert {
        row.order_id
        for row in replay_loads_as_of(spark, second_dir, output, day(2)).collect()
    } == {0, 11}


def test_rejected_records_include_file_name_and_reason(spark, shop, output):
    header = "order_id,customer_id,order_date,item,quantity,unit_price"
    records = [
        (header, ""),
        (header, '1,"x'),
        ("order_id", "1"),
        (header, "1,1,soon,bolt,two,1"),
        (header, "2,1"),
    ]
    data_dir = shop(
        order_csv=[
            {"file_name": "north.csv", "header": h, "record": r} for h, r in records
        ]
    )
    assert [
        row.order_id
        for row in csv_files_to_warehouse(spark, data_dir, output).collect()
    ] == [2]
    rejected_df = Workspace(spark, output).rejects("order_records").orderBy("row_no")
    reasons = [
        "blank",
        "malformed",
        "absent_column",
        "order_date: not_a_date, quantity: not_a_number",
    ]
    assert rejected_df.select("file_name", "reason").collect() == [
        ("north.csv", reason) for reason in reasons
    ]
