"""Tests for compaction, customer erasure, run rollback, the star schema and the CSV inbox. All rows are synthetic."""

import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, trunc

from tests.compare import to_multiset
from tests.shops import customer, loaded, order
from tillroll.operators.changes import deduplicate_target
from tillroll.plans.loading.appends import merge_and_load
from tillroll.plans.upkeep.housekeeping import (
    compact,
    compact_warehouse,
    erase,
    erase_customers,
    withdraw,
)
from tillroll.plans.upkeep.star_schema import DIMENSIONS, build_star_schema
from tillroll.plans.upkeep.warehouse import repair_unmatched_rows
from tillroll.schemas import ID, schema_of
from tillroll.sources.stored_table import RUN_COLUMN, StoredTable
from tillroll.sources.tables import read_history
from tillroll.sources.workspace import Workspace
from tillroll.streaming.csv_inbox import load_csv_inbox


def list_data_files(output) -> set[Path]:
    return set(Path(output, "customer_orders").rglob("part-*"))


def test_compaction_preserves_rows_limits_file_count_and_removes_old_files(
    spark, odd_dir, output
):
    history_df = read_history(spark, odd_dir)
    compacted_df = compact_warehouse(spark, odd_dir, output, most_rows=20)
    assert to_multiset(compacted_df.drop("data_file")) == to_multiset(history_df)
    rows_per_file = Counter(row.data_file for row in compacted_df.collect())
    files = list_data_files(output)
    n_months = history_df.select(trunc("order_date", "month")).distinct().count()
    assert (
        max(rows_per_file.values()) <= 20
        and len(files) == len(rows_per_file) <= n_months + history_df.count() / 10
    )
    assert (
        compact_warehouse(spark, odd_dir, output, most_rows=20).count()
        == history_df.count()
    )
    assert list_data_files(output) == files


def test_erased_values_are_purged_from_disk_and_not_restored_by_later_loads(
    spark, shop, output
):
    data_dir = shop(
        customer_orders=[loaded(1, 1, customer_name="Secret Name"), loaded(2, 2)],
        erasure_requests=[{"customer_id": 1}],
        customer_feed=[customer(1, "secret name")],
        order_feed=[order(3, 1)],
    )
    erased_df = erase_customers(spark, data_dir, output).select(
        "customer_name", "erased"
    )
    assert to_multiset(erased_df) == to_multiset([(None, True), ("Ada Byron", False)])
    files = list_data_files(output)
    erase_customers(spark, data_dir, output)
    assert list_data_files(output) == files
    merge_and_load(spark, data_dir, output)
    assert (
        repair_unmatched_rows(spark, data_dir, output).filter("customer_id = 1").count()
        == 2
    )
    on_disk_df = spark.read.parquet(*map(str, list_data_files(output)))
    assert on_disk_df.filter(
        "customer_id = 1 AND (customer_name IS NOT NULL OR signup_date IS NOT NULL)"
    ).isEmpty()


def test_rolled_back_run_can_be_reloaded_and_rewrite_cannot_be_rolled_back(
    spark, output
):
    table = StoredTable(spark, output, schema_of(id=ID))
    append_args = spark.range(4).withColumn(RUN_COLUMN, expr("string(id div 2)")), [
        "0",
        "1",
        "empty",
    ]
    table.append_runs(*append_args)
    for _ in range(2):
        withdraw(table, ["1", "empty", "unknown"])
        assert (to_multiset(table.read()), table.runs(), table.holds("1")) == (
            to_multiset([(0,), (1,)]),
            ["0"],
            False,
        )
    table.append_runs(*append_args)
    table.rewrite(lambda df: df.filter("id = 0"), lambda df: df, "correction")
    with pytest.raises(ValueError, match="only appends"):
        withdraw(table, ["1", "correction"])
    assert table.read().count() == 4


def test_run_can_be_rolled_back_after_erasure_compaction_and_deduplication(
    spark, shop, output
):
    workspace = Workspace(spark, output)
    target = workspace.warehouse()
    for tag, order_ids in {"monday": [1, 2, 2, 3], "tuesday": [3, 4]}.items():
        target.append(
            read_history(
                spark,
                shop(customer_orders=[loaded(order_id) for order_id in order_ids]),
            ),
            tag,
        )
    erase(workspace, target, spark.range(1, 2).toDF("customer_id"))
    compact(target)
    assert to_multiset(
        target.read_with_runs().groupBy(RUN_COLUMN).count()
    ) == to_multiset([("monday", 4), ("tuesday", 2)])
    deduplicate_target(target, "collapse")
    withdraw(target, ["monday"])
    assert to_multiset(
        target.read().select("order_id", "customer_name")
    ) == to_multiset([(3, None), (4, None)])


def test_star_schema_is_lossless_and_assigns_surrogate_keys_in_batches(
    spark, odd_dir, output
):
    denormalised_df = build_star_schema(spark, odd_dir, output)
    assert to_multiset(denormalised_df.drop(*DIMENSIONS)) == to_multiset(
        read_history(spark, odd_dir)
    )
    for key, columns in DIMENSIONS.items():
        dimension_rows = denormalised_df.select(key, *columns).distinct().collect()
        assert sorted(row[0] for row in dimension_rows) == list(
            range(1, len({row[1:] for row in dimension_rows}) + 1)
        )
        early_keys = {
            row[0]
            for row in denormalised_df.filter("order_date < '2024-07-01'")
            .select(key)
            .collect()
        }
        assert early_keys == set(range(1, len(early_keys) + 1))
    assert to_multiset(build_star_schema(spark, odd_dir, output)) == to_multiset(
        denormalised_df
    )


def test_csv_files_are_loaded_exactly_once_with_per_file_date_format(
    spark, shop, output
):
    order_header = "order_id,customer_id,order_date,item,quantity,unit_price"

    def make_file(name, *records, header=order_header):
        return [
            {"file_name": name, "header": header, "record": record}
            for record in records
        ]

    def make_dated_file(name, *dates):
        return make_file(
            name, *(f'1,1,"{order_date}",bolt,2,1.50' for order_date in dates)
        )

    data_dir = shop(
        customer_csv=make_file(
            "c",
            "1,a,",
            "1,b,",
            "1,bad,soon",
            header="customer_id,customer_name,signup_date",
        ),
        order_csv=make_dated_file("a", "3/4/2025", "25/4/2025")
        + make_file("a", "", "2,9", '3,"x')
        + make_file("blank", ""),
        partner_csv=make_dated_file("a", "3/4/2025", "25/4/2025", "2025-01-01", "NA")
        + make_dated_file("tie", "3/4/2025")
        + make_dated_file(
            "named", "May 5, 2025", "JUNE 30, 2025", "Sept 1, 2025", "Jun 31, 2025"
        )
        + make_file("lacking", "1", header="order_id"),
    )
    expected = [
        ("orders", "a", 2, 2, 3, 6, date(2025, 3, 4), date(2025, 3, 4)),
        ("orders", "blank", 0, 0, 0, 0, None, None),
        ("partners", "a", 3, 1, 6, 18, date(2025, 4, 3), date(2025, 4, 25)),
        ("partners", "tie", 1, 0, 2, 6, date(2025, 3, 4), date(2025, 3, 4)),
        ("partners", "named", 2, 2, 4, 12, date(2025, 5, 5), date(2025, 6, 30)),
        ("partners", "lacking", 0, 1, 0, 0, None, None),
    ]
    for n_batches in (2, 1):
        assert to_multiset(
            load_csv_inbox(spark, data_dir, output, n_batches)
        ) == to_multiset(expected)
    workspace = Workspace(spark, output)
    assert (
        workspace.warehouse().read().count(),
        workspace.rejects("order_records").count(),
    ) == (15, 6)
