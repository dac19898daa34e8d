"""Tests for incremental CSV loads and the file ledger. Orders are synthetic; some files are deliberately malformed."""

import os
from datetime import date
from pathlib import Path

import pytest

from tests.compare import to_multiset
from tests.shops import customer
from tillroll.errors import ReconciliationError
from tillroll.plans.feeds import read_valid_customers
from tillroll.sources.folders import materialise
from tillroll.sources.line_files import read_lines
from tillroll.sources.stored_table import StoredTable
from tillroll.sources.workspace import Workspace
from tillroll.streaming import csv_inbox
from tillroll.streaming.csv_inbox import IncrementalCsvLoad

HEADER = "order_id,customer_id,order_date,item,quantity,unit_price"


def orders(*ids, ending="\n") -> bytes:
    return ending.join(
        [
            HEADER,
            *(f"{order_id},{order_id},2025-01-01,bolt,1,2" for order_id in ids),
            "",
        ]
    ).encode()


def get_loaded_ids(job) -> list[int]:
    return sorted(row.order_id for row in job.target.read().collect())


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


@pytest.fixture
def new_job(spark, shop, folder, output):
    customers_df = materialise(
        read_valid_customers(spark, shop(customer_feed=[customer(9), customer(9)]))
    )
    workspace = Workspace(spark, output)
    return lambda **options: IncrementalCsvLoad(
        workspace, str(folder), customers_df, workspace.warehouse(), **options
    )


def test_ledger_records_every_file_and_detects_changes_by_content(new_job, folder):
    files = {
        "empty.csv": b"",
        "header.csv": HEADER.encode(),
        "cr.csv": orders(1, 9, "x", ending="\r") + b'\r5,"cut\r',
        "broken.csv": b'"' + orders(2),
        "lacking.csv": b"order_id\n2\n",
        "orders.csv": orders(3),
    }
    for name, content in files.items():
        (folder / name).write_bytes(content)
    job = new_job()
    columns = (
        "file_name",
        "status",
        "problem",
        "n_read",
        "n_accepted",
        "n_refused",
        "n_blank",
        "rows_loaded",
    )
    assert sorted(job.catch_up().select(*columns).collect()) == [
        ("broken.csv", "new", "broken_header", 1, 0, 1, 0, 0),
        ("cr.csv", "new", None, 5, 2, 2, 1, 3),
        ("empty.csv", "new", "empty", 0, 0, 0, 0, 0),
        ("header.csv", "new", None, 0, 0, 0, 0, 0),
        ("lacking.csv", "new", "absent_column", 1, 0, 1, 0, 0),
        ("orders.csv", "new", None, 1, 1, 0, 0, 1),
    ]

    original_stat = (folder / "orders.csv").stat()
    (folder / "orders.csv").write_bytes(orders(4))
    os.utime(
        folder / "orders.csv", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    (folder / "cr.csv").write_bytes(files["cr.csv"])
    (folder / "header.csv").write_bytes(b"")
    entries_df = job.catch_up(date(2025, 2, 1))
    assert to_multiset(
        entries_df.filter("status <> 'unchanged'").select(
            "file_name", "status", "rows_loaded"
        )
    ) == to_multiset([("orders.csv", "changed", 1), ("header.csv", "changed", 0)])
    assert to_multiset(entries_df.select("run_no", "run_on")) == to_multiset(
        [(2, date(2025, 2, 1))] * 6
    )
    assert (
        get_loaded_ids(job) == [1, 3, 4, 9, 9]
        and job.workspace.rejects("order_records").count() == 4
    )


def test_fingerprints_match_only_for_identical_content(spark, folder):
    contents = [
        b"a\nb\nb\na\n",
        b"b\na\na\nb\n",
        b"a\rb\nb\na\n",
        b"a\nb\nb\na",
        b"a\nb\nb\na\r",
    ]
    contents += [b"\xe9\r\n", b"\xe8\r\n", b"\xef\xbb\xbf" + contents[0]]
    for i, content in enumerate(contents * 2):
        (folder / f"{i}.csv").write_bytes(content)
    counts_df = (
        read_lines(spark, str(folder)).fingerprints().groupBy("fingerprint").count()
    )
    assert [row["count"] for row in counts_df.collect()] == [2] * len(contents)


def test_run_interrupted_before_ledger_commit_is_recovered_after_file_changes(
    new_job, folder, monkeypatch
):
    job = new_job()
    original_commit = StoredTable._commit

    def fail_on_ledger_commit(table, version):
        if table.path.endswith("file_ledger") and version.tags:
            raise InterruptedError
        return original_commit(table, version)

    (folder / "orders.csv").write_bytes(orders(1, 2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_commit", fail_on_ledger_commit)
        job.catch_up()
    (folder / "orders.csv").write_bytes(orders(3))
    new_job().catch_up()
    assert to_multiset(
        job.ledger().read().select("run_no", "status", "rows_loaded")
    ) == to_multiset([(1, "new", 2), (2, "changed", 1)])
    assert get_loaded_ids(job) == [1, 2, 3]


@pytest.mark.parametrize("step", ["load_records", "warehouse_rows"])
def test_run_that_drops_a_row_commits_nothing_to_target_or_ledger(
    new_job, folder, monkeypatch, step
):
    original_step = getattr(csv_inbox, step)

    def lossy_step(*args):
        result = original_step(*args)
        return (
            (result[0].filter("order_id = 1"), result[1])
            if step == "load_records"
            else result.filter("order_id = 1")
        )

    monkeypatch.setattr(csv_inbox, step, lossy_step)
    (folder / "orders.csv").write_bytes(orders(1, 2))
    job = new_job()
    with pytest.raises(ReconciliationError):
        job.catch_up()
    assert job.target.tags() == job.ledger().tags() == []


def test_trust_file_times_skips_scanning_unmodified_files(new_job, folder, monkeypatch):
    job = new_job(trust_file_times=True)
    scan_calls = []
    scan_files = csv_inbox.scan_files
    monkeypatch.setattr(
        csv_inbox,
        "scan_files",
        lambda spark, paths: scan_calls.append(paths) or scan_files(spark, paths),
    )
    (folder / "old [1].csv").write_bytes(orders(1))
    job.catch_up()
    assert to_multiset(job.catch_up().select("file_name", "status")) == to_multiset(
        [("old [1].csv", "unchanged")]
    )
    assert list(map(len, scan_calls)) == [1, 0] and get_loaded_ids(job) == [1]
