"""Tests for reading and repairing deliberately corrupted CSV files with mixed line endings and malformed quotes."""

import dataclasses
import gzip
import random
from pathlib import Path

import pytest

from tests.compare import to_multiset, settings
from tests.csv_rule import split_csv_segments
from tillroll.errors import MalformedFileError, ReconciliationError
from tillroll.plans.exchange import salvage as salvage_module
from tillroll.plans.exchange.salvage import salvage
from tillroll.sources import line_files, record_files
from tillroll.sources.csv_files import read_csv
from tillroll.sources.record_files import scan_files

HEADER = "order_id,customer_id,order_date,item,quantity,unit_price"


def write_files(directory: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def read_files(directory: Path) -> dict[str, str]:
    return {
        str(path.relative_to(directory)): path.read_bytes().decode()
        for path in directory.rglob("[!.]*.csv")
    }


def make_malformed_files() -> dict[str, str]:
    rng = random.Random(2)
    lines = [
        "a,b",
        "é",
        "",
        '"',
        '",x',
        'x,"',
        'x"',
        '"q",1',
        '""',
        'a""b',
        '1,"open',
        'shut",2',
        '","',
    ]
    files = {}
    for i in range(24):
        endings = [["\n"], ["\r\n"], ["\r"], ["\r", "\n", "\r\n"]][
            i % 4 if i < 12 else 3
        ]
        content = "".join(rng.choice(lines) + rng.choice(endings) for _ in range(25))
        files[f"{i}.csv"] = (
            rng.choice(["", "\ufeff", "h\r"]) + content + rng.choice(["", "", "z", '"'])
        )
    return files | {
        "quotes.csv": '"\n' * 41,
        "last.csv": "a\rb\n",
        "crlf.csv": "a\rb\r\n",
        "blank.csv": "a\rb\n\r",
    }


@pytest.mark.parametrize(
    ("split_bytes", "unprobed"), [("128m", 2**24), ("23", 2**24), ("29", 0)]
)
def test_segments_match_sequential_parser_for_any_split_size(
    spark, tmp_path, monkeypatch, split_bytes, unprobed
):
    def read_in_small_splits(*args, **kwargs):
        split_conf = {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": "3",
        }
        with settings(spark, split_conf):
            return line_files.read_lines(*args, **kwargs)

    monkeypatch.setattr(record_files, "read_lines", read_in_small_splits)
    monkeypatch.setattr(line_files, "LARGEST_UNPROBED_BYTES", unprobed)
    files = make_malformed_files()
    scan = scan_files(spark, write_files(tmp_path, files))
    expected = [
        (name, *segment)
        for name, content in files.items()
        for segment in split_csv_segments(content)
    ]
    actual_df = scan.pieces.selectExpr(
        "substring_index(file_name, '/', -1)", "line_no", "n_lines", "status", "record"
    )
    assert to_multiset(actual_df) == to_multiset(expected)
    assert scan.lines.totals["lines"] == sum(segment[2] for segment in expected)
    assert scan.n_records == len(expected) - len(files)


def test_unclosed_quote_rejects_one_line_and_single_line_records_are_not_shuffled(
    spark, tmp_path
):
    def make_order_lines(count):
        return [f"{order_id},1,2025-01-01,bolt,1,2" for order_id in range(count)]

    files = {
        "short.csv": "\n".join([HEADER, '0,1,,"open', *make_order_lines(1000)]),
        "long.csv": "\r".join(
            [HEADER, '0,1,,"open', *make_order_lines(120_000), '1,1,,"two\rlines",1,2']
        ),
    }
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("\r\n".join([HEADER, *make_order_lines(10)]).encode())
    )
    result = read_csv(spark, write_files(tmp_path, files), "orders")
    assert to_multiset(result.rows.groupBy("item").count()) == to_multiset(
        [("bolt", 121_010), ("two\rlines", 1)]
    )
    assert to_multiset(
        result.refused.select("row_no", "record", "reason")
    ) == to_multiset([(2, '0,1,,"open', "malformed")] * 2)
    plan = result.rows._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan.replace("BroadcastExchange", "") and "Window" not in plan
    )


def test_salvage_keeps_valid_records_in_order_and_quarantines_malformed_lines(
    spark, tmp_path
):
    files = {
        "north/a +1%.csv": '\ufeff"a",b\r1,"cut\r\r2,"x\r\ny"\r3,5" nail\r4,z',
        "long.csv": "".join(f"{i}\r\n" for i in range(20)),
        "hopeless.csv": '"\n',
        "empty.csv": "",
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = tmp_path / "out"
    segments_df = salvage(spark, input_dir, str(output_dir), part_lines=8)
    assert to_multiset(segments_df.drop("reason")) == to_multiset(
        (name, *segment)
        for name in files
        for segment in split_csv_segments(files[name])
    )
    assert read_files(output_dir / "repaired") == {
        "north/a +1%.csv": '\ufeff"a",b\n2,"x\r\ny"\n4,z\n',
        "long.csv": "0\n1\n2\n3\n4\n5\n6\n7\n",
        "long.part-00001.csv": "0\n8\n9\n10\n11\n12\n13\n14\n15\n",
        "long.part-00002.csv": "0\n16\n17\n18\n19\n",
        "hopeless.csv": "",
        "empty.csv": "",
    }
    assert sorted(spark.read.parquet(str(output_dir / "damaged")).collect()) == [
        ("hopeless.csv", 1, "unclosed_quote", '"'),
        ("north/a +1%.csv", 2, "unclosed_quote", '1,"cut'),
        ("north/a +1%.csv", 6, "stray_quote", '3,5" nail'),
    ]
    assert read_files(tmp_path / "in") == files
    with pytest.raises(FileExistsError):
        salvage(spark, input_dir, str(output_dir))
    with pytest.raises(ValueError, match="must not lie within"):
        salvage(spark, input_dir, f"{input_dir}/repairs")


def test_salvage_writes_nothing_on_strict_mode_or_reconciliation_failure(
    spark, tmp_path, monkeypatch
):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": "a\n1\n", "b.csv": 'a\n1\n"2\n3\n'}
    )
    output_dir = tmp_path / "out"
    with pytest.raises(MalformedFileError, match=r"b\.csv, line 3: unclosed quote"):
        salvage(spark, input_dir, str(output_dir), strict=True)

    def scan_and_drop_line(*args):
        scan = scan_files(*args)
        return dataclasses.replace(scan, pieces=scan.pieces.filter("line_no <> 4"))

    monkeypatch.setattr(salvage_module, "scan_files", scan_and_drop_line)
    with pytest.raises(ReconciliationError, match="6 lines .* 1 damaged, 4 kept"):
        salvage(spark, input_dir, str(output_dir))
    assert not list(output_dir.rglob("*"))
