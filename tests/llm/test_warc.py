import gzip
import hashlib
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import expr, lit, timestamp_seconds

from tests.compare import to_multiset
from tests.llm.corpora import PAGES_SCHEMA, table
from tillroll.llm.capture_index import build_capture_index, loser_tree_merge
from tillroll.llm.jobs import archived_captures, read_corpus_table
from tillroll.llm.warc import read_archives, read_manifest, write_archives

FIELDS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def reference_warc_records(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            (
                other_id
                for other_id, _, other_html in rows
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        type_and_reference = (
            ("revisit", canonical_id)
            if len(payload) >= 100 and page_id != canonical_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), *type_and_reference


def test_edge_case_pages_round_trip_by_offset(spark, tmp_path):
    # Synthetic injection cases: the second distinct payload mimics a WARC record, and one URL mimics a header.
    fake_record_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
    rows = [
        (5, "http://a.test/", "é" * 50),
        (3, None, "é" * 50),
        (3, None, "é" * 50),
        (None, "http://a.test/", "é" * 50),
        (6, "http://a.test/x\r\nWARC-Type: revisit", fake_record_payload),
        (7, "", "x" * 99),
        (8, "?", "x" * 99),
        (9, "u", None),
        (None, None, ""),
        (10, "http://é.test/", random.Random(1).randbytes(10**6).hex()),
    ]
    output_dir = str(tmp_path / "crawl one")
    manifest_df = write_archives(
        table(spark, rows, PAGES_SCHEMA, clashing=True).coalesce(1),
        output_dir,
        archive_bytes=1000,
    )
    captures = read_archives(manifest_df, with_payload=True).collect()
    assert to_multiset(
        [capture[name] for name in FIELDS] for capture in captures
    ) == to_multiset(reference_warc_records(rows))
    assert manifest_df.count() > 1
    for capture in captures:
        gzip_member = Path(urlparse(capture.archive).path).read_bytes()[
            capture.offset : capture.offset + capture.length
        ]
        record = gzip.decompress(gzip_member)
        assert record.startswith(b"WARC/1.1\r\n")
        assert record.endswith(b"\r\n\r\n" + (capture.payload or b"") + b"\r\n\r\n")
        if capture.refers_to:
            (original_record_id,) = {
                other.record_id
                for other in captures
                if other.page_id == capture.refers_to
            }
            assert f"WARC-Refers-To: {original_record_id}".encode() in record
    with pytest.raises(AnalysisException):
        write_archives(table(spark, rows, PAGES_SCHEMA), output_dir)


def test_ignores_orphan_files_and_fails_on_truncated_archives(spark, tmp_path):
    write_archives(
        table(spark, [(1, "http://a.test/", "text")], PAGES_SCHEMA), str(tmp_path)
    )
    (archive,) = (tmp_path / "archives").iterdir()
    (tmp_path / "archives" / "lost-attempt.warc.gz").write_bytes(archive.read_bytes())
    assert read_archives(read_manifest(spark, str(tmp_path))).count() == 1
    # Deliberately truncate the archive.
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="cut short"):
        read_archives(read_manifest(spark, str(tmp_path))).collect()


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16])
def test_loser_tree_merges_any_number_of_sorted_runs(count):
    rng = random.Random(count)
    runs = [sorted(rng.choices(range(20), k=rng.randint(0, 9))) for _ in range(count)]
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


def test_capture_index_is_globally_sorted_across_range_partitions(spark, tmp_path):
    rng = random.Random(15)
    key_by_url = {
        "http://www.B.test/hot": "test,b)/hot",
        "https://b.test/hot#x": "test,b)/hot",
        None: "-",
    }
    key_by_url |= {
        f"http://{host}.test/{n}": f"test,{host})/{n}"
        for host in "ac"
        for n in range(3)
    }
    rows = [(page_id, rng.choice(list(key_by_url)), "page") for page_id in range(400)]
    fetched_at = timestamp_seconds(expr("page_id * 37 % 401 - 99"))
    manifest_df = write_archives(
        table(spark, rows, PAGES_SCHEMA), str(tmp_path), fetched_at
    )
    captures_df = read_archives(manifest_df).withColumns(
        dict.fromkeys(["row", "position", "sort_key"], lit(-1))
    )
    index_rows = (
        build_capture_index(captures_df, captures_per_run=10, captures_per_range=20)
        .orderBy("position")
        .collect()
    )
    expected = sorted(
        (key_by_url[url], page_id * 37 % 401, page_id) for page_id, url, _ in rows
    )
    keys = [key for key, _, _ in expected]
    assert [
        (row.position, row.url_key, row.page_id, row.capture_no) for row in index_rows
    ] == [
        (position, key, page_id, position - keys.index(key) + 1)
        for position, (key, _, page_id) in enumerate(expected)
    ]


def test_full_table_matches_reference_and_empty_input_returns_no_rows(
    spark, small_dir, tmp_path
):
    rows = read_corpus_table(spark, small_dir, "pages").collect()
    assert to_multiset(
        archived_captures(spark, small_dir).select(*FIELDS)
    ) == to_multiset(reference_warc_records(rows))
    assert (
        build_capture_index(
            read_archives(write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path)))
        ).collect()
        == []
    )
