"""Tests for invalid UTF-8 handling. The input bytes are synthetic and deliberately corrupted."""

import pytest

from tillroll.llm.html_extraction import extract_main_text
from tillroll.llm.warc import read_archives, write_archives


@pytest.fixture
def pages(spark):
    return spark.range(1).selectExpr(
        "id AS page_id",
        "concat('http://example.org/caf', string(X'E9')) AS url",
        "concat('<p>caf', string(X'E9'), '</p>') AS html",
    )


def test_extraction_replaces_invalid_utf8(pages):
    assert extract_main_text(pages).select("url", "text").collect() == [
        ("http://example.org/caf�", "caf�")
    ]


def test_warc_round_trip_sanitizes_url_and_preserves_payload(pages, tmp_path):
    captures_df = read_archives(
        write_archives(pages, str(tmp_path / "warc")), with_payload=True
    )
    assert captures_df.select("url", "payload").collect() == [
        ("http://example.org/caf%EF%BF%BD", b"<p>caf\xe9</p>")
    ]
