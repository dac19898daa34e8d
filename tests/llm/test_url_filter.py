import random
import re

import duckdb
import pytest

from tests.compare import to_multiset
from tests.llm.corpora import preserves_conflicting_columns, table
from tillroll.llm import url_filter
from tillroll.llm.jobs import URL_RULES, url_verdicts
from tillroll.llm.url_filter import RULE_SCHEMA, apply_url_rules, create_rule_table
from tillroll.plans.statements import get_sql_path
from tillroll.sources.tables import table_path

URLS_SCHEMA = "page_id long, url string"


def reference_url_filter(url, rules):
    host, path = (
        url_match.groups()
        if (url_match := re.search(r"://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (
            len(domain + path_prefix),
            verdict == "block",
            len(domain),
            domain + path_prefix,
            verdict,
        )
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *(max(matching_rules)[3:] if matching_rules else (None, "allow")),
    )


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        (
            "https://A.Example.ORG/en/123?x#y",
            ("a.example.org", "/en/123", "example.org/en/1", "block"),
        ),
        ("http://example.org/en/2", ("example.org", "/en/2", "org/", "allow")),
        ("http://notexample.org/es/", ("notexample.org", "/es/", "org/", "allow")),
        ("http://x.org?/es/", ("x.org", "", None, "allow")),
        ("http://É.com/de/a://b.org/", ("É.com", "/de/a://b.org/", "com/de/", "block")),
        ("example.org/es/", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
    ],
)
def test_parses_url_and_applies_expected_rule(spark, url, expected):
    verdicts_df = apply_url_rules(
        table(spark, [(1, url)], URLS_SCHEMA), create_rule_table(spark, URL_RULES)
    )
    assert tuple(verdicts_df.first())[2:] == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_prefix_collisions_do_not_change_verdicts(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(url_filter, "MOST_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("ab/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(300)
    ]
    rows = [(i % 700, "http://" + "".join(random_host_and_path())) for i in range(900)]
    rows += [(None, "http://a/" + "b" * 10**5)] * 2
    verdicts_df = apply_url_rules(
        table(spark, rows, URLS_SCHEMA),
        table(spark, rules, RULE_SCHEMA),
        prefix_bytes=1,
    )
    assert to_multiset(verdicts_df) == to_multiset(
        (*row, *reference_url_filter(row[1], rules)) for row in rows
    )


def test_handles_null_rule_fields_conflicting_columns_and_empty_input(spark):
    rules_df = table(
        spark,
        [("block", None, "/"), (None, "a", "/"), ("block", "A", None)],
        RULE_SCHEMA,
    )
    urls_df = table(
        spark,
        [(1, "http://x.a", "mine"), (2, "", "mine")],
        f"{URLS_SCHEMA}, verdict string",
        clashing=True,
    )
    verdict_rows = (
        apply_url_rules(urls_df, rules_df, default="review")
        .orderBy("page_id")
        .collect()
    )
    assert [(row.rule, row.verdict) for row in verdict_rows] == [
        ("a", "block"),
        (None, "review"),
    ] and preserves_conflicting_columns(verdict_rows)
    assert {
        row.verdict
        for row in apply_url_rules(urls_df, create_rule_table(spark, [])).collect()
    } == {"allow"}
    assert apply_url_rules(table(spark, [], URLS_SCHEMA), rules_df).collect() == []


def test_job_matches_reference_sql_without_python_udfs(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(table_path(small_dir, "pages")).create_view("pages")
    verdicts_df = url_verdicts(spark, small_dir)
    assert to_multiset(verdicts_df) == to_multiset(
        connection.execute(get_sql_path(url_verdicts).read_text()).fetchall()
    )
    assert not re.search(
        "Python|Arrow|RDD|NestedLoop",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )
