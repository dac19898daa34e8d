"""Test synthetic data, fallback dates and sampling for valid ranges, uniformity and determinism."""

import math
import re
from collections import Counter
from datetime import date, timedelta

import pytest

from tests.compare import to_multiset, connect_duckdb, settings
from tests.shops import customer, order
from tillroll.plans.samples.generators import (
    TODAY,
    generate_customers,
    generate_orders,
    order_signup_or_default,
    signup_lookup,
)
from tillroll.plans.samples.subsets import sample_customers_with_orders
from tillroll.plans.steps.rows import customers_file_with_inferred_types
from tillroll.plans.steps.values import days_drawn_since_signup, drawn_order_lines
from tillroll.sources.tables import read_table

FIRST_DAY = date(2015, 4, 3)


def assert_sampled_uniformly(sample, population):
    """Assert that each value's sample count is within six standard deviations of its expected count."""
    sample_counts = Counter(sample)
    population_counts = Counter(population)
    n = sample_counts.total()
    population_size = population_counts.total()
    assert set(sample_counts) <= set(population_counts)
    for value, frequency in population_counts.items():
        p = frequency / population_size
        assert abs(sample_counts[value] - n * p) <= 6 * math.sqrt(n * p * (1 - p)) + 3


def words(data_dir, kind):
    return [
        word
        for (word,) in connect_duckdb(data_dir)
        .execute("SELECT word FROM word_lists WHERE kind = ?", [kind])
        .fetchall()
    ]


def test_generated_customers_are_valid_and_uniformly_distributed(spark, small_dir):
    rows = generate_customers(spark, small_dir).collect()
    expected_count = read_table(spark, small_dir, "customer_feed").count()
    assert sorted(row.customer_id for row in rows) == list(range(1, expected_count + 1))
    first_names, last_names = zip(
        *(row.customer_name.split(" ") for row in rows), strict=True
    )
    assert_sampled_uniformly(first_names, words(small_dir, "first"))
    assert_sampled_uniformly(last_names, words(small_dir, "last"))
    assert_sampled_uniformly(
        (int(r.signup_date[:4]) for r in rows),
        ((FIRST_DAY + timedelta(n)).year for n in range(3651)),
    )
    for row in rows:
        assert (
            row.email
            == f"{row.customer_name.lower().replace(' ', '.')}{row.customer_id % 1000}@example.com"
        )
        assert FIRST_DAY <= date.fromisoformat(row.signup_date) <= TODAY


def test_generated_orders_are_deterministic_per_seed(spark, tiny_dir):
    baseline_rows = to_multiset(generate_orders(spark, tiny_dir))
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert to_multiset(generate_orders(spark, tiny_dir)) == baseline_rows
    assert to_multiset(generate_orders(spark, tiny_dir, seed=1)) != baseline_rows


@pytest.fixture
def messy_dir(shop):
    signups = [
        (1, "2020-01-01"),
        (1, "20210304"),
        (1, ""),
        (1, None),
        (2, "2020-01-01"),
        (2, "NA"),
        (3, "3/4/2021"),
    ]
    signups += [(0, "2020-01-01"), (None, "2020-01-01"), (4, "")]
    buyer_ids = [1, 2, 2, 4, 4, 0, None]
    return shop(
        customer_feed=[
            customer(customer_id, signup=raw_date) for customer_id, raw_date in signups
        ],
        order_feed=[order(1, customer_id, price="free") for customer_id in buyer_ids],
    )


def test_signup_lookup_keeps_last_non_empty_signup_per_customer(spark, messy_dir):
    lookup_df = signup_lookup(spark, messy_dir)
    assert to_multiset(lookup_df.drop("signup_date")) == to_multiset(
        [(1, 10, date(2021, 3, 4)), (2, 50, None), (3, 60, None)]
    )
    assert all(
        FIRST_DAY <= row.signup_date == (row.parsed_date or row.signup_date) <= TODAY
        for row in lookup_df.collect()
    )


def test_signup_lookup_is_empty_when_customers_file_is_missing(spark, tmp_path):
    assert signup_lookup(spark, str(tmp_path)).isEmpty()


def test_fallback_dates_are_generated_per_matched_customer_and_per_unmatched_order(
    spark, messy_dir
):
    rows = sorted(order_signup_or_default(spark, messy_dir).collect())
    assert [row.found for row in rows] == [True] * 3 + [False] * 4
    assert [row.known_signup for row in rows] == [date(2021, 3, 4)] + [None] * 6
    assert rows[1].signup_date == rows[2].signup_date
    assert rows[3].signup_date != rows[4].signup_date
    assert sorted(order_signup_or_default(spark, messy_dir).collect()) == rows


def test_sample_keeps_all_rows_per_customer_and_is_consistent_across_datasets(
    spark, small_dir, tiny_dir, output
):
    tables = ("customer_feed", "order_feed", "customer_orders")
    sampled_counts = {
        row[0]: tuple(row[1:])
        for row in sample_customers_with_orders(spark, small_dir, output).collect()
    }
    source_counts = [
        Counter(row.customer_id for row in read_table(spark, small_dir, t).collect())
        for t in tables
    ]
    population = set().union(*source_counts) - {None}
    assert (
        abs(len(sampled_counts) - len(population) / 10)
        <= 1.5 * math.sqrt(len(population)) + 1
    )
    assert sampled_counts == {
        customer_id: tuple(counts[customer_id] for counts in source_counts)
        for customer_id in sampled_counts
    }
    for table in tables:
        source_df = read_table(spark, small_dir, table)
        assert to_multiset(read_table(spark, f"{output}/sample", table)) == to_multiset(
            source_df.filter(source_df.customer_id.isin(*sampled_counts))
        )
    assert {
        row[0] for row in sample_customers_with_orders(spark, tiny_dir).collect()
    } & population <= set(sampled_counts)


def test_random_dates_and_order_lines_are_in_range(spark, small_dir):
    for row in (
        days_drawn_since_signup(spark, small_dir).dropna(subset="signup_date").collect()
    ):
        assert row.signup_date <= row.drawn_day <= max(TODAY, row.signup_date)
    order_lines = drawn_order_lines(spark, small_dir).collect()
    assert len(order_lines) == read_table(spark, small_dir, "order_feed").count()
    assert_sampled_uniformly((row.quantity for row in order_lines), range(1, 11))


def test_customers_file_round_trips_with_inferred_types(spark, shop):
    feed = [customer(2**53, 'a,"b"\n'), customer(2**53 + 1, "c"), customer(None, "NA")]
    result_df = customers_file_with_inferred_types(spark, shop(customer_feed=feed))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
        "string",
    ]
    assert to_multiset(result_df.select("customer_id", "customer_name")) == to_multiset(
        [(2**53, 'a,"b"\n'), (2**53 + 1, "c"), (None, None)]
    )
