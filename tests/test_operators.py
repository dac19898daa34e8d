"""Test the distributed operators against brute-force results on small edge-case datasets."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.compare import to_multiset, connect_duckdb, settings
from tillroll.operators import sketches
from tillroll.operators.baskets import find_frequent_item_pairs
from tillroll.operators.date_formats import with_inferred_dates
from tillroll.operators.gaps import find_id_gaps
from tillroll.operators.linking import connected_components
from tillroll.operators.ranking import with_running_totals
from tillroll.operators.revenue import revenue_by_month_and_item
from tillroll.plans.exchange.files import guess_date_formats
from tillroll.plans.reports.estimates import (
    approx_amount_quantiles,
    approx_frequent_customers,
    approx_rolling_buyers,
)
from tillroll.sources.workspace import Workspace

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), n, rng.randint(-5, 9))
        for n in range(600)
    ]
    expected = []
    for group in ("hot", "a", "b", None):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: -row[1]
        )
        expected += [
            (*row, total)
            for row, total in zip(
                group_rows, accumulate(row[2] for row in group_rows), strict=True
            )
        ]
    df = spark.createDataFrame(rows, "g string, n int, x int")
    with settings(spark, NO_COALESCE_CONF):
        assert to_multiset(
            with_running_totals(df, [desc("n")], {"total": col("x")}, within=["g"])
        ) == to_multiset(expected)


def test_finds_id_gaps_across_word_and_block_boundaries_in_full_bigint_range(spark):
    rng = random.Random(0)
    boundaries = [0, 64, 2**22, 2**43, -(2**22), -(2**43), 2**63 - 200, -(2**63) + 200]
    ids = {
        boundary + offset
        for boundary in boundaries
        for offset in range(-200, 200)
        if rng.random() < 0.8
    }
    ids |= {-(2**63), 2**63 - 1, *range(1000, 1300), *range(2**23 - 70, 2**23 + 70)}
    expected = [
        (a + 1, b - 1, b - a - 1) for a, b in pairwise(sorted(ids)) if b - a > 1
    ]
    ids_df = spark.createDataFrame(
        [(value,) for value in [*ids, *ids, None]], "id bigint"
    )
    assert to_multiset(find_id_gaps(ids_df, "id")) == to_multiset(expected)


def test_largest_gap_size_does_not_overflow_bigint(spark):
    ids_df = spark.createDataFrame([(-(2**63),), (2**63 - 1,)], "id bigint")
    assert find_id_gaps(ids_df, "id").collect() == [
        (1 - 2**63, 2**63 - 2, Decimal(2**64 - 2))
    ]


@pytest.mark.parametrize("min_baskets", [2, 3, 5])
def test_item_pairs_are_exact_when_baskets_are_split_into_blocks(spark, min_baskets):
    rng = random.Random(min_baskets)
    items = [f"item {n}" for n in range(40)]
    baskets = [
        set(rng.sample(items, size))
        for size in [40, 40, 33, 25, 9, *rng.choices(range(1, 6), k=80)]
    ]
    rows = [
        (n % 7, date(2024, 1, 1) + timedelta(n // 7), item)
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    rows_with_nulls = [
        (None, date(2024, 1, 1), "item 1"),
        (1, None, "item 1"),
        (50, date(2024, 1, 1), None),
    ]
    df = spark.createDataFrame(
        rows + rows[:30] + rows_with_nulls,
        "customer_id bigint, order_date date, item string",
    )
    assert to_multiset(
        find_frequent_item_pairs(df, min_baskets, block_size=8)
    ) == to_multiset(expected)


@pytest.mark.parametrize("block_size", [1, 3, 256])
def test_item_pairs_are_independent_of_block_size(spark, block_size):
    order_date = date(2024, 1, 1)
    schema = "customer_id bigint, order_date date, item string"
    # The last item sorts highest by code point, but in UTF-16 it would sort before the preceding item.
    items = ["", "Nut", "nut", "nut ", "\uff21", "\U0001f529"]
    baskets = [
        items,
        items[:2],
        items[:2] * 200,
        items[4:],
        items[3:],
        ["nut"] * 300,
        ["rare", ""],
        *[["x", "y"]] * 3,
    ]
    rows = [
        (n, order_date, item) for n, basket in enumerate(baskets) for item in basket
    ]
    rows_with_nulls = [
        (None, order_date, "x"),
        (None, order_date, "y"),
        (1, None, "x"),
        (1, None, "y"),
        (1, order_date, None),
        (99, order_date, None),
    ]
    expected = [
        ("", "Nut", 3, 4, 3, 2.5),
        ("x", "y", 3, 3, 3, 10 / 3),
        (*items[4:], 3, 3, 3, 10 / 3),
    ]
    assert to_multiset(
        find_frequent_item_pairs(
            spark.createDataFrame(rows + rows_with_nulls, schema), block_size=block_size
        )
    ) == to_multiset(expected)
    assert (
        find_frequent_item_pairs(
            spark.createDataFrame(rows_with_nulls, schema), block_size=block_size
        ).collect()
        == []
    )


def test_item_pairs_avoid_exploding_two_very_large_baskets(spark):
    """Exploding both baskets would produce ten billion pairs."""
    large_baskets_df = spark.range(200_000).selectExpr(
        "id % 2 AS customer_id", "string(id DIV 2) AS item"
    )
    small_basket_df = spark.createDataFrame(
        [(5, "1"), (5, "2")], large_baskets_df.schema
    )
    pairs_df = find_frequent_item_pairs(
        large_baskets_df.union(small_basket_df).withColumn(
            "order_date", lit(date(2024, 1, 1))
        )
    )
    assert pairs_df.collect() == [("1", "2", 3, 3, 3, 1.0)]


@pytest.mark.parametrize("n_rows", [0, 3, 150])
def test_rollup_counts_distinct_buyers_per_group_with_nulls_and_duplicates(
    spark, n_rows
):
    rng = random.Random(n_rows)
    order_dates = [
        None,
        date(2024, 1, 1),
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2025, 1, 5),
    ]
    amount_choices = [None, Decimal("-0.01"), Decimal("9999999999.99")]
    column_choices = [
        [None, *range(25)],
        order_dates,
        [None, "", "nut", "Nut", "nut "],
        [None, -2, 2**31 - 1],
        amount_choices,
    ]
    rows = [tuple(map(rng.choice, column_choices)) for _ in range(n_rows)]
    if rows:
        rows += [*rows[:20], (None, date(2023, 5, 5), "no buyer", None, None)]
    groups = defaultdict(list, {("all", None, None): rows})
    for row in rows:
        month = row[1] and row[1].replace(day=1)
        item = row[2]
        for key in [
            ("month_item", month, item),
            ("month", month, None),
            ("item", None, item),
        ]:
            groups[key].append(row)
    expected = []
    for key, group_rows in groups.items():
        buyers, quantities, amounts = (
            [row[n] for row in group_rows if row[n] is not None] for n in (0, 3, 4)
        )
        expected.append(
            (
                *key,
                len(group_rows),
                sum(quantities) if quantities else None,
                sum(amounts) if amounts else None,
                len({*buyers}),
            )
        )
    schema = "customer_id bigint, order_date date, item string, quantity int, order_amount decimal(12,2)"
    assert to_multiset(
        revenue_by_month_and_item(spark.createDataFrame(rows, schema))
    ) == to_multiset(expected)


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = range(-300, 300)
    star = range(1000, 1400)
    cycle = [2**63 - 1, 5000, -(2**63)]
    edges = [
        *pairwise(chain),
        *((star[7], leaf) for leaf in star),
        *pairwise([*cycle, cycle[0]]),
        (8000, 8001),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {8000, 8001},
        set(cycle),
        set(star),
        set(chain),
    ]


def test_infers_date_format_per_file(spark):
    expected = {
        ("uk", "3/4/2025"): ("d/M/yyyy", date(2025, 4, 3)),
        ("uk", "25/4/2025"): ("d/M/yyyy", date(2025, 4, 25)),
        ("uk", "26/4/2025"): ("d/M/yyyy", date(2025, 4, 26)),
        ("uk", "4/27/2025"): ("d/M/yyyy", None),
        ("uk", "2025-04-05T10:00:00Z"): ("d/M/yyyy", date(2025, 4, 5)),
        ("us", "3/4/2025"): ("M/d/yyyy", date(2025, 3, 4)),
        ("us", None): ("M/d/yyyy", None),
        ("de", "03.04.2025"): ("d.M.yyyy", date(2025, 4, 3)),
        ("words", "3 April 2025"): ("d MMM yyyy", date(2025, 4, 3)),
        ("words", "04-SEP-2025"): ("d MMM yyyy", date(2025, 9, 4)),
        ("words", "Sept. 1st, 2025"): ("d MMM yyyy", date(2025, 9, 1)),
        ("words", "31 Feb 2025"): ("d MMM yyyy", None),
        ("words", "3 Smarch 2025"): ("d MMM yyyy", None),
        ("junk", "soon"): (None, None),
    }
    inferred_df = with_inferred_dates(
        spark.createDataFrame(list(expected), "file string, text string"),
        "text",
        ["file"],
    )
    assert {
        (row.file, row.text): (row.file_format, row.parsed_date)
        for row in inferred_df.collect()
    } == expected


def test_inferred_dates_match_cast_for_iso_dates(spark, small_dir):
    inferred_df = guess_date_formats(spark, small_dir).filter(
        "raw_value RLIKE '^2[01][0-9]{2}-[0-9]{2}-[0-9]{2}$'"
    )
    assert inferred_df.count() > 1000
    assert inferred_df.filter(
        "parsed_date IS DISTINCT FROM try_cast(raw_value AS date)"
    ).isEmpty()


class TestEstimates:
    @pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
    def test_rolling_buyers_are_within_tolerance(self, request, spark, output, folder):
        data_dir = request.getfixturevalue(folder)
        exact = connect_duckdb(data_dir).execute("""
            WITH days AS (SELECT DISTINCT order_date, customer_id FROM customer_orders WHERE customer_id IS NOT NULL)
            SELECT day, count(DISTINCT customer_id) FILTER (order_date = day), count(DISTINCT customer_id)
            FROM (SELECT DISTINCT order_date AS day FROM days) JOIN days ON order_date BETWEEN day - 27 AND day
            GROUP BY day ORDER BY day
            """).fetchall()
        estimated = sorted(approx_rolling_buyers(spark, data_dir, output).collect())
        assert [row[0] for row in estimated] == [row[0] for row in exact]
        for actual, expected in zip(estimated, exact, strict=True):
            assert actual[1:] == pytest.approx(expected[1:], rel=0.05, abs=2)
        last_day, _, rolling_buyers = estimated[-1]
        sketches_df = Workspace(spark, output).read("buyer_sketches")
        assert (
            sketches.estimate_buyers_between(
                sketches_df, last_day - timedelta(27), last_day
            )
            == rolling_buyers
        )

    @pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
    def test_quantiles_are_observed_amounts_within_rank_error(
        self, request, spark, folder
    ):
        data_dir = request.getfixturevalue(folder)
        query = "SELECT item, list(order_amount ORDER BY 1) FROM customer_orders WHERE order_amount NOTNULL GROUP BY 1"
        amounts_by_item = {
            item: sorted(values)
            for item, values in connect_duckdb(data_dir).execute(query).fetchall()
        }
        estimated = approx_amount_quantiles(spark, data_dir).collect()
        assert {row.item: row.n_amounts for row in estimated} == {
            item: len(v) for item, v in amounts_by_item.items()
        }
        for item, n, *values in estimated:
            for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
                ranks = [
                    rank
                    for rank, amount in enumerate(amounts_by_item[item], 1)
                    if amount == value
                ]
                assert min(abs(rank - quantile * n) for rank in ranks) <= 0.001 * n + 1

    def test_quantiles_are_accurate_when_row_count_exceeds_sketch_size(self, spark):
        n = 2_000_000
        amount_expr = f"CAST(id * 7919 % {n} / 100 AS DECIMAL(12, 2)) AS order_amount"
        df = spark.range(n, numPartitions=100).selectExpr("'hot' AS item", amount_expr)
        _, n_amounts, *values = sketches.estimate_amount_quantiles(df).first()
        assert n_amounts == n
        assert [float(value) * 100 for value in values] == pytest.approx(
            [0.5 * n, 0.9 * n, 0.99 * n], abs=0.001 * n
        )

    def test_finds_frequent_customers_when_cardinality_exceeds_sketch_size(self, spark):
        customer_id_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN id ELSE -floor(sqrt(id)) END AS customer_id"
        df = spark.range(1_200_000, numPartitions=100).selectExpr(customer_id_expr)
        exact = dict(df.groupBy("customer_id").count().filter("count > 1").collect())
        estimated = dict(sketches.estimate_frequent_customers(df).collect())
        assert (
            {c for c, n in exact.items() if n > 600}
            <= set(estimated)
            <= {c for c, n in exact.items() if n >= 300}
        )
        assert all(
            abs(n - exact[customer_id]) <= 300 for customer_id, n in estimated.items()
        )

    def test_frequent_customers_are_exact_for_small_table(self, spark, odd_dir):
        query = "SELECT customer_id, count(*) FROM customer_orders WHERE customer_id IS NOT NULL GROUP BY 1"
        assert to_multiset(approx_frequent_customers(spark, odd_dir)) == to_multiset(
            connect_duckdb(odd_dir).execute(query).fetchall()
        )
