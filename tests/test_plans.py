"""Test the physical plan properties that jobs need in order to scale to much larger inputs."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.compare import to_multiset, settings
from tillroll.operators import audits, baskets, joins, prices, revenue
from tillroll.operators.cleaning import check_orders
from tillroll.plans.reports.customers import monthly_top_customers
from tillroll.plans.steps.rows import batch_to_load
from tillroll.sources.folders import materialise
from tillroll.sources.tables import read_history, read_table

# Scale the thresholds down to the size of the test data and disable automatic broadcast joins.
SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df) -> list[float]:
    """Execute the query and return the row count of each shuffle, to three significant digits."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        float(count)
        for count in re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", plan)
    ]


SKEWED_JOINS = {
    "every customer row": joins.with_customers,
    "the current customer row": joins.with_current_customer,
    "the earliest signup": audits.orders_dated_before_signup,
    "the median price": lambda orders_df, _: prices.find_price_outliers(orders_df),
}


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_skewed_join_key_is_split_across_tasks(spark, name):
    skewed_key = when(col("id") % 3 == 0, 7).otherwise(col("id") % 5000)
    date_col = date_from_unix_date(pmod(F.hash("id"), lit(9000)))
    orders_df = spark.range(60_000, numPartitions=8).select(
        col("id").alias("row_no"),
        xxhash64("id").alias("order_id"),
        skewed_key.alias("customer_id"),
        skewed_key.cast("string").alias("item"),
        date_col.alias("order_date"),
        (col("id") % 50).cast("decimal(10,2)").alias("unit_price"),
    )
    # The narrowing cast stops Spark from detecting that the range is already partitioned by id.
    customers_df = spark.range(5000).select(
        col("id").alias("row_no"),
        col("id").cast("int").cast("bigint").alias("customer_id"),
        lit("A").alias("customer_name"),
        date_col.alias("signup_date"),
    )
    with settings(spark, SCALED_DOWN_CONF):
        assert "skew=true" in get_executed_plan(
            SKEWED_JOINS[name](orders_df, customers_df)
        )


def test_monthly_top_customers_applies_window_group_limit_before_shuffle(
    spark, tiny_dir
):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(monthly_top_customers(spark, tiny_dir)),
    )


def test_cleaning_parses_each_field_once_in_whole_stage_codegen(spark, tiny_dir):
    plan = get_executed_plan(
        check_orders(read_table(spark, tiny_dir, "order_feed")).good
    )
    assert plan.count("substring(order_date") == 1
    assert all(
        re.match(r"[ +-]*(\*\(1\)|FileScan)", line)
        for line in plan.strip().splitlines()
    )


def test_load_has_no_python_udfs_and_shuffles_only_for_join(spark, tiny_dir):
    with settings(spark, SCALED_DOWN_CONF):
        plan = get_executed_plan(batch_to_load(spark, tiny_dir))
    assert "Python" not in plan and plan.count("Exchange") == 2


@pytest.mark.parametrize("most_keys", [10, 1_000_000])
def test_prefilter_uses_predicate_pushdown_and_bounded_broadcast(
    spark, tiny_dir, monkeypatch, most_keys
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_KEYS", most_keys)
    history_df = read_history(spark, tiny_dir)
    feed_df = read_table(spark, tiny_dir, "order_feed")
    with settings(
        spark, {**SCALED_DOWN_CONF, "spark.sql.maxMetadataStringLength": "500"}
    ):
        filtered_df = joins.prefilter_by_keys(history_df, feed_df, "order_id")
        plan = get_executed_plan(filtered_df)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(order_id", plan)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(order_id" not in plan
    assert to_multiset(
        history_df.join(feed_df, "order_id", "left_semi").select(*history_df.columns)
    ) <= to_multiset(filtered_df)


def test_prefilter_stays_selective_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MOST_BROADCAST_KEYS", 100)
    incoming_df = spark.range(9000, 10_000).union(spark.range(1))
    assert (
        1001
        <= joins.prefilter_by_keys(spark.range(10_000), incoming_df, "id").count()
        <= 1001 + 2 * 128
    )


def test_join_key_skewed_on_both_sides_is_balanced_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_TILE", 10_000)
    customer_id_template = (
        "CASE WHEN id < {} THEN 7 WHEN id % 50 > 0 THEN id END AS customer_id"
    )
    orders_df = spark.range(1000).selectExpr(
        customer_id_template.format(600), "'bolt' AS item"
    )
    customers_df = spark.range(800).selectExpr(
        customer_id_template.format(400),
        "string(id % 2) AS customer_name",
        "1 AS signup_date",
    )
    customers_df = customers_df.union(
        spark.range(200).selectExpr("-1", "'never buys'", "1")
    )
    joined_df = joins.with_customers(orders_df, customers_df)
    grouped_rows = (
        joined_df.groupBy(*joined_df.columns, spark_partition_id().alias("task"))
        .count()
        .collect()
    )
    row_counts, rows_per_task = Counter(), Counter()
    for *row, task, count in grouped_rows:
        row_counts[tuple(row)] += count
        rows_per_task[task] += count
    expected_df = orders_df.join(customers_df, "customer_id", "left")
    assert row_counts == {
        tuple(row): count
        for *row, count in expected_df.groupBy(*expected_df.columns).count().collect()
    }
    assert max(rows_per_task.values()) < 600 * 400 / 4


def test_small_basket_order_lines_are_shuffled_once(spark, monkeypatch):
    shuffle_row_counts = []

    def materialise_spy(df, purpose):
        shuffle_row_counts.extend(get_shuffle_row_counts(df))
        return materialise(df, purpose)

    monkeypatch.setattr(baskets, "materialise", materialise_spy)
    order_lines_df = spark.range(20_000, numPartitions=4).selectExpr(
        "id DIV 5 AS customer_id",
        "date_from_unix_date(int(id DIV 1000)) AS order_date",
        "string(id % 11) AS item",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        assert (
            materialise_spy(
                baskets.find_frequent_item_pairs(order_lines_df), "pairs"
            ).count()
            == 44
        )
    assert max(shuffle_row_counts) == 20_000 and sum(shuffle_row_counts) < 25_000


def test_rollup_computes_no_per_buyer_sums_or_subtotals(spark, tiny_dir):
    plan = get_executed_plan(
        revenue.revenue_by_month_and_item(read_history(spark, tiny_dir))
    )
    buyer_aggregates = re.findall(
        r"HashAggregate\(keys=\[([^]]*customer_id[^]]*)\], functions=\[([^]]*)\]", plan
    )
    assert buyer_aggregates and not any(
        functions or "grouping_id" in keys for keys, functions in buyer_aggregates
    )
    assert plan.count("FileScan") == 2 and plan.count("Sort [") == 2


def test_rollup_partially_aggregates_skewed_buyer_before_shuffle(spark):
    orders_df = spark.range(30_000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 7, NULL) AS customer_id",
        "date_from_unix_date(int(id % 59)) AS order_date",
        "string(id % 3) AS item",
        "1 AS quantity",
        "1.50BD AS order_amount",
    )
    assert (
        max(get_shuffle_row_counts(revenue.revenue_by_month_and_item(orders_df))) < 100
    )
