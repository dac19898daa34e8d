"""Tests for the models, evaluated on held-out orders."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count, lit

from tests.compare import to_multiset, connect_duckdb
from tests.shops import customer, day, loaded
from tillroll.learning.outlook import RepeatModel, SpendModel, standings
from tillroll.learning.segments import Segmentation
from tillroll.operators.control import materialise_with_metrics
from tillroll.operators.revenue import spend_by_customer_and_day
from tillroll.plans.models.customers import (
    CUTOFF_DATE,
    QUALITY,
    customer_segments,
    predict_customer_spend,
    predict_repeat_purchase,
    recommend_items,
)
from tillroll.plans.models.items import FIRST_WEEK, forecast_item_demand
from tillroll.plans.quality.warehouse import match_similar_customers
from tillroll.session import run_concurrently
from tillroll.sources.tables import read_history, table_path
from tillroll.sources.workspace import Workspace


def quality(spark, output) -> dict:
    return {
        row.predictor: row for row in Workspace(spark, output).read(QUALITY).collect()
    }


def history(data_dir) -> pd.DataFrame:
    query = """
        SELECT customer_id, item, order_date - DATE '2024-10-01' AS day, order_amount::DOUBLE AS amount
        FROM customer_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    """
    return connect_duckdb(data_dir).execute(query).df()


def auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def test_model_scoring_works_after_session_has_observed_metrics(spark, tiny_dir):
    orders_df, metrics = materialise_with_metrics(
        read_history(spark, tiny_dir), "history", n_rows=count("*")
    )
    training_df, scoring_df = standings(
        spend_by_customer_and_day(orders_df), CUTOFF_DATE
    )
    scored = SpendModel.fit(training_df).score(scoring_df).collect()
    assert metrics["n_rows"] > len(scored) == scoring_df.count()
    assert any(row.predicted_spend > 0 for row in scored)


def test_repeat_purchase_model_matches_or_beats_recency_baseline(
    spark, small_dir, output
):
    scored = (
        predict_repeat_purchase(spark, small_dir, output)
        .toPandas()
        .set_index("customer_id")
    )
    orders = history(small_dir)
    last_order_day = orders[orders.day < 0].groupby("customer_id").day.max()
    labels = last_order_day.index.isin(orders[orders.day.between(0, 89)].customer_id)
    scored = scored.loc[last_order_day.index]
    assert (scored.ordered_again == labels).all()
    assert (
        auc(scored.probability, scored.ordered_again)
        >= auc(last_order_day, scored.ordered_again) - 0.01
    )
    brier_score = ((scored.probability - labels) ** 2).mean()
    assert brier_score <= 0.7 * labels.var()

    reported_metrics = quality(spark, output)
    assert reported_metrics["probability"][1:] == pytest.approx(
        (auc(scored.probability, scored.ordered_again), brier_score)
    )
    (model_path,) = Path(output, "models").iterdir()
    assert RepeatModel.load(str(model_path)).regression.numFeatures > 0


def test_repeat_purchase_model_handles_skewed_customer_and_earlier_cutoff(
    spark, small_dir, tmp_path
):
    """Skew the data by adding synthetic orders to one house account until it has a third of all rows."""
    orders_df = spark.read.parquet(f"{small_dir}/customer_orders.parquet")
    house_orders_df = orders_df.where("pmod(order_id, 2) = 0").withColumn(
        "customer_id", lit(7).cast("long")
    )
    orders_df.union(house_orders_df).write.parquet(
        str(tmp_path / "customer_orders.parquet")
    )
    scored = predict_repeat_purchase(
        spark, str(tmp_path), cutoff=date(2024, 7, 1)
    ).toPandas()
    assert (
        (scored.probability - scored.ordered_again) ** 2
    ).mean() <= 0.7 * scored.ordered_again.var()


def test_spend_model_matches_or_beats_prior_spend_baseline(spark, small_dir, output):
    scored = (
        predict_customer_spend(spark, small_dir, output)
        .toPandas()
        .set_index("customer_id")
        .astype(float)
    )
    orders = history(small_dir)
    assert set(scored.index) == set(orders[orders.day < 0].customer_id)
    for column, day_range in [("prior_spend", (-90, -1)), ("actual_spend", (0, 89))]:
        expected_spend = (
            orders[orders.day.between(*day_range)]
            .groupby("customer_id")
            .amount.sum()
            .reindex(scored.index)
            .fillna(0)
        )
        assert np.allclose(scored[column], expected_spend)
    mae = scored.sub(scored.actual_spend, axis=0).abs().mean()
    rank_correlations = scored.rank().corr().actual_spend
    assert (scored.predicted_spend >= 0).all()
    assert mae.predicted_spend <= 1.1 * mae.prior_spend
    assert rank_correlations.predicted_spend >= rank_correlations.prior_spend - 0.03
    for name, row in quality(spark, output).items():
        assert row[1:] == pytest.approx((mae[name], rank_correlations[name]))


def test_recommendations_beat_popularity_baseline(spark, small_dir, output):
    recommendations = defaultdict(dict)
    for customer_id, rank, item in recommend_items(spark, small_dir, output).collect():
        recommendations[customer_id][rank] = item
    orders = history(small_dir).dropna(subset="item")
    train_items, holdout_items = (
        split.groupby("customer_id").item.agg(set).to_dict()
        for split in (orders[orders.day < 0], orders[orders.day >= 0])
    )
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    assert set(recommendations) == set(train_items)
    hits = baseline_hits = 0
    for customer_id, items in train_items.items():
        assert sorted(recommendations[customer_id]) == [1, 2, 3, 4, 5]
        recommended_items = set(recommendations[customer_id].values())
        assert (
            len(recommended_items) == 5
            and recommended_items <= set(buyer_counts) - items
        )
        hits += len(recommended_items & holdout_items.get(customer_id, set()))
        baseline_hits += len(
            set([item for item in popular_items if item not in items][:5])
            & holdout_items.get(customer_id, set())
        )
    assert hits >= 1.05 * baseline_hits
    assert {name: row.hits for name, row in quality(spark, output).items()} == {
        "recommended": hits,
        "most_popular": baseline_hits,
    }


def test_fewer_items_are_recommended_only_when_candidates_run_out(spark, shop):
    purchases = {1: "abcdefg", 2: "abcde", 3: "a"}
    data_dir = shop(
        customer_orders=[
            loaded(1, buyer, item=item)
            for buyer, items in purchases.items()
            for item in items
        ]
    )
    assert Counter(
        row.customer_id for row in recommend_items(spark, data_dir).collect()
    ) == {2: 2, 3: 5}


def test_forecast_beats_four_week_average_baseline(spark, small_dir, output):
    forecasts = (
        forecast_item_demand(spark, small_dir, output)
        .toPandas()
        .set_index(["item", "week_start"])
    )
    query = "SELECT item, order_date - DATE '2024-09-30' AS day, quantity FROM (SELECT DISTINCT * FROM customer_orders)"
    sales = (
        connect_duckdb(small_dir).execute(f"{query} WHERE quantity > 0").df().dropna()
    )
    items = set(sales[sales.day < 0].item)
    assert set(forecasts.index) == {
        (item, FIRST_WEEK + timedelta(weeks=n)) for item in items for n in range(4)
    }
    weekly_units = sales.groupby(["item", sales.day // 7]).quantity.sum()
    actual = np.array(
        [
            weekly_units.get((item, (start - FIRST_WEEK).days // 7), 0)
            for item, start in forecasts.index
        ]
    )
    baseline = np.array(
        [
            sum(weekly_units.get((item, n), 0) for n in range(-4, 0)) / 4
            for item, _ in forecasts.index
        ]
    )
    assert (forecasts.actual_units == actual).all() and (
        forecasts.forecast_units >= 0
    ).all()
    mae = {
        "forecast_units": abs(forecasts.forecast_units - actual).mean(),
        "baseline_units": abs(baseline - actual).mean(),
    }
    assert mae["forecast_units"] <= 0.97 * mae["baseline_units"]
    assert {
        name: row.mean_absolute_error for name, row in quality(spark, output).items()
    } == pytest.approx(mae)


def test_predictions_are_independent_of_future_orders_and_partitioning(
    spark, tiny_dir, tmp_path
):
    past_df = read_history(spark, tiny_dir).where(
        col("order_date") < FIRST_WEEK + timedelta(1)
    )
    future_df = past_df.withColumn("order_date", lit(CUTOFF_DATE + timedelta(3)))
    past_df.union(future_df).repartition(5).write.parquet(
        table_path(str(tmp_path), "customer_orders")
    )
    label_columns = {
        predict_repeat_purchase: "ordered_again",
        predict_customer_spend: "actual_spend",
        forecast_item_demand: "actual_units",
        recommend_items: "nothing",
    }

    def assert_same_predictions(job):
        assert to_multiset(
            job(spark, tiny_dir).drop(label_columns[job])
        ) == to_multiset(job(spark, str(tmp_path)).drop(label_columns[job]))

    run_concurrently(
        spark, *(partial(assert_same_predictions, job) for job in label_columns)
    )


def test_segments_are_near_optimal_kmeans_clusters(spark, small_dir, output):
    segments_df = customer_segments(spark, small_dir, output)
    segments_pdf = segments_df.toPandas()
    points = np.log1p(
        segments_pdf[["recency_days", "order_days", "total_spend"]]
        .astype(float)
        .clip(lower=0)
    ).to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(labels):
        for _ in range(50):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    distances = compute_squared_distances(segments_pdf.segment.to_numpy())
    rng = np.random.default_rng(0)
    assert set(segments_pdf.segment) == set(range(5))
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.97
    assert distances[
        np.arange(len(segments_pdf)), segments_pdf.segment
    ].sum() <= 1.2 * min(
        compute_kmeans_cost(rng.integers(5, size=len(segments_pdf))) for _ in range(20)
    )
    saved_model = Segmentation.from_table(Workspace(spark, output).read("segmentation"))
    assert (
        to_multiset(saved_model.place(segments_df.drop("segment")))
        == to_multiset(segments_df)
        == to_multiset(customer_segments(spark, small_dir))
    )


@pytest.mark.parametrize(
    "amounts", [["5"], ["-5", "0", "9"], ["1", "1.01", "1.02", "50", "90000"]]
)
def test_each_distinct_point_gets_its_own_segment_when_there_are_few(
    spark, shop, amounts
):
    rows = [loaded(1, n, amounts[min(n, len(amounts) - 1)]) for n in range(40)]
    segments = (
        customer_segments(spark, shop(customer_orders=rows))
        .select("total_spend", "segment")
        .distinct()
        .collect()
    )
    assert len(segments) == len(amounts)
    assert len({row.segment for row in segments}) == len(
        {max(Decimal(amount), 0) for amount in amounts}
    )


def test_fuzzy_matching_finds_injected_duplicate_accounts(spark, shop, small_dir):
    """Names are generated from the word lists, and their duplicate accounts are deliberately misspelled."""
    rng = random.Random(0)
    words = dict(
        connect_duckdb(small_dir)
        .execute("SELECT kind, list(word ORDER BY word_no) FROM word_lists GROUP BY 1")
        .fetchall()
    )
    base_names = [
        f"{rng.choice(words['first'])} {rng.choice(words['last'][:500])}"
        for _ in range(4000)
    ]

    def misspell(name):
        pos = rng.randrange(1, len(name) - 2)
        typos = [
            name[:pos] + name[pos + 1 :],
            name[:pos] + "q" + name[pos:],
            name[:pos] + name[pos + 1] + name[pos] + name[pos + 2 :],
        ]
        return rng.choice([str.upper, str.lower, "Dr. {}".format])(
            rng.choice(typos).replace("e", "é")
        )

    true_pairs = {(len(base_names) + n, n) for n in range(200)}
    names = (
        base_names
        + [misspell(name) for name in base_names[:200]]
        + ["guest"] * 500
        + [None, "NA", "?!", "ab " * 500]
    )
    matches_df = match_similar_customers(
        spark, shop(customer_feed=[customer(n, name) for n, name in enumerate(names)])
    )
    matched_pairs = {
        (max(pair), min(pair))
        for pair in matches_df.select("customer_id", "matched_customer_id")
        .dropna()
        .collect()
    }
    assert len(matched_pairs & true_pairs) >= 0.9 * len(true_pairs)
    assert len(matched_pairs & true_pairs) >= 0.7 * len(matched_pairs)


def test_different_initial_is_not_treated_as_typo(spark, shop):
    names = [
        "A. R. Quillfold",
        "B. R. Quillfold",
        "a.r. quilfold",
        *(f"name{n} other{n}" for n in range(0, 9999, 111)),
    ]
    matches_df = match_similar_customers(
        spark, shop(customer_feed=[customer(n, name) for n, name in enumerate(names)])
    )
    assert to_multiset(
        matches_df.select("customer_id", "group_id", "n_accounts")
    ) == to_multiset([(0, 0, 2), (2, 0, 2)])


def test_duplicate_groups_are_found_regardless_of_size_word_order_and_spelling(
    spark, shop
):
    """Names are synthetic. Unrelated customers share the common names, which match only on the same signup date."""
    groups = [
        ["Zebulon Quillfold"] * 3,
        ["Ysolde Marrowby", "Ysolde Marrowby", "Ysolde Marowby"],
        ["Peregrine Ashgrove", "ASHGROVE, Peregrine"],
        ["Cornelius Thistlewood", "Cornelus Thistlewod"],
        ["Ottoline Vasquez"] * 40,
        ["Hesper Nightjar", "Someone Else"],
    ]
    common_names = [
        f"{first} {last}"
        for first in ("Ann", "Bo", "Cy", "Di")
        for last in ("Fox", "Lee", "Ng", "Oh")
    ] * 3
    names = (
        [name for group in groups for name in group]
        + ["Guest Customer", "guest"] * 9
        + common_names
    )
    feed = [customer(n, name, day(n).isoformat()) for n, name in enumerate(names)]
    feed += [customer(1000, names[-1], feed[-1]["signup_date"])]
    snapshots = [
        customer(names.index("Someone Else"), "Hesper Nightjar", delivered_on=day(0))
    ]
    matches_df = match_similar_customers(
        spark, shop(customer_feed=feed, customer_snapshots=snapshots)
    )
    expected = [
        (names.index(group[0]), len(group)) for group in groups for _ in group
    ] + [(len(names) - 1, 2)] * 2
    assert to_multiset(matches_df.select("group_id", "n_accounts")) == to_multiset(
        expected
    )
