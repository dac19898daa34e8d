import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from tillroll.errors import ReconciliationError
from tillroll.operators.control import ControlTotals, ObservedMetrics
from tillroll.sources.folders import materialise


def make_split_totals(spark, n_read: int) -> ControlTotals:
    totals = ControlTotals("numbers", n_read)
    df = spark.range(10)
    materialise(totals.watch(df.filter("id < 7"), accepted=count("*")))
    materialise(
        totals.watch(
            df.filter("id >= 7"),
            refused=count_if(df.id > 7),
            blank=count_if(df.id == 7),
        )
    )
    return totals


def test_output_counts_must_reconcile_with_input_count(spark):
    assert make_split_totals(spark, 10).balance() == {
        "read": 10,
        "accepted": 7,
        "refused": 2,
        "blank": 1,
    }
    with pytest.raises(
        ReconciliationError,
        match="11 numbers do not add up to 7 accepted, 1 blank, 2 refused",
    ):
        make_split_totals(spark, 11).balance()


def test_double_counted_stage_does_not_fail_valid_load(spark, monkeypatch):
    observed = ObservedMetrics.observed
    monkeypatch.setattr(
        ObservedMetrics,
        "observed",
        lambda self: {name: 2 * n for name, n in observed(self).items()},
    )
    assert make_split_totals(spark, 10).balance()["accepted"] == 7


def test_branch_pruned_by_optimizer_is_still_counted(spark):
    metrics = ObservedMetrics(
        spark.range(10), rows=count("*"), nothing=F.sum(lit(None).cast("long"))
    )
    materialise(metrics.rows.join(spark.range(1).limit(0), "id"))
    assert metrics.observed() == {"rows": 10, "nothing": 0}
