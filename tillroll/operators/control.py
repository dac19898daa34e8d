"""Control totals: row counts that are observed during a write and must reconcile before it is committed."""

from collections import Counter
from collections.abc import Callable
from contextlib import suppress
from threading import Thread

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, lit

from tillroll.errors import ReconciliationError
from tillroll.sources.folders import materialise

# Observed metrics arrive through Spark's event queue, which may delay or drop them.
_METRICS_TIMEOUT_SECONDS = 30


class ObservedMetrics:
    """Aggregates computed as a side effect of the first action on `rows`. A sum over no rows is 0."""

    def __init__(self, rows: DataFrame, /, **metrics: Column):
        self._unwatched = rows
        self._observation = Observation()
        self._measures = [
            coalesce(metric, lit(0)).alias(name) for name, metric in metrics.items()
        ]
        self.rows = rows.observe(self._observation, *self._measures)

    def observed(self) -> dict:
        """Return the metrics after the action. Use `recount` if Spark lost them, e.g. by pruning an empty branch."""
        metrics = {}

        def fetch_metrics() -> None:
            with suppress(Py4JError, PySparkException):
                metrics.update(self._observation.get)

        fetch_thread = Thread(target=fetch_metrics, daemon=True)
        fetch_thread.start()
        fetch_thread.join(_METRICS_TIMEOUT_SECONDS)
        return dict(metrics) or self.recount()

    def recount(self) -> dict:
        """Recompute the metrics with a separate scan."""
        return self._unwatched.agg(*self._measures).first().asDict()


def materialise_with_metrics(
    rows: DataFrame, purpose: str, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialise `rows` and return the result with the metrics observed during the write."""
    observer = ObservedMetrics(rows, **metrics)
    return materialise(observer.rows, purpose), observer.observed()


class ControlTotals:
    """Count reconciliation for one input: each of the `n_read` records must have exactly one outcome."""

    def __init__(self, description: str, n_read: int):
        self.what, self.n_read = description, n_read
        self._tallies: list[ObservedMetrics] = []

    def watch(self, rows: DataFrame, **outcomes: Column) -> DataFrame:
        """Return `rows` with metrics attached. On write, each aggregate is added to the outcome of the same name."""
        self._tallies.append(observer := ObservedMetrics(rows, **outcomes))
        return observer.rows

    def balance(self) -> dict[str, int]:
        """Return the `read` and per-outcome counts, raising if they don't reconcile. Call after all watched writes.

        A stage retried after an executor loss is observed twice, so a mismatch is confirmed with a recount
        before raising.
        """
        totals = self._summed(ObservedMetrics.observed)
        if totals.total() != self.n_read:
            totals = self._summed(ObservedMetrics.recount)
        if totals.total() != self.n_read:
            breakdown = ", ".join(
                f"{count} {outcome}" for outcome, count in sorted(totals.items())
            )
            raise ReconciliationError(
                f"{self.n_read} {self.what} do not add up to {breakdown}"
            )
        return {"read": self.n_read, **totals}

    def _summed(self, get_metrics: Callable[[ObservedMetrics], dict]) -> Counter:
        totals = Counter()
        for observer in self._tallies:
            totals.update(get_metrics(observer))
        return totals
