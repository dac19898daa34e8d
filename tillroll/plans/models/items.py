"""Item demand models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.learning.demand import forecast_demand, aggregate_weekly_demand
from tillroll.learning.measures import compute_mean_errors
from tillroll.plans.models.customers import QUALITY
from tillroll.sources.tables import read_history
from tillroll.sources.workspace import Workspace

# The Monday that starts the last quarter of the history.
FIRST_WEEK = date(2024, 9, 30)


def forecast_item_demand(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = FIRST_WEEK,
) -> DataFrame:
    """Forecast each item's weekly units for the four weeks from `start`, alongside the actual units.

    The forecasts are saved, and `<output>/quality` compares their error to a baseline from the item's last four weeks.
    """
    workspace = Workspace(spark, output)
    forecasts = workspace.write(
        "forecasts",
        forecast_demand(
            aggregate_weekly_demand(read_history(spark, data_dir), start), start
        ),
    )
    workspace.write(
        QUALITY,
        compute_mean_errors(
            forecasts, ["forecast_units", "baseline_units"], "actual_units"
        ),
    )
    return forecasts.drop("baseline_units")
