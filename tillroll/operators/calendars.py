"""Helpers for tables with one row per day or month, which are small enough for an unpartitioned window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, expr, lead, sequence, when


def fill_calendar_gaps(df: DataFrame, date_column: str, unit: str) -> DataFrame:
    """Add a zero-filled row for each missing DAY or MONTH between the min and max of `date_column`."""
    step = expr(f"INTERVAL 1 {unit}")
    gap_end = coalesce(
        lead(date_column).over(Window.orderBy(date_column)) - step, date_column
    )
    expanded = df.withColumn("_last", gap_end).withColumn(
        "_period", explode(sequence(date_column, "_last", step))
    )
    is_original = col("_period") == col(date_column)
    measures = {
        name: when(is_original, col(name)).otherwise(0)
        for name in df.columns
        if name != date_column
    }
    return expanded.withColumns({**measures, date_column: col("_period")}).select(
        *df.columns
    )
