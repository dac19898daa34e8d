"""Readers for the shop's input tables in a data directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import MissingInputError
from tillroll.operators.conform import conform_to_schema
from tillroll.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data directory, which may be a Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and conform it to its declared schema. Fails fast if the table or a column is missing."""
    path = table_path(data_dir, name)
    try:
        raw_df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(f"table {name} is not at {path}") from error
        raise
    return conform_to_schema(raw_df, TABLES[name], name)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical warehouse rows written by earlier loads."""
    return read_table(spark, data_dir, "customer_orders")
