"""Extract a small, referentially consistent sample of the real tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tillroll.operators.synthetic import sample_by_customer
from tillroll.session import run_concurrently
from tillroll.sources.folders import write_output
from tillroll.sources.tables import read_table, table_path
from tillroll.sources.workspace import Workspace

_COUNT_COLUMNS = {
    "customer_feed": "n_listed",
    "order_feed": "n_feed_orders",
    "customer_orders": "n_loaded",
}


def sample_customers_with_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic sample of customers with all their rows and return the row counts per sampled id.

    The sample is written to `<output>/sample`, which can be used as a data folder for testing the loads.
    """
    sample_dir = Workspace(spark, output).path("sample")

    def write_sample(table: str) -> DataFrame:
        sample_df = sample_by_customer(
            read_table(spark, data_dir, table), fraction, seed
        )
        return write_output(sample_df, table_path(sample_dir, table)).select(
            "customer_id", lit(table).alias("table")
        )

    sample_dfs = run_concurrently(
        spark, *(partial(write_sample, table) for table in _COUNT_COLUMNS)
    )
    counts = (
        count_if(col("table") == table).alias(column)
        for table, column in _COUNT_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, sample_dfs).groupBy("customer_id").agg(*counts)
