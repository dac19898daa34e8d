"""Read and write Parquet folders bucketed by a key, so that joins on that key avoid a shuffle.

Spark only gets bucketing metadata from a catalog. Each folder is therefore registered as an external table just
while it is being written or opened, so no metastore is needed.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources import folders

_BUCKETS = "_buckets"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillroll_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def count_buckets(spark: SparkSession, folder: str) -> int:
    """Return the number of buckets that a folder was written with."""
    return int(folders.read_text(spark, f"{folder}/{_BUCKETS}"))


def write_bucketed(df: DataFrame, folder: str, bucket_key: str, n_buckets: int) -> None:
    """Write a new bucketed folder without a shuffle. It has one file per bucket if each partition holds one bucket."""
    spark = df.sparkSession
    with _temp_table_name(spark) as table_name:
        df.write.bucketBy(n_buckets, bucket_key).saveAsTable(
            table_name, "parquet", path=folders.qualify_path(spark, folder)
        )
    folders.write_text_if_absent(spark, f"{folder}/{_BUCKETS}", str(n_buckets))


def read_bucketed(
    spark: SparkSession, folder: str, schema: StructType, bucket_key: str
) -> DataFrame:
    """Read a folder written by `write_bucketed`, so that Spark treats it as hash-partitioned by `bucket_key`."""
    location = (
        folders.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({bucket_key}) INTO {count_buckets(spark, folder)} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name).select(*schema.names)
