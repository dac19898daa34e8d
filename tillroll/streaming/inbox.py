"""Landing folders for incoming files, and incremental processing of the files added since the last run."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.operators.joins import join_to_aggregate
from tillroll.sources import folders

# Process every file, no matter how old its modification time is.
_READ_ALL_FILES_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


@dataclass(frozen=True)
class Inbox:
    """A landing folder of Parquet files with `schema`, read recursively. Files must arrive atomically and not change."""

    spark: SparkSession
    folder: str
    schema: StructType

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the incoming files."""
        return (
            self.spark.readStream.schema(self.schema)
            .options(**_READ_ALL_FILES_OPTIONS)
            .parquet(self.folder)
        )

    def deliver(self, df: DataFrame, name: str) -> None:
        """Write rows to the named subfolder of the inbox, unless that delivery is already complete."""
        folder = f"{self.folder}/{name}"
        if not folders.exists(self.spark, f"{folder}/_SUCCESS"):
            folders.get_overwrite_writer(df.select(*self.schema.names), folder).parquet(
                folder
            )

    def deliveries(self) -> list[str]:
        """Return the names of the completed deliveries written by `deliver_next`."""
        return folders.glob_names(self.spark, f"{self.folder}/delivery-*")[
            : self._count_deliveries()
        ]

    def deliver_next(self, df: DataFrame) -> None:
        """Write rows as the next numbered delivery, overwriting any incomplete attempt."""
        self.deliver(df, f"delivery-{self._count_deliveries():06d}")

    def undelivered(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key does not appear in any numbered delivery."""
        delivery_paths = [f"{self.folder}/{name}" for name in self.deliveries()]
        if not delivery_paths:
            return df
        delivered_keys_df = (
            self.spark.read.schema(self.schema)
            .parquet(*delivery_paths)
            .select(key)
            .distinct()
        )
        return folders.materialise(
            join_to_aggregate(df, delivered_keys_df, key, "left_anti"), "undelivered"
        )

    def _count_deliveries(self) -> int:
        return folders.count_glob_matches(
            self.spark, f"{self.folder}/delivery-*/_SUCCESS"
        )


def process_available(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, str], None],
    mode: str = "append",
) -> None:
    """Call `process_batch(batch_df, tag)` on each micro-batch available since the last checkpoint, then stop.

    After a crash Spark replays the last batch with the same tag, so stored tables that already committed
    it skip it. Tags include the query id, so a stream started from a new checkpoint never reuses a tag.
    """

    def process_with_tag(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}-{batch_id}")

    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_with_tag)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer.trigger(availableNow=True).start().awaitTermination()
