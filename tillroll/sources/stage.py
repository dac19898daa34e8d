"""Staging area that stores a copy of each input file per run.

Each source is a managed Parquet table partitioned by run tag, so Spark's catalog handles overwrites
and purges, and a run is visible only once it is fully written. Any later application can read a staged
run; with a metastore it can also purge it.
"""

import hashlib
import re
import uuid
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.errors import MissingInputError
from tillroll.operators.cleaning import nullify_missing_values
from tillroll.operators.conform import conform_to_schema
from tillroll.schemas import FILE_COLUMNS
from tillroll.sources import folders

RUN_TAG = "run_tag"
_STAGED_FILES_MANIFEST = "_staged_files"


def validate_run_tag(run_tag: str) -> str:
    """Return the run tag if it is safe to use in paths and SQL; otherwise raise `ValueError`."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", run_tag):
        raise ValueError(
            f"a run tag takes letters, digits, '_', '.' and '-', unlike {run_tag!r}"
        )
    return run_tag


def new_run_tag() -> str:
    """Generate a unique run tag from the current UTC time, such as `20250331T061500-3f9a1c`."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"


class Stage:
    """Staging tables stored under `folder`. Valid sources are 'customers' and 'orders'."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder = folders.qualify_path(spark, folder)
        self.database = (
            f"tillroll_stage_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        )
        # A catalog without this database creates it in a new subfolder, so it only ever purges its own files.
        location = f"{folder}/{new_run_tag()}".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{location}'"
        )

    def put(self, source: str, run_tag: str, df: DataFrame) -> None:
        """Overwrite the run's partition of the source table, converting missing text values to null."""
        table, conformed_df = self._prepare(
            source, df.withColumn(RUN_TAG, lit(validate_run_tag(run_tag)))
        )
        if run_tag in self.tags(source):
            # Materialise first, so an unreadable input fails before the existing partition is dropped.
            conformed_df = folders.materialise(conformed_df, "restaged")
        # The catalog re-registers the partition only once it is fully written, even if the input is empty.
        self._drop(source, run_tag)
        self.spark.sql(
            f"INSERT OVERWRITE {table} PARTITION ({RUN_TAG} = '{run_tag}') SELECT * FROM {{rows}}",
            rows=conformed_df.drop(RUN_TAG),
        )
        folder = self._run_folder(source, run_tag)
        folders.write_text_if_absent(
            self.spark,
            f"{folder}/{_STAGED_FILES_MANIFEST}",
            str(self._count_files(folder)),
        )

    def put_many(self, source: str, tagged_df: DataFrame) -> None:
        """Stage several runs in one pass with dynamic partition overwrite. Requires a `run_tag` column."""
        table, conformed_df = self._prepare(source, tagged_df)
        conformed_df.hint("rebalance", RUN_TAG).write.insertInto(table, overwrite=True)

    def tags(self, source: str) -> list[str]:
        """Return the sorted tags of the runs staged for a source."""
        if not self.spark.catalog.tableExists(self._table(source)):
            return []
        partitions = self.spark.sql(f"SHOW PARTITIONS {self._table(source)}").collect()
        return sorted(row[0].removeprefix(f"{RUN_TAG}=") for row in partitions)

    def read(self, source: str, run_tag: str) -> DataFrame:
        """Read one staged run. Raises `MissingInputError` if it was never staged or its files are missing."""
        if run_tag in self.tags(source):
            if self._is_intact(self._run_folder(source, run_tag)):
                return (
                    self.read_all(source).filter(col(RUN_TAG) == run_tag).drop(RUN_TAG)
                )
        elif (
            folder := self._left_by_another_catalog(source, run_tag)
        ) and self._is_intact(folder):
            return self.spark.read.parquet(folder)
        raise MissingInputError(
            f"run {run_tag} has no staged {source}; start the run again from its input files"
        )

    def read_all(self, source: str) -> DataFrame:
        """Read all staged runs, including the `run_tag` column."""
        return self.spark.table(self._table(source))

    def purge(self, run_tag: str | None) -> None:
        """Drop a run's partition from every source table. No-op if the tag is None or not staged."""
        for source in FILE_COLUMNS:
            self._drop(source, run_tag)

    def _drop(self, source: str, run_tag: str | None) -> None:
        if run_tag in self.tags(source):
            self.spark.sql(
                f"ALTER TABLE {self._table(source)} DROP PARTITION ({RUN_TAG} = '{validate_run_tag(run_tag)}')"
            )

    def _table(self, source: str) -> str:
        if source not in FILE_COLUMNS:
            raise ValueError(f"unknown source {source!r}")
        return f"{self.database}.{source}"

    def _run_folder(self, source: str, run_tag: str) -> str:
        location = unquote(self.spark.catalog.getDatabase(self.database).locationUri)
        return f"{location}/{source}/{RUN_TAG}={validate_run_tag(run_tag)}"

    def _left_by_another_catalog(self, source: str, run_tag: str) -> str | None:
        """Find the latest copy of a run staged by an earlier application. A manifest marks a copy as complete."""
        partition_glob = (
            f"{self.folder}/*/{source}/{RUN_TAG}={validate_run_tag(run_tag)}"
        )
        manifest_path = folders.last_glob_match(
            self.spark, f"{partition_glob}/{_STAGED_FILES_MANIFEST}"
        )
        return manifest_path and manifest_path.removesuffix(
            f"/{_STAGED_FILES_MANIFEST}"
        )

    def _count_files(self, folder: str) -> int:
        return folders.count_glob_matches(self.spark, f"{folder}/part-*")

    def _is_intact(self, folder: str) -> bool:
        """Check the file count against the manifest, since Spark reads a partition with lost files as empty."""
        file_count = self._count_files(folder)
        manifest_path = f"{folder}/{_STAGED_FILES_MANIFEST}"
        if folders.exists(self.spark, manifest_path):
            return file_count == int(folders.read_text(self.spark, manifest_path))
        return file_count > 0

    def _prepare(self, source: str, tagged_df: DataFrame) -> tuple[str, DataFrame]:
        table = self._table(source)
        fields = [field for field in tagged_df.schema if field.name != RUN_TAG]
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in fields
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}, {RUN_TAG} string) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({RUN_TAG})"
        )
        cleaned_df = nullify_missing_values(tagged_df, [field.name for field in fields])
        return table, conform_to_schema(
            cleaned_df, self.spark.table(table).schema, f"the {source} file"
        )
