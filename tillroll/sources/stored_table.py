"""Versioned Parquet tables with atomic commits.

Spark's native append exposes a batch file by file, and its overwrite deletes the old rows first. Here each
change is written to its own load folder and becomes visible when a small version file references it:

    <table>/data/load=<version>-<unique name>/part-*.parquet
    <table>/versions/0000000007.json

A failed write leaves an unreferenced folder. Each commit has a tag, and tags that are already
committed are skipped, which makes restarts and replayed micro-batches idempotent. A table supports
one writer at a time; readers keep the snapshot they opened until its files are deleted.
Load paths are relative, so copying the folder copies the table. Compaction, erasure and run rollback are
regular jobs that write rows and swap them in; see `plans.upkeep.housekeeping`.
"""

import dataclasses
import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, substring_index
from pyspark.sql.types import StructType

from tillroll.errors import ConcurrentWriteError, MissingInputError, SchemaMismatchError
from tillroll.operators.conform import (
    conform_to_schema,
    create_empty_df,
    require_columns,
)
from tillroll.operators.joins import broadcast_if_small
from tillroll.sources import folders

# Lineage column with the tag of the commit that added each row. Stored, but not part of the table schema.
RUN_COLUMN = "loaded_by"

_FILE_COLUMN = "stored_in"
_EMPTY_TABLE_STATE = {"adopted": {}, "retired": None, "n_retired": 0}


@dataclasses.dataclass(frozen=True)
class _Version:
    """Metadata for one table snapshot.

    `loads` maps tags to the table's own folders and their partition columns; `adopted` maps tags to external
    paths and their schemas. `retired` is the load that stores the Parquet list of tombstoned (logically
    deleted) files, and `runs` is the subset of `tags` committed by appends.
    """

    number: int
    columns: str
    tags: list[str] = dataclasses.field(default_factory=list)
    loads: dict[str, list[str]] = dataclasses.field(default_factory=dict)
    adopted: dict[str, list[str]] = dataclasses.field(default_factory=dict)
    retired: str | None = None
    n_retired: int = 0
    runs: list[str] = dataclasses.field(default_factory=list)

    def only(self, predicate: Callable[[str], bool]) -> "_Version":
        loads, adopted = (
            {tag: entry for tag, entry in entries.items() if predicate(tag)}
            for entries in (self.loads, self.adopted)
        )
        return dataclasses.replace(self, loads=loads, adopted=adopted)


class StoredTable:
    """A versioned Parquet table at `path`.

    `layout` maps extra partition columns to the expressions that derive them when absent. It belongs to this
    instance, not to the table schema. Loads written with it are partitioned by those columns, which enables
    partition pruning. `screen` is a transform applied to all rows before they are written.

    Write methods return False if their tag is already committed. Some accept a `note`: the name of an
    annotation column, such as the action applied to each row, that is stored but is not part of the schema.
    Rows that already have `RUN_COLUMN` keep its value; otherwise it is set to the commit's tag.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: Mapping[str, Column] | None = None,
        screen: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = dict(layout or {})
        self.screen = screen
        self._own_loads: set[str] = set()
        self.columns = schema.simpleString()
        self.schema = (
            create_empty_df(spark, schema).withColumns(self.layout).schema
            if layout
            else schema
        )

    def create(self) -> "StoredTable":
        """Create an empty table if none exists. An existing table has its schema validated and is never altered."""
        self._latest_or_created()
        return self

    def tags(self) -> list[str]:
        """Return the tags of all commits, oldest first."""
        latest = self._latest()
        return latest.tags if latest else []

    def runs(self) -> list[str]:
        """Return the tags of all appends, oldest first."""
        return self._existing().runs

    def holds(self, tag: str) -> bool:
        """Return whether this tag has been committed."""
        return tag in self.tags()

    def read(self, tag: str | None = None) -> DataFrame:
        """Read the current rows, optionally only those written by the commit with this tag."""
        return self._scan(
            self._existing().only(lambda load_tag: tag in (None, load_tag)), self.schema
        ).drop(_FILE_COLUMN)

    def read_marked(
        self, tag: str, column_name: str, others: Column, written: Column | None = None
    ) -> DataFrame:
        """Read the current rows with an extra column `column_name`.

        The column is `written` for rows written by the tagged commit, defaulting to that commit's
        annotation column of the same name, and `others` for all other rows.
        """
        version = self._existing()
        other_df = self._scan(
            version.only(lambda load_tag: load_tag != tag), self.schema
        ).withColumn(column_name, others)
        tagged_df = self._scan(
            version.only(lambda load_tag: load_tag == tag),
            StructType([*self.schema, other_df.schema[column_name]]),
        )
        return other_df.unionByName(
            tagged_df if written is None else tagged_df.withColumn(column_name, written)
        ).drop(_FILE_COLUMN)

    def laid_out(self, layout: Mapping[str, Column]) -> "StoredTable":
        """Return a handle to the same table with a different partition layout."""
        base_schema = StructType(
            [field for field in self.schema if field.name not in self.layout]
        )
        table = StoredTable(self.spark, self.path, base_schema, layout, self.screen)
        table._own_loads = self._own_loads
        return table

    def read_with_files(self, column_name: str) -> DataFrame:
        """Read the current rows with each row's data file in the extra column `column_name`."""
        return self._scan(self._existing(), self.schema).withColumnRenamed(
            _FILE_COLUMN, column_name
        )

    def read_with_runs(self) -> DataFrame:
        """Read the current rows, including `RUN_COLUMN`."""
        return self._scan(self._existing(), self._with_run).drop(_FILE_COLUMN)

    def append(
        self, rows: DataFrame, tag: str, check: Callable[[], object] = lambda: None
    ) -> bool:
        """Append rows atomically. `check` runs after the write and can abort the commit by raising."""

        def prepare_append(base_version: _Version) -> dict:
            new_load = self._write(base_version, rows, tag)
            check()
            return {
                "loads": {**base_version.loads, tag: new_load},
                "runs": [*base_version.runs, tag],
            }

        return self._change(tag, prepare_append)

    def append_runs(self, rows: DataFrame, tags: Sequence[str]) -> None:
        """Append rows whose `RUN_COLUMN` is in `tags` and not yet committed, in one pass and one commit."""
        base_version = self._latest_or_created()
        if new_tags := [tag for tag in tags if tag not in base_version.tags]:
            new_load = self._write(
                base_version, rows.filter(col(RUN_COLUMN).isin(new_tags)), new_tags[0]
            )
            self._follow(
                base_version,
                tags=[*base_version.tags, *new_tags],
                runs=[*base_version.runs, *new_tags],
                loads={**base_version.loads, new_load[0]: new_load},
            )

    def replace(self, rows: DataFrame, tag: str, note: str | None = None) -> bool:
        """Atomically overwrite the table with `rows`, which may be derived from the table itself."""
        return self._change(
            tag,
            lambda base_version: {
                "loads": {tag: self._write(base_version, rows, tag, note)},
                **_EMPTY_TABLE_STATE,
            },
        )

    def replace_files(self, write_files: Callable[[str], None], tag: str) -> bool:
        """Overwrite the table with the Parquet files that `write_files` writes to a new folder in this layout."""

        def prepare_replace(base_version: _Version) -> dict:
            load = self._new_load(base_version)
            write_files(f"{self._data}/{load}")
            return {"loads": {tag: [load, *self.layout]}, **_EMPTY_TABLE_STATE}

        return self._change(tag, prepare_replace)

    def rewrite(
        self,
        filter_affected: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        tag: str,
        note: str | None = None,
        forget: Collection[str] = (),
    ) -> bool:
        """Rewrite only the files that contain affected rows (copy-on-write).

        `filter_affected` selects the affected rows. `transform` receives all rows of the files containing
        them, including `RUN_COLUMN`, and returns their replacements. The file list stays distributed;
        only one row per load is collected to the driver. Tags in `forget` can be reused afterwards.
        """

        def prepare_rewrite(base_version: _Version) -> dict:
            current_df = self._scan(base_version, self._with_run)
            affected_files_df = folders.materialise(
                filter_affected(current_df).select(_FILE_COLUMN).distinct(),
                "affected-files",
            )
            tombstones_df = affected_files_df.withColumn(
                "new", col(_FILE_COLUMN)
            ).unionByName(self._retired(base_version), allowMissingColumns=True)
            load_name = concat(lit("load="), substring_index(_FILE_COLUMN, "/", 1))
            load_stats = (
                tombstones_df.groupBy(load_name)
                .agg(F.count("*"), F.min("new"), F.max("new"))
                .collect()
            )
            tombstone_counts = {row[0]: row[1] for row in load_stats}
            file_bounds = [name for row in load_stats for name in row[2:] if name]

            # File names start with their load's version, so a range filter lets the scan skip earlier loads.
            pruned_df = current_df.filter(
                col(_FILE_COLUMN).between(
                    min(file_bounds, default=None), max(file_bounds, default=None)
                )
            )
            to_rewrite_df = pruned_df.join(
                broadcast_if_small(affected_files_df, sum(tombstone_counts.values())),
                _FILE_COLUMN,
                "left_semi",
            )
            new_load = self._write(
                base_version, transform(to_rewrite_df.drop(_FILE_COLUMN)), tag, note
            )

            active_loads = {
                tag: load
                for tag, load in base_version.loads.items()
                if not self._is_spent(load, tombstone_counts.get(load[0]))
            }
            obsolete_loads = [
                load[0]
                for tag, load in base_version.loads.items()
                if tag not in active_loads
            ]
            n_tombstones = sum(
                count
                for name, count in tombstone_counts.items()
                if name not in obsolete_loads
            )
            if n_tombstones:
                tombstones_df.filter(~load_name.isin(obsolete_loads)).select(
                    _FILE_COLUMN
                ).write.parquet(self._retired_list(new_load[0]))
            return {
                "loads": {**active_loads, tag: new_load},
                "retired": new_load[0] if n_tombstones else None,
                "n_retired": n_tombstones,
                "runs": [run for run in base_version.runs if run not in forget],
            }

        return self._change(tag, prepare_rewrite, forget)

    def adopt(self, source_path: str, tag: str) -> bool:
        """Register existing Parquet data in the table without copying it. The data must not change afterwards."""
        if not folders.exists(self.spark, source_path):
            raise MissingInputError(f"there is nothing to adopt at {source_path}")

        def prepare_adopt(base_version: _Version) -> dict:
            source_df = self.spark.read.parquet(source_path)
            require_columns(
                source_df.withColumns(self.layout), self.schema.names, source_path
            )
            return {
                "adopted": {
                    **base_version.adopted,
                    tag: [
                        folders.qualify_path(self.spark, source_path),
                        source_df.schema.toDDL(),
                    ],
                }
            }

        return self._change(tag, prepare_adopt)

    def load_folders(self) -> list[str]:
        """Return the load folders referenced by the current version, excluding external data."""
        return [f"{self._data}/{load[0]}" for load in self._existing().loads.values()]

    def hides_rows(self) -> bool:
        """Return whether the current version still contains tombstoned files."""
        return self._existing().retired is not None

    def unused_folders(self) -> list[str]:
        """Return unreferenced folders left by failed writes and overwrites, for a retention policy to expire."""
        all_folders = {
            f"{self._data}/{name}"
            for name in folders.glob_names(self.spark, f"{self._data}/load=*")
        }
        return sorted(all_folders - set(self.load_folders()))

    def remove_replaced(self) -> list[str]:
        """Delete the unreferenced folders written by this instance and return the remaining unreferenced ones."""
        unused = set(self.unused_folders())
        for folder in (f"{self._data}/{load}" for load in self._own_loads):
            if folder in unused:
                folders.remove_own_folder(self.spark, folder)
        return self.unused_folders()

    @property
    def _data(self) -> str:
        return f"{self.path}/data"

    @property
    def _with_run(self) -> StructType:
        return StructType([*self.schema]).add(RUN_COLUMN, "string")

    def _retired_list(self, load: str) -> str:
        return f"{self._data}/{load}/_retired/files"

    def _retired(self, version: _Version) -> DataFrame:
        tombstone_schema = StructType().add(_FILE_COLUMN, "string")
        if version.retired is None:
            return create_empty_df(self.spark, tombstone_schema)
        return self.spark.read.schema(tombstone_schema).parquet(
            self._retired_list(version.retired)
        )

    def _is_spent(self, load: list[str], n_tombstones: int | None) -> bool:
        """Return whether all of a load's files are tombstoned, so it can be dropped from the metadata."""
        pattern = f"{self._data}/{load[0]}/{'*=*/' * len(load[1:])}part-*"
        return n_tombstones is not None and n_tombstones == folders.count_glob_matches(
            self.spark, pattern
        )

    def _latest(self) -> _Version | None:
        version_file = folders.last_glob_match(
            self.spark, f"{self.path}/versions/*.json"
        )
        if version_file is None:
            return None
        latest = _Version(**json.loads(folders.read_text(self.spark, version_file)))
        if latest.columns != self.columns:
            raise SchemaMismatchError(f"{self.path} holds {latest.columns}")
        return latest

    def _existing(self) -> _Version:
        latest = self._latest()
        if latest is None:
            raise MissingInputError(f"there is no table at {self.path}")
        return latest

    def _latest_or_created(self) -> _Version:
        return self._latest() or self._commit(_Version(0, self.columns))

    def _change(
        self,
        tag: str,
        prepare: Callable[[_Version], dict],
        forget: Collection[str] = (),
    ) -> bool:
        base_version = self._latest_or_created()
        if tag in base_version.tags:
            return False
        self._follow(
            base_version,
            tags=[
                *(
                    existing_tag
                    for existing_tag in base_version.tags
                    if existing_tag not in forget
                ),
                tag,
            ],
            **prepare(base_version),
        )
        return True

    def _follow(self, base_version: _Version, **changes) -> None:
        self._commit(
            dataclasses.replace(base_version, number=base_version.number + 1, **changes)
        )

    def _commit(self, version: _Version) -> _Version:
        version_file = f"{self.path}/versions/{version.number:010d}.json"
        if not folders.write_text_if_absent(
            self.spark, version_file, json.dumps(dataclasses.asdict(version))
        ):
            raise ConcurrentWriteError(
                f"version {version.number} of {self.path} was written by someone else"
            )
        return version

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {
                name: expr
                for name, expr in self.layout.items()
                if name not in rows.columns
            }
        )

    def _new_load(self, base_version: _Version) -> str:
        load = f"load=v{base_version.number + 1:010d}-{uuid.uuid4().hex}"
        self._own_loads.add(load)
        return load

    def _write(
        self, base_version: _Version, rows: DataFrame, tag: str, note: str | None = None
    ) -> list[str]:
        load = self._new_load(base_version)
        schema = self._with_run.add(rows.schema[note]) if note else self._with_run
        rows = (
            rows
            if RUN_COLUMN in rows.columns
            else rows.withColumn(RUN_COLUMN, lit(tag))
        )
        rows = conform_to_schema(
            self._laid_out(self.screen(rows)), schema, f"the batch for {self.path}"
        )
        if self.layout:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            rows = rows.hint("rebalance", *self.layout)
        rows.write.partitionBy(*self.layout).parquet(f"{self._data}/{load}")
        return [load, *self.layout]

    def _scan(self, version: _Version, schema: StructType) -> DataFrame:
        file_path = col("_metadata.file_path")
        scans = [
            self.spark.read.schema(schema_ddl)
            .parquet(source_path)
            .withColumns({RUN_COLUMN: lit(tag), _FILE_COLUMN: file_path})
            for tag, (source_path, schema_ddl) in version.adopted.items()
        ]
        base_schema = StructType(
            [field for field in schema if field.name not in self.layout]
        )
        # Use partition discovery for loads written in this layout; ignore the partition folders of other loads.
        read_configs = {
            True: (schema, {"basePath": self._data}),
            False: (base_schema, {"recursiveFileLookup": True}),
        }
        for same_layout, (read_schema, options) in read_configs.items():
            load_paths = [
                f"{self._data}/{name}"
                for name, *partition_cols in version.loads.values()
                if (partition_cols == [*self.layout]) == same_layout
            ]
            if load_paths:
                scan = (
                    self.spark.read.schema(read_schema)
                    .options(**options)
                    .parquet(*load_paths)
                )
                scans.append(
                    scan.withColumn(
                        _FILE_COLUMN, substring_index(file_path, "/data/load=", -1)
                    )
                )
        output_schema = StructType([*schema]).add(_FILE_COLUMN, "string")
        if not scans:
            return create_empty_df(self.spark, output_schema)
        combined_df = reduce(
            DataFrame.unionByName,
            (conform_to_schema(self._laid_out(scan), output_schema) for scan in scans),
        )
        if version.retired is None:
            return combined_df
        return combined_df.join(
            broadcast_if_small(self._retired(version), version.n_retired),
            _FILE_COLUMN,
            "left_anti",
        )
