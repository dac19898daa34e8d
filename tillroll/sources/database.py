"""JDBC reads and transactional writes for SQL database tables."""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    first,
    java_method,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    substr,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.errors import ConcurrentWriteError, IncompleteLoadError, MissingInputError
from tillroll.operators.conform import (
    conform_to_schema,
    create_empty_df,
    check_readable,
    require_columns,
)
from tillroll.sources import folders
from tillroll.sources.stage import validate_run_tag

# Spark config prefix for the connection settings: `url`, `connections`, `user`, `password` and any JDBC option.
SETTINGS_PREFIX = "spark.tillroll.database."

_MAX_LOAD_ATTEMPTS = 3
_JDBC_BATCH_SIZE = "10000"
_SAMPLES_PER_CONNECTION = 100
_JDBC_CATALOG_CLASS = (
    "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
)

# Metadata columns that exist only in staging tables.
_PART = "upload_part"
_ATTEMPT = "upload_attempt"
_ROW_NO = "fetch_row_no"


class StagedUpload(NamedTuple):
    """A staging `table`, its quoted data `columns`, and a `query` that selects each uploaded row exactly once."""

    table: str
    columns: str
    query: str

    def insert_into(self, target_table: str) -> str:
        """Build the SQL statement that inserts the staged rows into the target table."""
        return f"INSERT INTO {target_table} ({self.columns}) {self.query}"


def with_attempt_ids(batch_df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition a batch by upload partition and tag each partition's rows with a random ID per task attempt.

    Uses the JVM's random generator because Spark's random functions are seeded and repeat their values on retry.
    """
    random_id = java_method(lit("java.lang.Math"), lit("random")).cast("double") * 2**53
    partitioned_df = batch_df.repartitionById(num_partitions, _PART).withColumn(
        _ATTEMPT, random_id.cast("long")
    )
    return partitioned_df.withColumn(
        _ATTEMPT, first(_ATTEMPT).over(Window.partitionBy(_PART))
    )


def _build_range_predicates(column: str, bounds: list[int]) -> list[str]:
    inner_ranges = (
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    )
    return [
        f"{column} IS NULL",
        f"{column} < {bounds[0]}",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]


@dataclass(frozen=True)
class Database:
    """A client for the database at a JDBC `url`, limited to `connections` concurrent connections.

    `properties` holds the credentials and any additional JDBC options.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Create a client from the Spark session config."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            raise ValueError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        return cls(spark, url, settings, connections)

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Return the configured database, falling back to an embedded one in local mode if no URL is set."""
        url_missing = spark.conf.get(f"{SETTINGS_PREFIX}url", None) is None
        return (
            cls.embedded(spark)
            if url_missing and folders.is_local(spark)
            else cls.from_settings(spark)
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database in a local session's JVM. It needs no server and is process-private."""
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        location = urlparse(
            folders.qualify_path(spark, folders.new_scratch_path(spark, "database"))
        )
        if location.scheme == "file":
            return cls(spark, f"jdbc:derby:{location.path};create=true")
        return cls(spark, f"jdbc:derby:memory:tillroll_{uuid.uuid4().hex};create=true")

    @property
    def options(self) -> dict[str, str]:
        """The JDBC options applied to every read and write."""
        return {
            "batchsize": _JDBC_BATCH_SIZE,
            "fetchsize": _JDBC_BATCH_SIZE,
            **self.properties,
        }

    def quoted(self, column: str) -> str:
        """Quote a column name for the database's SQL dialect, preserving its case."""
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def id_bounds(self, table: str, column: str) -> list[int]:
        """Compute partition bounds on an integer column, giving one index-friendly range per connection.

        The bounds are quantiles of sampled IDs, so partitions stay balanced even when the IDs have large gaps.
        """
        quoted_column = self.quoted(column)
        num_partitions = self.connections
        stride = self.count(table) // (_SAMPLES_PER_CONNECTION * num_partitions) | 1
        sample_df = self.read(
            f"(SELECT {quoted_column} FROM {table} WHERE MOD({quoted_column}, {stride}) = 0) sampled"
        )
        quantiles = [i / num_partitions for i in range(1, num_partitions)] or [0.0]
        return sorted(
            set(sample_df.agg(percentile_approx(column, quantiles)).first()[0] or [0])
        )

    def id_ranges(self, table: str, column: str) -> list[str]:
        """Build predicates, in the database's SQL dialect, that partition a table by its `id_bounds`."""
        return _build_range_predicates(
            self.quoted(column), self.id_bounds(table, column)
        )

    def read(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table or aliased subquery, in parallel if partition `predicates` are given.

        Numeric and date filters are pushed down. String filters stay in Spark because databases differ on case
        and trailing spaces; wrapping string columns in a no-op expression prevents their pushdown.
        """
        df = self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=self.options
        )
        string_columns = (
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        )
        df = df.withColumns(
            {name: substr(df[f"`{name}`"], lit(1)) for name in string_columns}
        )
        return df.coalesce(self.connections)

    def in_catalog(self, table: str) -> DataFrame:
        """Read a table through Spark's JDBC catalog to enable filter and aggregate pushdown.

        Filter and group only on numeric and date columns; strings would follow the database's collation rules.
        """
        with self.transaction() as statement:
            metadata = statement.getConnection().getMetaData()
            stores_upper = metadata.storesUpperCaseIdentifiers()
            stores_lower = metadata.storesLowerCaseIdentifiers()
        # The catalog quotes identifiers, so they must match the case in which the database stores them.
        normalize_case = (
            str.upper if stores_upper else str.lower if stores_lower else str
        )
        parts = [
            quoted or normalize_case(unquoted)
            for quoted, unquoted in re.findall(r'["`]([^"`]+)["`]|([^.]+)', table)
        ]
        catalog = f"tillroll_{uuid.uuid4().hex}"
        options = {"url": self.url, "pushDownAggregate": "true", **self.options}
        settings = {
            f"spark.sql.catalog.{catalog}.{key}": value
            for key, value in options.items()
        }
        settings[f"spark.sql.catalog.{catalog}"] = _JDBC_CATALOG_CLASS
        try:
            for key, value in settings.items():
                self.spark.conf.set(key, value)
            return self.spark.table(
                ".".join([catalog, *(f"`{part}`" for part in parts)])
            )
        finally:
            for key in settings:
                self.spark.conf.unset(key)

    def read_query(self, query: str, parallel: bool = True) -> DataFrame:
        """Run a query in the database and return its typed result. An invalid query raises immediately.

        The query runs once into a staging table with row numbers, which is then read in equal ranges, one per
        connection. If `parallel` is False, a single connection reads the result and no table is created.
        """
        result_df = self.read(f"({query}) answer")
        if not parallel:
            return result_df
        fields = (StructField(field.name, field.dataType) for field in result_df.schema)
        with self.work_table(
            "answer", StructType([StructField(_ROW_NO, LongType()), *fields])
        ) as staging_table:
            with self.transaction() as statement:
                statement.executeUpdate(
                    f"INSERT INTO {staging_table} SELECT ROW_NUMBER() OVER (), q.* FROM ({query}) q"
                )
            row_count = self.count(staging_table)
            num_partitions = self.connections
            row_ranges = pairwise(
                row_count * i // num_partitions for i in range(num_partitions + 1)
            )
            predicates = [
                f"{self.quoted(_ROW_NO)} BETWEEN {low + 1} AND {high}"
                for low, high in row_ranges
            ]
            return folders.materialise(
                self.read(staging_table, predicates).drop(_ROW_NO), "answer"
            )

    @contextmanager
    def uploaded(self, rows: DataFrame, base_table: str) -> Iterator[StagedUpload]:
        """Upload rows in parallel to a staging table that is dropped on exit.

        Each task commits independently, so a task retried after its commit inserts duplicates. To deduplicate,
        rows are tagged with their partition and attempt IDs, and only one complete attempt per partition is
        selected. Only partitions without a complete attempt are uploaded again.
        """
        partition_expr = (monotonically_increasing_id() % self.connections).cast("int")
        batch_df = folders.materialise(
            rows.withColumn(_PART, partition_expr), "database-batch"
        )
        pending_counts = dict(batch_df.groupBy(_PART).count().collect())
        complete_attempts = []
        group_keys = f"{self.quoted(_PART)}, {self.quoted(_ATTEMPT)}"
        with self.work_table(
            base_table, StructType([*batch_df.schema]).add(_ATTEMPT, LongType())
        ) as staging_table:
            for _ in range(_MAX_LOAD_ATTEMPTS):
                if pending_counts:
                    self._fill(
                        staging_table,
                        batch_df.filter(col(_PART).isin(list(pending_counts))),
                    )
                    staged_counts = self.numbers(
                        f"SELECT {group_keys}, COUNT(*) FROM {staging_table} GROUP BY {group_keys}"
                    )
                    for partition_id, attempt_id, count in staged_counts:
                        if pending_counts.get(partition_id) == count:
                            del pending_counts[partition_id]
                            complete_attempts.append(attempt_id)
            if pending_counts:
                raise IncompleteLoadError(
                    f"{base_table} lacks {sum(pending_counts.values())} rows after {_MAX_LOAD_ATTEMPTS} attempts"
                )
            columns = ", ".join(map(self.quoted, rows.columns))
            attempt_ids = ", ".join(map(str, complete_attempts or [0]))
            yield StagedUpload(
                staging_table,
                columns,
                f"SELECT {columns} FROM {staging_table} WHERE {self.quoted(_ATTEMPT)} IN ({attempt_ids})",
            )

    def _fill(self, staging_table: str, batch_df: DataFrame) -> None:
        with_attempt_ids(batch_df, self.connections).write.jdbc(
            self.url, staging_table, "append", self.options
        )

    def create_table(self, name: str, schema: StructType) -> None:
        """Create a table if it does not exist. For a qualified name, first create the database schema if needed."""
        if db_schema := name.rpartition(".")[0]:
            with self.transaction() as statement:
                result_set = statement.getConnection().getMetaData().getSchemas()
                existing_schemas = set()
                while result_set.next():
                    existing_schemas.add(result_set.getString(1).lower())
                if (
                    db_schema.rpartition(".")[2].strip('"').lower()
                    not in existing_schemas
                ):
                    statement.executeUpdate(f"CREATE SCHEMA {db_schema}")
        create_empty_df(self.spark, schema).write.jdbc(
            self.url, name, "ignore", self.options
        )

    @contextmanager
    def work_table(self, base_table: str, schema: StructType) -> Iterator[str]:
        """Create an empty staging table, yield its name, and drop it on exit."""
        staging_table = f"{base_table}_work_{uuid.uuid4().hex[:12]}"
        self.create_table(staging_table, schema)
        try:
            yield staging_table
        finally:
            with self.transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {staging_table}")

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on any failure."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def numbers(self, query: str) -> list[tuple[int, ...]]:
        """Run a query with a small, all-integer result and collect its rows on the driver."""
        with self.transaction() as statement:
            result_set = statement.executeQuery(query)
            rows = []
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append(
                    tuple(result_set.getLong(index) for index in column_indexes)
                )
            return rows

    def count(self, relation: str) -> int:
        """Count the rows in `relation`, a table name optionally followed by a `WHERE` clause."""
        return self.numbers(f"SELECT COUNT(*) FROM {relation}")[0][0]


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with the same append and read interface as `StoredTable`.

    `name` is a SQL identifier, optionally schema-qualified. Committed load tags are tracked in `<name>_loads`.
    """

    database: Database
    name: str
    schema: StructType
    split_by: str | None = None

    def create(self) -> "DatabaseTable":
        """Create the table with the declared schema if needed. An existing table is validated but not modified."""
        self.database.create_table(self.name, self.schema)
        require_columns(
            self.database.read(self.name), self.schema.names, f"table {self.name}"
        )
        try:
            self.database.read(self._ledger)
        except (PySparkException, Py4JJavaError):
            with self.database.transaction() as statement:
                statement.executeUpdate(
                    f"CREATE TABLE {self._ledger} (tag VARCHAR(200) NOT NULL PRIMARY KEY)"
                )
        return self

    def holds(self, tag: str) -> bool:
        """Return whether a load with this tag has been committed."""
        return (
            self.database.count(f"{self._ledger} WHERE tag = '{validate_run_tag(tag)}'")
            > 0
        )

    def read(self) -> DataFrame:
        """Read all rows using the declared schema. Fails fast if the table is missing or unreadable."""
        self._require_readable()
        predicates = (
            self.database.id_ranges(self.name, self.split_by) if self.split_by else None
        )
        return conform_to_schema(self.database.read(self.name, predicates), self.schema)

    def summarise(self, aggregate_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Push `aggregate_fn` down to each range partition and return partial aggregates for the caller to combine.

        Only the aggregates cross the network. See `Database.in_catalog` for the supported column types.
        """
        self._require_readable()
        predicates = ["true"]
        if self.split_by:
            predicates = _build_range_predicates(
                f"`{self.split_by}`", self.database.id_bounds(self.name, self.split_by)
            )
        table_df = self.database.in_catalog(self.name)
        aggregates_df = reduce(
            DataFrame.union,
            (aggregate_fn(table_df.filter(predicate)) for predicate in predicates),
        )
        return aggregates_df.coalesce(self.database.connections)

    def append(
        self, rows: DataFrame, tag: str, check: Callable[[], object] = lambda: None
    ) -> bool:
        """Append rows atomically. Return False without writing if the tag is already committed.

        The rows are staged first, then a single transaction inserts them into the target and records the tag.
        `check` runs between the two steps and can abort the load by raising.
        """
        if self.holds(tag):
            return False
        with self._uploaded(rows) as upload:
            check()
            with self.database.transaction() as statement:
                statement.executeUpdate(f"INSERT INTO {self._ledger} VALUES ('{tag}')")
                statement.executeUpdate(upload.insert_into(self.name))
        return True

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table's rows in a single transaction, creating the table first if needed."""
        self.database.create_table(self.name, self.schema)
        with self._uploaded(rows) as upload, self.database.transaction() as statement:
            statement.executeUpdate(f"DELETE FROM {self.name}")
            statement.executeUpdate(upload.insert_into(self.name))

    def replace_ids(
        self, ids_df: DataFrame, expected_deletes: int, rows: DataFrame
    ) -> None:
        """Delete the rows matching `ids_df`, a single integer column, and insert `rows` in one transaction.

        Matching is null-safe. If the number of deleted rows differs from `expected_deletes`, another writer has
        modified the table since it was read, and the transaction is rolled back.
        """
        database = self.database
        id_column = self.database.quoted(*ids_df.columns)
        with database.uploaded(ids_df, self.name) as staged_ids, self._uploaded(
            rows
        ) as upload:
            conditions = [
                f"{id_column} IN (SELECT {id_column} FROM {staged_ids.table})"
            ]
            if database.count(f"{staged_ids.table} WHERE {id_column} IS NULL"):
                conditions.append(f"{id_column} IS NULL")
            with database.transaction() as statement:
                # Without an index, the database may scan all staged IDs for every row of the target table.
                statement.executeUpdate(
                    f"CREATE INDEX ids_{uuid.uuid4().hex[:12]} ON {staged_ids.table} ({id_column})"
                )
            with database.transaction() as statement:
                deleted_count = sum(
                    statement.executeLargeUpdate(f"DELETE FROM {self.name} WHERE {c}")
                    for c in conditions
                )
                if deleted_count != expected_deletes:
                    raise ConcurrentWriteError(
                        f"{self.name} has {deleted_count} rows to replace, and had {expected_deletes}"
                    )
                statement.executeUpdate(upload.insert_into(self.name))

    @property
    def _ledger(self) -> str:
        return f"{self.name}_loads"

    def _require_readable(self) -> None:
        try:
            table_df = self.database.read(self.name)
        except (PySparkException, Py4JJavaError) as error:
            raise MissingInputError(
                f"table {self.name} is absent or unreadable"
            ) from error
        check_readable(conform_to_schema(table_df, self.schema, f"table {self.name}"))

    def _uploaded(self, rows: DataFrame) -> AbstractContextManager[StagedUpload]:
        return self.database.uploaded(
            conform_to_schema(rows, self.schema, f"the batch for {self.name}"),
            self.name,
        )
