"""The root folder for all of a job's outputs and state."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.operators.joins import mask_erased_customers
from tillroll.schemas import ID, WAREHOUSE, schema_of
from tillroll.sources import folders
from tillroll.sources.stage import Stage, validate_run_tag
from tillroll.sources.stored_table import StoredTable
from tillroll.sources.tables import table_path

HISTORY = "history"
WAREHOUSE_TABLE = "customer_orders"
_ERASED_CUSTOMERS_TABLE = "erased_customers"


class Workspace:
    """A job's outputs under `folder`. Rerunning a job in the same workspace resumes from the stored state.

    Without a folder, the job is a trial run in a new temporary folder that expires with the shared scratch space.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or folders.new_scratch_path(spark, "workspace")).rstrip(
            "/"
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the named Parquet output."""
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named output and return it, read back from storage."""
        return folders.write_output(df, self.path(name))

    def publish(self, name: str, report_df: DataFrame) -> DataFrame:
        """Checkpoint a small report, then `write` it, so a failed computation leaves the previous report intact."""
        return self.write(name, folders.checkpoint_reliably(report_df))

    def set_aside(self, name: str, run_tag: str, rejected_df: DataFrame) -> None:
        """Quarantine a run's rejected rows under `rejects/<name>`, partitioned by run tag."""
        folder = self.path(f"rejects/{name}/run_tag={validate_run_tag(run_tag)}")
        folders.get_overwrite_writer(rejected_df, folder).parquet(folder)

    def rejects(self, name: str, run_tag: str | None = None) -> DataFrame:
        """Read the rows quarantined under `name` for one run, or for all runs with a `run_tag` column."""
        return self.read(
            f"rejects/{name}/run_tag={validate_run_tag(run_tag)}"
            if run_tag
            else f"rejects/{name}"
        )

    def table(
        self, name: str, schema: StructType, layout: Mapping[str, Column] | None = None
    ) -> StoredTable:
        """Return the named stored table, creating it empty if it does not exist."""
        return StoredTable(self.spark, self.path(name), schema, layout).create()

    def warehouse(
        self, history_in: str | None = None, layout: Mapping[str, Column] | None = None
    ) -> StoredTable:
        """Return the nine-column target table, seeded with `customer_orders` from `history_in` if given.

        The names and signup dates of erased customers are masked on every write.
        """
        target = StoredTable(
            self.spark,
            self.path(WAREHOUSE_TABLE),
            WAREHOUSE,
            layout,
            self._without_erased,
        ).create()
        if history_in is not None:
            target.adopt(table_path(history_in, "customer_orders"), HISTORY)
        return target

    def erased_customers(self) -> StoredTable:
        """Return the table of distinct ids of customers who have requested erasure."""
        return self.table(_ERASED_CUSTOMERS_TABLE, schema_of(customer_id=ID))

    def _without_erased(self, df: DataFrame) -> DataFrame:
        if not folders.exists(self.spark, self.path(_ERASED_CUSTOMERS_TABLE)):
            return df
        return mask_erased_customers(df, self.erased_customers().read())

    def stage(self) -> Stage:
        """Return the workspace's staging area."""
        return Stage(self.spark, self.path("stage"))
