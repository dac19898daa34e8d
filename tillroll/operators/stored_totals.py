"""A per-customer spend table that is updated incrementally without shuffling the stored rows.

The table is bucketed by customer. Each batch is pre-aggregated and only its totals are shuffled to the buckets.
Each task then merges one bucket and writes it back without repartitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tillroll.operators.spend import CUSTOMER
from tillroll.schemas import COUNT, ID, TEXT, TOTAL, schema_of
from tillroll.sources.bucketed import count_buckets, read_bucketed, write_bucketed
from tillroll.sources.workspace import Workspace

# Struct equality is null-safe per field, so an equi-join on this key also matches null ids and names.
_KEY_COLUMN = "customer"
_TOTALS_SCHEMA = schema_of(
    customer=schema_of(customer_id=ID, customer_name=TEXT),
    n_rows=COUNT,
    total_spend=TOTAL,
)


class StoredTotals:
    """A bucketed workspace table of spend totals. The first batch fixes `n_buckets` (default: shuffle partitions)."""

    def __init__(
        self,
        workspace: Workspace,
        name: str = "spend_totals",
        n_buckets: int | None = None,
    ):
        self.spark = workspace.spark
        self._table = workspace.table(name, _TOTALS_SCHEMA)
        self._n_buckets = n_buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )

    def read(self) -> DataFrame:
        """Return `n_rows` and `total_spend` for each `customer_id` and `customer_name`."""
        return self._table.read().select(f"{_KEY_COLUMN}.*", "n_rows", "total_spend")

    def merged_with(self, totals_df: DataFrame) -> DataFrame:
        """Return the stored totals with a batch's totals added, using a bucketed join."""
        batch_df = totals_df.select(
            struct(*CUSTOMER)
            .cast(_TOTALS_SCHEMA[_KEY_COLUMN].dataType)
            .alias(_KEY_COLUMN),
            "n_rows",
            "total_spend",
        )
        if not (current_folders := self._table.load_folders()):
            return batch_df.repartition(self._n_buckets, _KEY_COLUMN)
        stored_df = read_bucketed(
            self.spark, current_folders[0], _TOTALS_SCHEMA, _KEY_COLUMN
        )
        return stored_df.join(
            batch_df.toDF(_KEY_COLUMN, "new_rows", "new_spend"), _KEY_COLUMN, "full"
        ).select(
            _KEY_COLUMN,
            expr("coalesce(n_rows, 0) + coalesce(new_rows, 0)").alias("n_rows"),
            expr("coalesce(total_spend + new_spend, total_spend, new_spend)")
            .cast(TOTAL)
            .alias("total_spend"),
        )

    def add(self, totals_df: DataFrame, tag: str) -> bool:
        """Atomically merge in a batch's totals (one row per customer). Return False if `tag` is already committed."""

        def write_merged(folder: str) -> None:
            current_folders = self._table.load_folders()
            n_buckets = (
                count_buckets(self.spark, current_folders[0])
                if current_folders
                else self._n_buckets
            )
            write_bucketed(self.merged_with(totals_df), folder, _KEY_COLUMN, n_buckets)

        return self._table.replace_files(write_merged, tag)
