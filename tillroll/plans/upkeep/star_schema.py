"""Star schema for the warehouse: customer and item dimensions, and a fact table referencing them by surrogate key."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from tillroll.operators.ranking import with_running_totals
from tillroll.schemas import ID, WAREHOUSE, schema_of
from tillroll.session import run_concurrently
from tillroll.sources.folders import materialise
from tillroll.sources.tables import read_history
from tillroll.sources.workspace import Workspace

DIMENSIONS = {
    "customer_key": ("customer_id", "customer_name", "signup_date"),
    "item_key": ("item",),
}
_FACT_COLUMNS = ("order_id", "order_date", "quantity", "unit_price", "order_amount")


def _build_schema(keys: Iterable[str], columns: Iterable[str]) -> StructType:
    return StructType(
        [*schema_of(**dict.fromkeys(keys, ID)), *(WAREHOUSE[name] for name in columns)]
    )


class StarSchema:
    """Append-only fact table and two dimension tables. A dimension has one row per distinct value, including nulls.

    Surrogate keys are consecutive from 1 and never change. A batch's new dimension rows are committed before its
    facts, so facts are never orphaned, and a retry with the same tag completes the remaining writes.
    """

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self.dimensions = {
            key: workspace.table(
                f"star/{key.removesuffix('_key')}s", _build_schema([key], columns)
            )
            for key, columns in DIMENSIONS.items()
        }
        self.facts = workspace.table(
            "star/facts", _build_schema(DIMENSIONS, _FACT_COLUMNS)
        )

    def add(self, df: DataFrame, tag: str) -> None:
        """Append a batch of warehouse rows, keeping duplicates."""
        if self.facts.holds(tag):
            return
        run_concurrently(
            self.spark, *(partial(self._extend, key, df, tag) for key in DIMENSIONS)
        )
        for key, columns in DIMENSIONS.items():
            df = (
                df.withColumn("entry", struct(*columns))
                .join(self._entries(key), "entry")
                .drop("entry")
            )
        self.facts.append(df, tag)

    def flat(self) -> DataFrame:
        """Join the facts to both dimensions. Facts are read first so a concurrent load cannot leave keys unmatched."""
        df = self.facts.read()
        for key, dimension in self.dimensions.items():
            df = df.join(dimension.read(), key)
        return df.select(*DIMENSIONS, *WAREHOUSE.names)

    def _entries(self, key: str) -> DataFrame:
        return (
            self.dimensions[key]
            .read()
            .select(key, struct(*DIMENSIONS[key]).alias("entry"))
        )

    def _extend(self, key: str, df: DataFrame, tag: str) -> None:
        existing_df = self._entries(key)
        incoming_df = (
            df.select(*DIMENSIONS[key]).distinct().select(struct("*").alias("entry"))
        )
        new_df = materialise(
            incoming_df.join(existing_df, "entry", "left_anti"), "new-entries"
        )
        numbered_df = with_running_totals(new_df, [col("entry")], {key: lit(1)})
        self.dimensions[key].append(
            numbered_df.select((col(key) + existing_df.count()).alias(key), "entry.*"),
            tag,
        )


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_batch_from: date = date(2024, 7, 1),
) -> DataFrame:
    """Load the warehouse into a star schema in two batches split by order date, and return the denormalised rows."""
    star = StarSchema(Workspace(spark, output))
    history = read_history(spark, data_dir)
    in_first_batch = coalesce(col("order_date") < second_batch_from, lit(False))
    star.add(history.filter(in_first_batch), f"before-{second_batch_from}")
    star.add(history.filter(~in_first_batch), f"from-{second_batch_from}")
    return star.flat()
