"""Spark helpers shared by the operators: document keys, Parquet checkpoints and Arrow batch processing.

A document's key is its `doc_id` plus the hash of its text, so ids may be null or duplicated. Rows with the same key
are treated as one document and get the same result. Documents are ordered by ascending id, with null ids last.
"""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.operators.joins import join_to_aggregate
from tillroll.sources.folders import remove_own_folder, new_scratch_path

KEY_COLUMNS = ("doc_id", "text_hash")
KEY_SCHEMA = "doc_id long, text_hash long"

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Vectorised code uses tens of times its input size in memory, so text is processed in slices of about this size.
SLICE_BYTES = 2**22

MaterializeFn = Callable[[DataFrame, str], DataFrame]

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def _document_key_columns() -> tuple[Column, Column]:
    return col("doc_id").cast("long").alias("doc_id"), xxhash64(
        col("text").cast("string")
    ).alias("text_hash")


def select_keyed_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the document key, the sanitised non-null `text` and any extra columns."""
    return documents.select(
        *_document_key_columns(), sanitize_text().alias("text"), *extra_cols
    )


def place(*tiebreak_cols: str) -> Column:
    """Return a struct sort key that orders by document key, with null ids last, and then by `tiebreak_cols`."""
    return struct(isnull("doc_id").alias("unnumbered"), *KEY_COLUMNS, *tiebreak_cols)


def join_on_document_key(
    documents: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `results_df`, which has one row per key, to the documents. Its non-key columns replace any of the same name."""
    value_cols = [name for name in results_df.columns if name not in KEY_COLUMNS]
    left_df = documents.drop(*value_cols).select(
        struct("*").alias("row"), struct(*_document_key_columns()).alias("key")
    )
    right_df = results_df.select(
        struct(*KEY_COLUMNS).alias("key"), struct(*value_cols).alias("found")
    )
    return join_to_aggregate(left_df, right_df, "key", how).select(
        "row.*", *(col("found")[name].alias(name) for name in value_cols)
    )


def only(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose key is in `keys_df`, unchanged (left semi join)."""
    return join_on_document_key(documents, keys_df.select(*KEY_COLUMNS), "left_semi")


def exclude_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose key is not in `keys_df`, unchanged (left anti join)."""
    return join_on_document_key(documents, keys_df.select(*KEY_COLUMNS), "left_anti")


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to the shared checkpoint directory and read it back. Upstream shuffle files are freed immediately."""
    return _materialize_to_parquet(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def working_space(spark: SparkSession, purpose: str) -> Iterator[MaterializeFn]:
    """Yield a function like `checkpoint_to_parquet` for temporary checkpoints.

    The checkpoints can only be read inside the `with` block, because their directory is deleted on exit.
    """
    scratch_dir = new_scratch_path(spark, purpose)
    try:
        yield lambda df, name: _materialize_to_parquet(df, f"{scratch_dir}/{name}")
    finally:
        remove_own_folder(spark, scratch_dir)


class _CloudpickleWrapper:
    """Serialises the wrapped value with cloudpickle, which broadcast variables do not use by default."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object defined in this package. Its size must not depend on the data."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def ddl_to_arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a DDL string or `StructType` to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _iter_batch_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(batch)], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def map_batch_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str | StructType,
    by: str = "text",
) -> DataFrame:
    """Apply `func` to Arrow batch slices of whole rows, each holding a few megabytes of the `by` column.

    `func` returns a dict of arrays keyed by column name. Output columns it omits are passed through from the input.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_batch_slices(batch, by):
                result = func(batch_slice)
                arrays = {
                    name: result[name] if name in result else batch_slice[name]
                    for name in arrow_schema.names
                }
                yield pa.RecordBatch.from_pydict(arrays, arrow_schema)

    return df.mapInArrow(process_batches, schema)
