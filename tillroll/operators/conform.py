"""Schema enforcement and fail-fast validation of input sources."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from tillroll.errors import MissingColumnsError


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str = "the input"
) -> None:
    """Raise `MissingColumnsError` unless the DataFrame has all the given columns."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnsError(f"{input_name} lacks {', '.join(missing_columns)}")


def _strict_cast(field: StructField, source_type: DataType) -> Column:
    value = col(field.name)
    converted = value.try_cast(field.dataType)
    is_valid = converted.isNotNull()
    if isinstance(source_type, FractionalType) and isinstance(
        field.dataType, IntegralType
    ):
        is_valid = is_valid & (converted == value)
    error_message = concat(
        lit(f"{field.name} does not fit {field.dataType.simpleString()}: "),
        value.cast("string"),
    )
    return (
        when(value.isNull() | is_valid, converted)
        .otherwise(raise_error(error_message))
        .alias(field.name)
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, input_name: str = "the input"
) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types. Other columns are dropped.

    Extra decimal places round half away from zero. Overflows, non-finite values and fractions in an
    integer column fail the job, whereas a plain cast could truncate them or return null.
    """
    require_columns(df, schema.names, input_name)
    source_types = {field.name: field.dataType for field in df.schema}
    if list(source_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df
    return df.select(
        *(
            (
                f.name
                if source_types[f.name] == f.dataType
                else _strict_cast(f, source_types[f.name])
            )
            for f in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema, in a form the optimizer recognises as empty."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def check_readable(df: DataFrame) -> DataFrame:
    """Read one full row to fail fast on an unreadable source. An empty source passes."""
    df.take(1)
    return df
