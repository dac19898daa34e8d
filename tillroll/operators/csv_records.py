"""Parse branch shops' CSV files, stored as one row per record: `row_no`, `file_name`, `header` and `record`.

Each record is parsed against its own header without a shuffle, so files may have different
columns and a very large file is distributed across tasks like any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from tillroll.functions.csv_fields import get_field_by_name, split_header, split_record
from tillroll.functions.numbers import is_number, parse_integer
from tillroll.functions.text import is_missing, null_if_missing
from tillroll.operators.cleaning import FAULTS, check_customers, check_orders
from tillroll.operators.date_formats import normalise_dates_by_dominant_format
from tillroll.schemas import CSV_RECORDS, DATE_COLUMNS, FILE_COLUMNS, REQUIRED_COLUMNS
from tillroll.session import cached_expressions

_VALIDATORS = {"customers": check_customers, "orders": check_orders}


@cached_expressions
def _split_and_status_columns() -> tuple[dict[str, Column], Column]:
    header_names = col("names")
    fields = col("fields")
    status = (
        when(col("record") == "", "blank")
        .when(
            header_names.isNull()
            | fields.isNull()
            | (size(fields) > size(header_names)),
            "malformed",
        )
        .when(size(fields) < size(header_names), "short")
        .otherwise("ok")
    )
    # The generator (explode) blocks predicate pushdown, so later filters on status don't split each record again.
    return {
        "names": split_header(col("header")),
        "fields": split_record(col("record")),
    }, explode(array(status))


def split_records(records: DataFrame) -> DataFrame:
    """Add the header's `names`, the record's `fields` and a `status`: 'blank', 'malformed', 'short' or 'ok'."""
    split_columns, status = _split_and_status_columns()
    return records.withColumns(split_columns).withColumn("status", status)


def with_fields(split_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the given fields as string columns; null if the value is missing or absent, or the record is malformed."""
    well_formed_fields = when(col("status") != "malformed", col("fields"))
    extracted = split_df.withColumns(
        {
            name: get_field_by_name(col("names"), well_formed_fields, name)
            for name in columns
        }
    )
    return extracted.withColumns({name: null_if_missing(col(name)) for name in columns})


def absent_columns(header_names: Column, source: str) -> Column:
    """Return the source's required columns that are not in the header."""
    return array_except(
        lit(list(REQUIRED_COLUMNS[source])), coalesce(header_names, array())
    )


def file_checks(records: DataFrame, source: str) -> DataFrame:
    """Return total, malformed and short record counts, absent and extra columns, and `readable` per file and header."""
    status = col("status")
    file_stats = (
        split_records(records)
        .groupBy("file_name", "header")
        .agg(
            count_if(status != "blank").alias("n_records"),
            count_if(status == "malformed").alias("n_malformed"),
            count_if(status == "short").alias("n_short"),
        )
    )
    header_names = coalesce(split_header(col("header")), array())
    absent = absent_columns(header_names, source)
    extra = array_except(header_names, lit(list(FILE_COLUMNS[source])))
    return file_stats.withColumns(
        {
            "absent_columns": array_join(sort_array(absent), ","),
            "extra_columns": array_join(sort_array(extra), ","),
            "readable": (size(absent) == 0) & (col("n_malformed") == 0),
        }
    )


def infer_types(values: DataFrame, *group_columns: str) -> DataFrame:
    """Infer the narrowest type that fits every string `value` in each group, with total and missing counts.

    A missing value widens an integer column to 'double', as in data frames without nullable integers.
    """
    value = col("value")
    types = ("bigint", "double", "string")
    type_index = (
        when(parse_integer(value).isNotNull(), 0)
        .when(is_missing(value) | is_number(value), 1)
        .otherwise(2)
    )
    return values.groupBy(*group_columns).agg(
        count("*").alias("n_values"),
        count_if(is_missing(value)).alias("n_missing"),
        lit(list(types))[F.max(type_index)].alias("inferred_type"),
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the type of each column in each file from all of its well-formed records."""
    well_formed = split_records(records).filter(col("status").isin("ok", "short"))
    exploded = well_formed.select(
        "file_name",
        "names",
        "fields",
        explode(array_distinct("names")).alias("column_name"),
    )
    values = exploded.withColumn(
        "value", get_field_by_name(col("names"), col("fields"), col("column_name"))
    )
    return infer_types(values, "file_name", "column_name")


def cast_to_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns to the types inferred from all their values, converting missing values to null.

    Inference ignores missing values, so an id column with a missing id is not widened to double and stays exact.
    """
    values = df.unpivot([], df.columns, "column_name", "value").filter(
        ~is_missing(col("value"))
    )
    types = {
        row.column_name: row.inferred_type
        for row in infer_types(values, "column_name").collect()
    }
    return df.select(
        *(
            null_if_missing(df[name]).cast(types.get(name, "string")).alias(name)
            for name in df.columns
        )
    )


def with_rejection_reason(records: DataFrame, source: str) -> DataFrame:
    """Split records and add a rejection `reason`: 'blank', 'malformed', 'absent_column', or null if accepted."""
    rejection_reason = when(
        col("status").isin("blank", "malformed"), col("status")
    ).when(size(absent_columns(col("names"), source)) > 0, "absent_column")
    return split_records(records).withColumn("reason", rejection_reason)


def load_records(
    records: DataFrame, source: str, guess_dates: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return a source's cleaned rows, and its rejected records, unchanged, with their `reason`.

    With `guess_dates`, the date format is inferred per file; see `normalise_dates_by_dominant_format`.
    """
    split_df = with_rejection_reason(records, source)
    columns = REQUIRED_COLUMNS[source]
    extracted = with_fields(split_df, columns).select(
        *CSV_RECORDS.names, "reason", *columns
    )
    if guess_dates:
        extracted = normalise_dates_by_dominant_format(extracted, DATE_COLUMNS[source])
    validated = _VALIDATORS[source](extracted.filter("reason IS NULL").drop("reason"))
    error_summary = array_join(
        transform(
            FAULTS, lambda error: concat_ws(": ", error["column_name"], error["reason"])
        ),
        ", ",
    )
    rejected = split_df.filter("reason IS NOT NULL").select(
        *CSV_RECORDS.names, "reason"
    )
    return validated.good, rejected.unionByName(
        validated.bad.select(*CSV_RECORDS.names, error_summary.alias("reason"))
    )
