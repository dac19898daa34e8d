"""Read and write CSV files with a header in the standard dialect: UTF-8, comma-delimited, quotes escaped by doubling.

External files are parsed with a single grammar (`functions.csv_fields`) and read in splits, regardless of size.
"""

import dataclasses
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, explode, expr, get, size

from tillroll.errors import MissingColumnsError, MissingInputError
from tillroll.functions.csv_fields import split_raw_fields, split_header, unquoted
from tillroll.operators.cleaning import nullify_missing_values
from tillroll.operators.csv_records import absent_columns
from tillroll.operators.date_formats import normalise_dates_by_dominant_format
from tillroll.schemas import CSV_RECORDS, DATE_COLUMNS, FILE_COLUMNS
from tillroll.session import cached_expressions
from tillroll.sources import folders
from tillroll.sources.record_files import scan_files

# By default, Spark escapes with a backslash and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}

# Keep each output file small enough for a single task to read.
_RECORDS_PER_FILE = 2_000_000


class CsvReadResult(NamedTuple):
    """Parsed `rows` as string columns, and the raw `skipped` records with their file name and `reason`.

    `n_records` is the expected total of the two, counted from the files' lines.
    """

    rows: DataFrame
    skipped: DataFrame
    n_records: int

    @property
    def refused(self) -> DataFrame:
        """The rejected records: those skipped for a reason other than being blank."""
        return self.skipped.filter("reason <> 'blank'")


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame as CSV, overwriting any previous output. Nulls and empty strings both become empty fields."""
    folders.get_overwrite_writer(df, folder).options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(folder)


def read_written_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_csv` as string columns, preserving every character."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # With this option's default value, the parser drops NUL characters from quoted fields.
    return reader.option("charToEscapeQuoteEscaping", '"').csv(folder)


@cached_expressions
def _build_parse_expressions(
    source: str,
) -> tuple[dict[str, Column], list[Column], dict[str, Column]]:
    """Build the expressions evaluated per header, per record and per selected field."""
    header_names = split_header(col("header"))
    columns = FILE_COLUMNS[source]
    header_exprs = {
        "absent": absent_columns(header_names, source),
        "n_names": size(header_names),
        **{
            f"{name}_at": (array_position(header_names, name) - 1).cast("int")
            for name in columns
        },
    }
    # Wrapping the split in a generator (explode) stops filters on `reason` from splitting each record again.
    reason_sql = "CASE WHEN record = '' THEN 'blank' WHEN fields IS NULL OR size(fields) > n_names THEN 'malformed' END"
    record_exprs = [
        explode(array(split_raw_fields(col("record")))).alias("fields"),
        expr(reason_sql).alias("reason"),
    ]
    return (
        header_exprs,
        record_exprs,
        {name: unquoted(get("fields", col(f"{name}_at"))) for name in columns},
    )


def read_csv(
    spark: SparkSession,
    path: str,
    source: str,
    guess_dates: bool = False,
    strict: bool = False,
) -> CsvReadResult:
    """Read 'customers' or 'orders' CSV files, mapping each to the source's columns by its own header names.

    Short records are padded with nulls and blank ones are skipped. A record with too many fields, or a line with a
    stray or unclosed quote, is rejected as 'malformed' without affecting other records; with `strict`, such a quote
    fails the read. A missing file or required column always fails the read. With `guess_dates`, the date format is
    inferred per file; see `normalise_dates_by_dominant_format`.
    """
    scan = scan_files(spark, path)
    if strict:
        scan.require_sound()
    if not scan.lines.totals["files"]:
        raise MissingInputError(f"there is no CSV file at {path}")
    header_exprs, (fields, reason), field_exprs = _build_parse_expressions(source)
    headers = scan.headers.withColumns(header_exprs)
    if (
        invalid_header := headers.filter("size(absent) > 0")
        .select("file_name", "absent")
        .orderBy("file_name")
        .first()
    ):
        raise MissingColumnsError(
            f"{invalid_header.file_name} lacks {', '.join(invalid_header.absent)}"
        )

    classified_df = (
        dataclasses.replace(scan, headers=headers)
        .records()
        .select("*", fields)
        .select("*", reason)
    )
    valid_df = classified_df.filter("reason IS NULL").select(
        "file_name", *(value.alias(name) for name, value in field_exprs.items())
    )
    valid_df = nullify_missing_values(valid_df, field_exprs)
    if guess_dates:
        valid_df = normalise_dates_by_dominant_format(valid_df, DATE_COLUMNS[source])
    skipped_df = classified_df.filter("reason IS NOT NULL").select(
        *CSV_RECORDS.names, "reason"
    )
    return CsvReadResult(valid_df.drop("file_name"), skipped_df, scan.n_records)
