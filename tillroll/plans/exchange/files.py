"""Jobs that read, validate and load branch CSV files, and export the warehouse as CSV."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.functions.dates import format_iso_date
from tillroll.functions.numbers import money_text
from tillroll.operators.csv_records import (
    infer_column_types,
    file_checks,
    load_records,
    split_records,
    with_fields,
)
from tillroll.operators.date_formats import with_inferred_dates
from tillroll.operators.joins import warehouse_rows
from tillroll.schemas import DATE_COLUMNS, FILE_COLUMNS
from tillroll.session import run_concurrently
from tillroll.sources.csv_files import read_written_csv, write_csv
from tillroll.sources.database import DatabaseTable
from tillroll.sources.stage import new_run_tag
from tillroll.sources.stored_table import StoredTable
from tillroll.sources.tables import read_history, read_table
from tillroll.sources.workspace import Workspace

_RECORD_TABLES = {"customers": "customer_csv", "orders": "order_csv"}


def _union_sources(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    customers, orders = (
        transform(read_table(spark, data_dir, table), source).select(
            lit(source).alias("source"), "*"
        )
        for source, table in _RECORD_TABLES.items()
    )
    return customers.unionByName(orders)


def read_customer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse non-blank records into the four customer fields and a status, mapping columns by each file's header."""
    records = split_records(read_table(spark, data_dir, "customer_csv")).filter(
        "status <> 'blank'"
    )
    return with_fields(records, FILE_COLUMNS["customers"]).select(
        "row_no", "file_name", "status", *FILE_COLUMNS["customers"]
    )


def check_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for missing required columns and malformed records."""
    return _union_sources(spark, data_dir, file_checks)


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its values, to reveal schema drift between files."""
    return _union_sources(
        spark, data_dir, lambda records, _: infer_column_types(records)
    )


def guess_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's date format from its values and parse its date column accordingly.

    Returns one row per well-formed record: the raw value, the file's format, the matched format and the parsed date.
    """

    def extract_raw_dates(records: DataFrame, source: str) -> DataFrame:
        date_column = DATE_COLUMNS[source]
        parsed = with_fields(
            split_records(records).filter(col("status").isin("ok", "short")),
            [date_column],
        )
        return parsed.select(
            "file_name",
            "row_no",
            lit(date_column).alias("column_name"),
            col(date_column).alias("raw_value"),
        )

    return with_inferred_dates(
        _union_sources(spark, data_dir, extract_raw_dates),
        "raw_value",
        ["source", "file_name"],
    )


def load_branch_records(
    workspace: Workspace,
    customer_records: DataFrame,
    order_records: DataFrame,
    target: StoredTable | DatabaseTable,
    run_tag: str,
) -> None:
    """Clean, join and append CSV records as one batch. Rejects are quarantined with their file name and reason."""
    customers, rejected_customers = load_records(customer_records, "customers")
    orders, rejected_orders = load_records(order_records, "orders")
    run_concurrently(
        workspace.spark,
        lambda: workspace.set_aside("customer_records", run_tag, rejected_customers),
        lambda: workspace.set_aside("order_records", run_tag, rejected_orders),
    )
    target.append(warehouse_rows(orders, customers), run_tag)


def csv_files_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_tag: str | None = None,
) -> DataFrame:
    """Load all branch files into the typed target table, regardless of column order, and return its rows."""
    records = read_table(spark, data_dir, "customer_csv"), read_table(
        spark, data_dir, "order_csv"
    )
    workspace = Workspace(spark, output)
    target = workspace.warehouse()
    load_branch_records(workspace, *records, target, run_tag or new_run_tag())
    return target.read()


def format_warehouse_as_text(warehouse: DataFrame) -> DataFrame:
    """Format dates as ISO strings and amounts to two decimal places, independent of reader or writer options."""
    date_exprs = {
        name: format_iso_date(col(name)) for name in ("signup_date", "order_date")
    }
    return warehouse.withColumns(
        date_exprs
        | {name: money_text(col(name)) for name in ("unit_price", "order_amount")}
    )


def export_warehouse_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the warehouse as CSV with a header, overwriting any previous export, and read it back as strings."""
    export_dir = Workspace(spark, output).path("customer_orders_csv")
    write_csv(format_warehouse_as_text(read_history(spark, data_dir)), export_dir)
    return read_written_csv(spark, export_dir)
