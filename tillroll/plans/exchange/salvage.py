"""Repair malformed CSV files by quarantining lines with an unclosed or stray quote and keeping all valid records."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    format_string,
    lit,
    regexp_replace,
    when,
)

from tillroll.operators.control import ControlTotals
from tillroll.session import run_concurrently
from tillroll.sources import folders
from tillroll.sources.line_files import list_files, write_lines
from tillroll.sources.record_files import scan_files

REPAIRED, DAMAGED = "repaired", "damaged"


def _build_repaired_lines(
    kept: DataFrame, headers: DataFrame, part_lines: int
) -> DataFrame:
    """Build the lines of the repaired files. Parts after the first get a numbered file name and repeat the header."""
    part_no = expr(f"(line_no - 1) div {part_lines}")
    part_name = regexp_replace(
        "name",
        lit(r"(?s)\A(.*?)(\.[^./]*)?\z"),
        format_string("$1.part-%05d$2", part_no),
    )
    file_name = when(part_no == 0, col("name")).otherwise(part_name).alias("name")
    # A repeated header shares the line number of its part's first line, so double the numbers to sort it first.
    lines = kept.withColumn("order", 2 * col("line_no")).select(
        file_name, "order", "record"
    )
    header_lines = headers.select(file_name, 2 * col("line_no") - 1, "record")
    return lines.union(header_lines).toDF("name", "line_no", "text")


def salvage(
    spark: SparkSession,
    folder: str,
    output: str,
    strict: bool = False,
    part_lines: int = 2_000_000,
) -> DataFrame:
    """Write a repaired copy of each CSV file in `folder` to `<output>/repaired`, leaving the originals unchanged.

    Each copy contains the file's valid records in order, with LF line endings. To avoid writing a huge file in a
    single task, it is split every `part_lines` input lines into part files such as `orders.part-00001.csv`.
    Malformed lines go to the Parquet table `<output>/damaged`, with their file name, line number and reason.

    Output is published only after line counts reconcile, and a previous repair is never overwritten. With `strict`,
    any malformed line fails the job instead. Returns the `pieces` of `scan_files`, with names relative to `folder`.
    """
    if f"{folders.qualify_path(spark, output)}/".startswith(
        f"{folders.qualify_path(spark, folder)}/"
    ):
        raise ValueError(f"the repaired copies must not lie within {folder}")
    if any(folders.exists(spark, f"{output}/{name}") for name in (REPAIRED, DAMAGED)):
        raise FileExistsError(f"{output} holds an earlier repair")
    files = folders.materialise(list_files(spark, folder), "files")
    scan = scan_files(spark, folder)
    if strict:
        scan.require_sound()

    records = scan.pieces.join(files.select("file_name", "name"), "file_name")
    result = records.selectExpr(
        "name AS file_name", "line_no", "n_lines", "status", "record", "reason"
    )
    valid_records = records.filter("status = 'ok'")
    extra_parts = valid_records.filter(col("line_no") > part_lines)
    extra_parts = extra_parts.selectExpr(
        "name", f"line_no - (line_no - 1) % {part_lines} AS line_no"
    ).distinct()
    headers = extra_parts.join(
        valid_records.filter("line_no = 1").select("name", "record"), "name"
    )

    totals = ControlTotals(f"lines of {folder}", scan.lines.totals["lines"])
    observed_valid = totals.watch(valid_records, kept=F.sum("n_lines"))
    status_counts = {
        status: count_if(col("status") == status) for status in ("blank", "damaged")
    }
    malformed = totals.watch(result.filter("status <> 'ok'"), **status_counts).filter(
        "status = 'damaged'"
    )
    temp_dir = f"{output}/_draft-{uuid.uuid4().hex}"
    try:
        written_files, _ = run_concurrently(
            spark,
            lambda: write_lines(
                _build_repaired_lines(observed_valid, headers, part_lines),
                f"{temp_dir}/{REPAIRED}",
            ),
            lambda: malformed.select(
                "file_name", "line_no", "reason", "record"
            ).write.parquet(f"{temp_dir}/{DAMAGED}"),
        )
        for name in {
            row.name for row in files.select("name").collect()
        } - written_files:
            folders.write_text_if_absent(spark, f"{temp_dir}/{REPAIRED}/{name}", "")
        totals.balance()
        for name in (DAMAGED, REPAIRED):
            folders.publish(spark, f"{temp_dir}/{name}", f"{output}/{name}")
    finally:
        folders.remove_own_folder(spark, temp_dir)
    return result
