"""Read CSV files of any size as one row per record, handling multiline fields and malformed quotes.

The parsing rule is sequential: starting at the first unread line, take the fewest lines that form a record with
valid, balanced quotes. If no such record exists, mark that line as malformed and continue with the next one.

The implementation applies this rule in parallel. Inside a quoted field, most lines leave the field open. The rest
are boundary lines (flagged `stops`), which either end the record or invalidate it. A line that opens a field has an
odd number of quotes, so it is also a boundary line. Its record is therefore valid if and only if the next boundary
line closes it, at any distance. Quote state is propagated over boundary lines only, first within each split and then
across splits. Only the lines of multiline records need to be reassembled; all other lines pass straight through.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    lag,
    lit,
    max_by,
    xxhash64,
)

from tillroll.errors import MalformedFileError
from tillroll.functions.csv_fields import ends_inside_quotes, is_valid_record
from tillroll.operators.control import materialise_with_metrics
from tillroll.operators.joins import broadcast_if_small
from tillroll.schemas import CSV_RECORDS
from tillroll.session import cached_expressions
from tillroll.sources.line_files import Lines, Paths, read_lines, strip_line_breaks

MAX_BROADCAST_HEADER_BYTES = 2**26

_QUOTE_STATE_COLUMNS = ("if_outside", "if_inside")


@cached_expressions
def _build_quote_flags() -> dict[str, Column]:
    """Build the flags that describe each line's quoting.

    `whole`: the line is a complete record. `opens`: it leaves a quoted field open. For a line that starts inside a
    quoted field, `closes`: it completes the record, and `stops`: it either completes or invalidates the record.
    """
    has_quote = col("text").contains('"')
    line = strip_line_breaks(col("text"))
    continuation_line = concat(lit('"'), line)
    return {
        "whole": ~has_quote | is_valid_record(line),
        "opens": has_quote & ends_inside_quotes(line),
        "closes": has_quote & is_valid_record(continuation_line),
        "stops": has_quote & ~ends_inside_quotes(continuation_line),
    }


def _accumulate_quote_state(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's quote state transition with the cumulative transition over the window.

    `if_outside` and `if_inside` give the end state for each start state, where 1 means inside quotes. A transition
    preserves, toggles or resets the state, so only the toggles since the last reset matter.
    """
    flip_counts_df = steps.withColumn(
        "flips", expr("count_if(if_outside > if_inside)").over(window)
    )
    last_reset = expr(
        "last(if(if_outside = if_inside, if_outside - flips, NULL), true)"
    ).over(window)
    states = {
        name: expr(f"pmod(coalesce(settled, {start_state}) + flips, 2)")
        for start_state, name in enumerate(_QUOTE_STATE_COLUMNS)
    }
    return flip_counts_df.withColumn("settled", last_reset).withColumns(states)


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Return `file`, `line_no` and `begun` (the record's first line number) for each line of a multiline record."""
    boundaries_df = lines.filter("stops").selectExpr(
        "file",
        "split",
        "line_no",
        "closes",
        "int(opens) AS if_outside",
        "int(opens AND NOT closes) AS if_inside",
    )
    split_window = Window.partitionBy("file", "split").orderBy("line_no")
    boundaries_df = _accumulate_quote_state(boundaries_df, split_window).withColumns(
        {
            "previous": lag("line_no").over(split_window),
            **{
                f"open_{name}": lag(name, default=start_state).over(split_window)
                for start_state, name in enumerate(_QUOTE_STATE_COLUMNS)
            },
        }
    )
    file_window = Window.partitionBy("file").orderBy("split")
    end_states = (max_by(name, "line_no").alias(name) for name in _QUOTE_STATE_COLUMNS)
    splits_df = _accumulate_quote_state(
        boundaries_df.groupBy("file", "split").agg(
            F.max("line_no").alias("last"), *end_states
        ),
        file_window,
    ).select(
        "file",
        "split",
        lag("if_outside", default=0).over(file_window).alias("entered"),
        lag("last").over(file_window).alias("carried"),
    )
    record_ends_df = boundaries_df.filter("closes").join(splits_df, ["file", "split"])
    record_ends_df = record_ends_df.filter(
        "if(entered = 1, open_if_inside, open_if_outside) = 1"
    )
    spans_df = record_ends_df.selectExpr(
        "file", "coalesce(previous, carried) AS begun", "line_no AS ended"
    )
    return spans_df.selectExpr(
        "file", "explode(sequence(begun, ended)) AS line_no", "begun"
    )


@dataclass(frozen=True)
class ScannedFiles:
    """CSV files split into raw records, with each of their `lines` belonging to exactly one record.

    `pieces` has each record's `file_name`, first `line_no`, `n_lines`, and raw `record` text without the final line
    ending. Its `status` is 'ok', 'blank' or 'damaged'; a damaged record's `reason` is 'unclosed_quote' or
    'stray_quote'. `headers` has each file's first record as `header`, and `n_records` counts the remaining records.
    """

    lines: Lines
    pieces: DataFrame
    headers: DataFrame
    n_records: int

    def records(self) -> DataFrame:
        """Return the non-header records as `row_no` (first line number), `file_name`, `header` and `record`.

        Any additional columns in `headers` are included.
        """
        data_df = self.pieces.filter("line_no > 1").withColumnRenamed(
            "line_no", "row_no"
        )
        return data_df.join(self.headers, "file_name").select(
            *CSV_RECORDS.names, *self.headers.columns[2:]
        )

    def require_sound(self) -> None:
        """Raise `MalformedFileError` for the first malformed line, if any."""
        malformed_df = self.pieces.filter("status = 'damaged'").select(
            "file_name", "line_no", "reason"
        )
        if first_error := malformed_df.orderBy("file_name", "line_no").first():
            raise MalformedFileError(
                f"{first_error.file_name}, line {first_error.line_no}: {first_error.reason.replace('_', ' ')}"
            )


def scan_files(spark: SparkSession, path: Paths) -> ScannedFiles:
    """Split the files at a path into records. Lines may end with LF, CRLF or CR. Empty files yield no records."""
    source_lines = read_lines(spark, path, **_build_quote_flags())
    error_reason = expr(
        "CASE WHEN opens THEN 'unclosed_quote' WHEN NOT whole THEN 'stray_quote' END"
    )
    lines_df = source_lines.rows.withColumns(
        {"file": xxhash64("file_name"), "reason": error_reason}
    )
    if source_lines.totals["opens"] and source_lines.totals["closes"]:
        metric_exprs = {
            "lines": count("*"),
            "continued": expr("count_if(line_no > begun)"),
        }
        multiline_df, multiline_metrics = materialise_with_metrics(
            _find_multiline_record_lines(lines_df), "long-records", **metric_exprs
        )
        lines_df = lines_df.join(
            broadcast_if_small(multiline_df, multiline_metrics["lines"]),
            ["file", "line_no"],
            "left",
        )
    else:
        lines_df = lines_df.withColumn("begun", lit(None).cast("long"))
        multiline_metrics = {"continued": 0}

    # Materialise headers together with the multiline records, so that neither requires rescanning all lines.
    is_multiline_or_header = expr("begun IS NOT NULL OR line_no = 1")
    assembled_df = lines_df.filter(is_multiline_or_header).groupBy(
        "file_name", coalesce("begun", "line_no").alias("line_no")
    )
    assembled_df = assembled_df.agg(
        count("*").alias("n_lines"),
        expr(
            r"btrim(array_join(sort_array(collect_list(struct(line_no, text))).text, ''), '\r\n') AS record"
        ),
        expr("max(if(begun IS NULL, reason, NULL)) AS reason"),
    )
    header_bytes = expr(
        "sum(if(line_no = 1, octet_length(file_name) + octet_length(record), 0))"
    )
    assembled_df, size_metrics = materialise_with_metrics(
        assembled_df, "gathered-records", headers=header_bytes
    )
    headers_df = assembled_df.filter("line_no = 1").selectExpr(
        "file_name", "record AS header"
    )
    if size_metrics["headers"] <= MAX_BROADCAST_HEADER_BYTES:
        headers_df = broadcast(headers_df)

    single_line_df = lines_df.filter(~is_multiline_or_header).select(
        "file_name", "line_no", lit(1), strip_line_breaks(col("text")), "reason"
    )
    status = expr(
        "CASE WHEN reason IS NOT NULL THEN 'damaged' WHEN record = '' THEN 'blank' ELSE 'ok' END"
    )
    record_count = (
        source_lines.totals["lines"]
        - multiline_metrics["continued"]
        - source_lines.totals["files"]
    )
    return ScannedFiles(
        source_lines,
        assembled_df.union(single_line_df).withColumn("status", status),
        headers_df,
        record_count,
    )


def read_records(spark: SparkSession, path: Paths) -> DataFrame:
    """Read CSV files as `row_no`, `file_name`, `header` and `record`, keeping malformed lines as their own records."""
    return scan_files(spark, path).records()
