"""Incremental load of raw CSV order files, with an audit ledger of every file found by each run.

Spark's file stream source tracks only paths, so it misses overwritten files and never sees empty ones. Instead, each
run lists the folder and compares each file's content fingerprint with the latest ledger entry for that file name.
"""

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    format_string,
    isnull,
    lit,
    pmod,
    regexp_replace,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from tillroll.errors import ReconciliationError
from tillroll.functions.csv_fields import escape_malformed_record, split_header
from tillroll.functions.numbers import coalesce_zero, total
from tillroll.operators.control import (
    ControlTotals,
    ObservedMetrics,
    materialise_with_metrics,
)
from tillroll.operators.csv_records import absent_columns, load_records
from tillroll.operators.joins import last_per_key, warehouse_rows
from tillroll.schemas import COUNT, DAY, ID, TIMESTAMP, TEXT, TOTAL, schema_of
from tillroll.session import run_concurrently
from tillroll.sources import folders
from tillroll.sources.database import DatabaseTable
from tillroll.sources.line_files import uri_to_glob_pattern, list_files, write_lines
from tillroll.sources.record_files import ScannedFiles, scan_files
from tillroll.sources.stage import validate_run_tag, new_run_tag
from tillroll.sources.stored_table import StoredTable
from tillroll.sources.tables import read_table
from tillroll.sources.workspace import Workspace

LEDGER_SCHEMA = schema_of(
    source=TEXT,
    run_no=ID,
    run_tag=TEXT,
    run_on=DAY,
    file_name=TEXT,
    n_bytes=COUNT,
    modified=TIMESTAMP,
    fingerprint=TEXT,
    status=TEXT,
    problem=TEXT,
    n_read=COUNT,
    n_accepted=COUNT,
    n_refused=COUNT,
    n_blank=COUNT,
    rows_loaded=COUNT,
    amount_loaded=TOTAL,
    first_order_date=DAY,
    last_order_date=DAY,
)
_NOT_BLANK_FILTER = "record <> ''"
_COUNT_COLUMNS = ("n_read", "n_accepted", "n_refused", "n_blank", "rows_loaded")


def _summed(stats_df: DataFrame, *keys: str) -> DataFrame:
    return stats_df.groupBy(*keys).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS),
        coalesce_zero(total("amount_loaded")).alias("amount_loaded"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


def _compute_file_stats(
    records_df: DataFrame, accepted: DataFrame, refused: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return per-file record counts, each measured independently, and the rows and amount added to the target."""
    customer_counts_df = customers.groupBy("customer_id").agg(
        count("*").alias("copies")
    )
    order_stats_df = accepted.groupBy("file_name", "customer_id").agg(
        count("*").alias("n_accepted"),
        total("order_amount").alias("amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    stats_df = order_stats_df.join(customer_counts_df, "customer_id", "left").fillna(
        1, ["copies"]
    )
    stats_df = stats_df.selectExpr(
        "*", "n_accepted * copies AS rows_loaded", "amount * copies AS amount_loaded"
    )
    read_counts_df = records_df.selectExpr(
        "file_name", "1 AS n_read", "int(record = '') AS n_blank"
    )
    for counts_df in (
        read_counts_df,
        refused.selectExpr("file_name", "1 AS n_refused"),
    ):
        stats_df = stats_df.unionByName(counts_df, allowMissingColumns=True)
    return _summed(stats_df, "file_name")


@dataclass(frozen=True)
class IncrementalCsvLoad:
    """Cleans the CSV files in `folder`, joins them to the cleaned `customers` and appends them to `target`.

    Files must arrive atomically. A file is loaded in full when its name is new or its content has changed; rows
    from its earlier content are kept. Each file is read in splits and parsed using its own header. Malformed records,
    invalid rows and records from files missing a required column are quarantined under `order_records` without
    failing the load. Several folders can feed one workspace, each with its own `source`.

    Content-based change detection reads every file on every run. If old files accumulate and every change affects
    a file's size or modification time, set `trust_file_times` to skip files for which both match the ledger.
    """

    workspace: Workspace
    folder: str
    customers: DataFrame
    target: StoredTable | DatabaseTable
    guess_dates: bool = False
    source: str = "orders"
    trust_file_times: bool = False

    def ledger(self) -> StoredTable:
        """Return the ledger table, with one row per file per run across all sources.

        `status` is 'new', 'changed' or 'unchanged'. `problem` is null, 'empty', 'broken_header' or
        'absent_column'. Record counts and load totals are 0 for files that were not loaded.
        """
        return self.workspace.table("file_ledger", LEDGER_SCHEMA)

    def catch_up(self, run_on: date | None = None) -> DataFrame:
        """Run one incremental load, dated `run_on` (default: today), and return its ledger entries.

        The entries are staged first, then the target is committed, then the ledger. If the previous run failed
        between the two commits, its staged entries are committed now, even if its files have changed since.
        """
        ledger, tag_prefix = self.ledger(), self._series()
        run_no = 1 + sum(tag.startswith(tag_prefix) for tag in ledger.tags())
        if self.target.create().holds(pending_tag := f"{tag_prefix}{run_no}"):
            ledger.append(
                self.workspace.read(f"{self._progress}/{pending_tag}"), pending_tag
            )
            run_no += 1
        tag = f"{tag_prefix}{run_no}"

        scan, files = self._survey()
        run_metadata = {
            "source": self.source,
            "run_no": run_no,
            "run_tag": tag,
            "run_on": run_on or date.today(),
        }
        files = files.withColumns(
            {name: lit(value) for name, value in run_metadata.items()}
        )
        files, metrics = materialise_with_metrics(
            files, "files", due=expr("count_if(status <> 'unchanged')")
        )
        if metrics["due"]:
            entries_df = self._load(scan, files, tag)
        else:
            zero_totals = dict.fromkeys([*_COUNT_COLUMNS, "amount_loaded"], lit(0))
            null_dates = dict.fromkeys(
                ["first_order_date", "last_order_date"], lit(None).cast(DAY)
            )
            entries_df = files.withColumns(
                zero_totals | null_dates | {"file_name": col("name")}
            )
        ledger.append(entries_df, tag)
        return ledger.read(tag)

    @property
    def _progress(self) -> str:
        return f"progress/csv_{validate_run_tag(self.source)}"

    def _series(self) -> str:
        """Return this inbox's run tag prefix, which is unique across workspaces loading the same database table."""
        spark = self.workspace.spark
        prefix_file = self.workspace.path(f"{self._progress}/series")
        if not folders.exists(spark, prefix_file):
            folders.write_text_if_absent(
                spark, prefix_file, f"{self.source}-{uuid.uuid4().hex[:12]}-"
            )
        return folders.read_text(spark, prefix_file)

    def _survey(self) -> tuple[ScannedFiles, DataFrame]:
        """Scan the folder and compute each file's `fingerprint`, `status` and `problem`."""
        spark = self.workspace.spark
        ledger_df = self.ledger().read().filter(col("source") == self.source)
        last_entry = struct("n_bytes", "modified", "fingerprint", "problem").alias(
            "last"
        )
        ledger_df = ledger_df.select(
            col("file_name").alias("name"), "run_no", last_entry
        )
        files = list_files(spark, self.folder)
        files = files.join(
            last_per_key(ledger_df, "name", order="run_no").drop("run_no"),
            "name",
            "left",
        )
        can_skip = expr(
            "n_bytes <=> last.n_bytes AND modified <=> last.modified"
        ) & lit(self.trust_file_times)
        paths = self.folder
        if self.trust_file_times:
            files = folders.materialise(files, "listing")
            paths = [
                uri_to_glob_pattern(row.file_name)
                for row in files.filter(~can_skip).select("file_name").collect()
            ]
        scan = scan_files(spark, paths)

        column_names = split_header(col("header"))
        problem = (
            when(can_skip, col("last.problem"))
            .when(isnull("header"), "empty")
            .when(column_names.isNull(), "broken_header")
            .when(size(absent_columns(column_names, "orders")) > 0, "absent_column")
        )
        fingerprint = coalesce(
            when(can_skip, col("last.fingerprint")), "fingerprint", lit("0")
        )
        status = "if(last IS NULL, 'new', if(fingerprint = last.fingerprint, 'unchanged', 'changed'))"
        files = files.join(scan.lines.fingerprints(), "file_name", "left").join(
            scan.headers, "file_name", "left"
        )
        files = files.withColumns({"fingerprint": fingerprint, "problem": problem})
        return scan, files.withColumn("status", expr(status)).drop("last", "header")

    def _load(self, scan: ScannedFiles, files: DataFrame, tag: str) -> DataFrame:
        """Append the new and changed files if their record counts reconcile, and return the ledger entries."""
        workspace = self.workspace
        records_df = scan.records().join(
            files.filter("status <> 'unchanged'"), "file_name", "left_semi"
        )
        valid_df, rejected_df = load_records(
            records_df.filter(_NOT_BLANK_FILTER), "orders", self.guess_dates
        )
        accepted_df, _ = run_concurrently(
            workspace.spark,
            lambda: folders.materialise(
                valid_df.drop("row_no", "header", "record"), "accepted"
            ),
            lambda: workspace.set_aside("order_records", tag, rejected_df),
        )
        file_stats_df = _compute_file_stats(
            records_df,
            accepted_df,
            workspace.rejects("order_records", tag),
            self.customers,
        )
        entries_df = files.join(file_stats_df, "file_name", "left").fillna(
            0, [*_COUNT_COLUMNS, "amount_loaded"]
        )
        has_count_mismatch = expr("n_read <> n_accepted + n_refused + n_blank")
        observation = ObservedMetrics(
            entries_df,
            unbalanced=count_if(has_count_mismatch),
            rows=F.sum("rows_loaded"),
        )
        entries_df = workspace.write(
            f"{self._progress}/{tag}",
            observation.rows.withColumn("file_name", col("name")),
        )
        metrics = observation.observed()
        if metrics["unbalanced"]:
            raise ReconciliationError(
                f"the records of {entries_df.filter(has_count_mismatch).first().file_name} do not add up"
            )

        control_totals = ControlTotals(f"rows booked for run {tag}", metrics["rows"])
        batch_df = control_totals.watch(
            warehouse_rows(accepted_df, self.customers), written=count("*")
        )
        self.target.append(batch_df, tag, check=control_totals.balance)
        return entries_df


def _records_to_file_lines(records_df: DataFrame) -> DataFrame:
    """Convert a table of records to file lines, each with its `file_name` and a filesystem-safe `name`.

    A physical file has one header, so records with the same `file_name` but different headers go to separate files.
    """
    sanitised_stem = substring(
        regexp_replace("file_name", r"(?i)\.csv\z|[^\w-]", ""), 1, 80
    )
    safe_name = format_string(
        "%016x-%s.csv", xxhash64("file_name", "header"), sanitised_stem
    )
    named_df = records_df.withColumn("name", safe_name)
    headers_df = named_df.select("name", "file_name", "header").distinct()
    header_lines_df = headers_df.select(
        "name",
        "file_name",
        lit(None).cast(ID),
        escape_malformed_record(col("header"), split_header),
    )
    data_lines_df = named_df.select(
        "name", "file_name", "row_no", escape_malformed_record(col("record"))
    )
    return header_lines_df.union(data_lines_df).toDF(
        "name", "file_name", "line_no", "text"
    )


def load_csv_inbox(
    spark: SparkSession, data_dir: str, output: str | None = None, arrivals: int = 2
) -> DataFrame:
    """Incrementally load the branch and partner order files, each exactly once, and return per-file statistics.

    The CSV files arrive in `arrivals` batches, with one run per batch. Date formats are inferred only for partners.
    """
    workspace = Workspace(spark, output)
    customers, rejected_df = load_records(
        read_table(spark, data_dir, "customer_csv").filter(_NOT_BLANK_FILTER),
        "customers",
    )
    customers, _ = run_concurrently(
        spark,
        lambda: workspace.write("clean/customers", customers),
        lambda: workspace.set_aside("customer_records", new_run_tag(), rejected_df),
    )

    def load_source(source: str, table: str, guess_dates: bool) -> DataFrame:
        folder = workspace.path(f"inbox/{source}")
        lines_df = _records_to_file_lines(read_table(spark, data_dir, table))
        folders.make_folder(spark, folder)
        job = IncrementalCsvLoad(
            workspace, folder, customers, workspace.warehouse(), guess_dates, source
        )
        pending_df = lines_df.join(list_files(spark, folder), "name", "left_anti")
        for batch_index in range(arrivals):
            write_lines(
                pending_df.filter(pmod(xxhash64("name"), lit(arrivals)) == batch_index),
                folder,
            )
            job.catch_up()
        entries_df = (
            job.ledger()
            .read()
            .filter(col("source") == source)
            .withColumnRenamed("file_name", "name")
        )
        return entries_df.join(
            lines_df.filter("line_no IS NULL").select("name", "file_name"), "name"
        )

    all_entries_df = load_source("orders", "order_csv", False).union(
        load_source("partners", "partner_csv", True)
    )
    return _summed(all_entries_df, "source", "file_name").drop("n_read", "n_blank")
