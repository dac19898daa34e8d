"""Command-line interface. Run `python -m tillroll --help` for usage."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillroll.operators.cleaning import check_customers
from tillroll.operators.spend import top_customers
from tillroll.operators.synthetic import create_default_word_lists
from tillroll.plans.catalogue import discover_jobs
from tillroll.plans.exchange.databases import (
    publish_period_report,
    sync_table,
    warehouse_in,
)
from tillroll.plans.exchange.files import load_branch_records
from tillroll.plans.exchange.salvage import salvage
from tillroll.plans.loading.daily import REPORT, DailyRun, load_daily_files
from tillroll.plans.samples.generators import write_input_files
from tillroll.plans.upkeep.housekeeping import (
    MAX_ROWS_PER_FILE,
    compact,
    erase,
    withdraw,
)
from tillroll.schemas import WAREHOUSE
from tillroll.session import session_builder
from tillroll.sources.csv_files import read_csv
from tillroll.sources.database import Database, DatabaseTable
from tillroll.sources.record_files import read_records
from tillroll.sources.stage import new_run_tag
from tillroll.sources.stored_table import StoredTable
from tillroll.sources.workspace import WAREHOUSE_TABLE, Workspace
from tillroll.streaming.csv_inbox import IncrementalCsvLoad


def _get_target_table(
    workspace: Workspace, args: argparse.Namespace
) -> StoredTable | DatabaseTable:
    if args.table is None:
        return workspace.warehouse()
    return warehouse_in(Database.from_settings(workspace.spark), args.table).create()


def _cmd_generate(spark: SparkSession, args: argparse.Namespace) -> None:
    words_df = (
        spark.read.parquet(args.words)
        if args.words
        else create_default_word_lists(spark)
    )
    write_input_files(
        words_df, args.customers, args.orders, args.seed, args.today, args.out
    )
    print(f"wrote {args.out}/customers and {args.out}/orders")


def _cmd_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = Workspace(spark, args.workspace)
    run_tag = args.run_tag or new_run_tag()
    print(f"run {run_tag}")
    target = _get_target_table(workspace, args)
    report_df = load_daily_files(
        workspace,
        args.customers,
        args.orders,
        target,
        run_tag,
        args.guess_dates,
        args.strict,
    )
    report_df.show(truncate=60)


def _cmd_resume(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = Workspace(spark, args.workspace)
    DailyRun(workspace, _get_target_table(workspace, args), args.run_tag).finish().show(
        truncate=60
    )


def _cmd_catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = Workspace(spark, args.workspace)
    csv_result = read_csv(spark, args.customers, "customers", args.guess_dates)
    run_tag = new_run_tag()
    customers = check_customers(csv_result.rows)
    workspace.set_aside("customer_records", run_tag, csv_result.refused)
    workspace.set_aside("customers", run_tag, customers.bad)
    options = {
        "guess_dates": args.guess_dates,
        "trust_file_times": args.trust_file_times,
    }
    load_log_df = IncrementalCsvLoad(
        workspace,
        args.inbox,
        customers.good,
        _get_target_table(workspace, args),
        **options,
    ).catch_up()
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_accepted", "n_refused", "rows_loaded")
    )
    load_log_df.groupBy("run_tag", "status", "problem").agg(
        count("*").alias("n_files"), *sum_exprs
    ).show(truncate=60)


def _cmd_salvage(spark: SparkSession, args: argparse.Namespace) -> None:
    segments_df = salvage(spark, args.folder, args.out, args.strict)
    segments_df.groupBy("status", "reason").agg(
        F.sum("n_lines").alias("n_lines")
    ).show()


def _cmd_sync(spark: SparkSession, args: argparse.Namespace) -> None:
    changes_df = sync_table(
        Database.from_settings(spark), args.table, spark.read.parquet(args.copy)
    )
    print(f"{changes_df.count()} distinct rows changed")


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = Workspace(spark, args.workspace)
    if args.table is None:
        target = StoredTable(spark, workspace.path(WAREHOUSE_TABLE), WAREHOUSE)
    else:
        target = warehouse_in(Database.from_settings(spark), args.table)
    workspace.publish(REPORT, top_customers(target.read())).show(truncate=60)


def _cmd_period_report(spark: SparkSession, args: argparse.Namespace) -> None:
    publish_period_report(
        Database.from_settings(spark),
        args.table,
        args.report,
        args.first_day,
        args.last_day,
    )


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    if unused_dirs := compact(
        Workspace(spark, args.workspace).warehouse(), args.most_rows
    ):
        print(
            "these folders of earlier runs are no longer used, and can be removed:",
            *unused_dirs,
            sep="\n",
        )


def _cmd_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = Workspace(spark, args.workspace)
    erase(workspace, workspace.warehouse(), spark.read.parquet(args.requests))


def _cmd_withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    withdraw(Workspace(spark, args.workspace).warehouse(), args.run_tags)


def _cmd_branches(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = Workspace(spark, args.workspace)
    records = read_records(spark, args.customers), read_records(spark, args.orders)
    load_branch_records(
        workspace,
        *records,
        _get_target_table(workspace, args),
        args.run_tag or new_run_tag(),
    )


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    pass_output = (
        args.workspace is not None and "output" in inspect.signature(job).parameters
    )
    result_df = (
        job(spark, args.data_dir, output=args.workspace)
        if pass_output
        else job(spark, args.data_dir)
    )
    if args.workspace is not None:
        result_df = Workspace(spark, args.workspace).write(
            f"results/{args.job}", result_df
        )
    result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll",
        description="Load a shop's daily files into a warehouse, and report on it.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    target_options = argparse.ArgumentParser(add_help=False)
    target_options.add_argument(
        "--workspace",
        required=True,
        help="folder for the stage, rejects, report and Parquet warehouse",
    )
    target_options.add_argument(
        "--table",
        help="use this table of the database named by spark.tillroll.database.url instead",
    )
    input_options = argparse.ArgumentParser(add_help=False)
    input_options.add_argument(
        "--customers", required=True, help="CSV file, or folder of them"
    )
    input_options.add_argument(
        "--guess-dates",
        action="store_true",
        help="read dates in each file's own format",
    )

    def add_command(
        name: str, handler, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    generate_parser = add_command(
        "generate", _cmd_generate, "write made-up customers and orders files"
    )
    generate_parser.add_argument("--customers", type=int, default=10_000)
    generate_parser.add_argument("--orders", type=int, default=10_000)
    generate_parser.add_argument("--out", required=True)
    generate_parser.add_argument("--seed", type=int, default=0)
    generate_parser.add_argument(
        "--today", type=date.fromisoformat, default=date.today()
    )
    generate_parser.add_argument(
        "--words", help="Parquet table of word_no, kind and word"
    )

    daily_parser = add_command(
        "daily",
        _cmd_daily,
        "stage, clean, join and append both files, and report the best customers",
        input_options,
        target_options,
    )
    daily_parser.add_argument(
        "--orders", required=True, help="CSV file, or folder of them"
    )
    daily_parser.add_argument(
        "--run-tag", help="a run whose tag is loaded already appends nothing"
    )
    daily_parser.add_argument(
        "--strict", action="store_true", help="fail on an unclosed or stray quote"
    )

    resume_parser = add_command(
        "resume",
        _cmd_resume,
        "finish a daily run that was interrupted after staging",
        target_options,
    )
    resume_parser.add_argument("--run-tag", required=True)

    catch_up_parser = add_command(
        "catch-up",
        _cmd_catch_up,
        "load the order files that are new or changed in an inbox",
        input_options,
        target_options,
    )
    catch_up_parser.add_argument(
        "--inbox", required=True, help="folder in which CSV files of orders arrive"
    )
    catch_up_parser.add_argument(
        "--trust-file-times",
        action="store_true",
        help="skip files of unchanged size and time",
    )

    salvage_parser = add_command(
        "salvage",
        _cmd_salvage,
        "copy CSV files without their damaged lines, which are kept aside",
    )
    salvage_parser.add_argument("folder")
    salvage_parser.add_argument("--out", required=True)
    salvage_parser.add_argument(
        "--strict", action="store_true", help="fail on the first damaged line instead"
    )

    sync_parser = add_command(
        "sync",
        _cmd_sync,
        "make a database table equal to a corrected copy, writing only what differs",
    )
    sync_parser.add_argument(
        "--table",
        required=True,
        help="in the database named by spark.tillroll.database.url",
    )
    sync_parser.add_argument(
        "--copy", required=True, help="Parquet table with the warehouse's nine columns"
    )

    add_command(
        "report",
        _cmd_report,
        "report the best customers of an existing warehouse, without changing it",
        target_options,
    )

    period_parser = add_command(
        "period-report",
        _cmd_period_report,
        "rank a database table's customers in a period and the last",
    )
    period_parser.add_argument(
        "--table",
        required=True,
        help="in the database named by spark.tillroll.database.url",
    )
    period_parser.add_argument(
        "--report", required=True, help="table to publish, with or without a schema"
    )
    period_parser.add_argument("--first-day", type=date.fromisoformat, required=True)
    period_parser.add_argument("--last-day", type=date.fromisoformat, required=True)

    workspace_options = argparse.ArgumentParser(add_help=False)
    workspace_options.add_argument(
        "--workspace", required=True, help="folder that holds the Parquet warehouse"
    )
    compact_parser = add_command(
        "compact",
        _cmd_compact,
        "merge the warehouse's loads into few files",
        workspace_options,
    )
    compact_parser.add_argument(
        "--most-rows", type=int, default=MAX_ROWS_PER_FILE, help="per file"
    )
    erase_parser = add_command(
        "erase",
        _cmd_erase,
        "erase customers' names and signup dates for good",
        workspace_options,
    )
    erase_parser.add_argument(
        "--requests", required=True, help="Parquet table with a customer_id column"
    )
    add_command(
        "withdraw", _cmd_withdraw, "take finished runs back", workspace_options
    ).add_argument("run_tags", nargs="+")

    branches_parser = add_command(
        "branches",
        _cmd_branches,
        "load CSV files whose columns differ from file to file",
        target_options,
    )
    branches_parser.add_argument(
        "--customers", required=True, help="folder of CSV files"
    )
    branches_parser.add_argument("--orders", required=True, help="folder of CSV files")
    branches_parser.add_argument(
        "--run-tag", help="a run whose tag is loaded already appends nothing"
    )

    run_parser = add_command("run", _cmd_run, "run a job over a data folder")
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--workspace", help="folder for what the job stores, and for its result"
    )

    add_command("list", None, "name the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in the active Spark session, creating one if needed."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    args.action(
        SparkSession.getActiveSession() or session_builder().getOrCreate(), args
    )
