"""Test stored tables, staging, CSV files and databases. All data is synthetic, much of it targeting edge cases."""

import csv
import io
import random
import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, explode, input_file_name, lit

from tests.compare import to_multiset, settings
from tillroll.errors import (
    ConcurrentWriteError,
    IncompleteLoadError,
    MissingColumnsError,
    MissingInputError,
    SchemaMismatchError,
)
from tillroll.operators.conform import conform_to_schema
from tillroll.operators.csv_records import split_records, cast_to_inferred_types
from tillroll.schemas import ID, INT, PRICE, TEXT, schema_of
from tillroll.sources import folders, record_files
from tillroll.sources.csv_files import read_csv, read_written_csv, write_csv
from tillroll.sources.database import Database, DatabaseTable, with_attempt_ids
from tillroll.sources.stage import Stage
from tillroll.sources.stored_table import StoredTable
from tillroll.sources.tables import read_history, read_table

ID_SCHEMA = schema_of(id=ID)
SPECIAL_STRINGS = [
    "a",
    "é",
    '"',
    ",",
    "\\",
    "\n",
    "\r\n",
    " ",
    "\t",
    "#",
    "\0",
    "'",
    "NA",
    "\u2028",
]


def ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def make_late_failing_df(spark):
    return spark.range(100, numPartitions=10).filter(
        assert_true(col("id") < 99).isNull()
    )


def make_special_char_rows(
    count: int, tokens=SPECIAL_STRINGS
) -> list[tuple[str, str, str]]:
    rng = random.Random(0)
    return [
        (*("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in "ab"), str(n))
        for n in range(count)
    ]


class TestStoredTable:
    def test_failed_write_leaves_table_unchanged_and_can_be_retried(
        self, spark, output
    ):
        table = StoredTable(spark, output, ID_SCHEMA)
        table.append(spark.range(2), "first")
        for write_fn in (table.append, table.replace):
            with pytest.raises(Exception, match="is not true"):
                write_fn(make_late_failing_df(spark), "second")
        assert ids(table) == [0, 1]
        assert table.append(spark.range(2, 3), "second")
        assert not table.append(spark.range(2, 3), "second")
        assert ids(table) == [0, 1, 2]

    def test_replace_preserves_reader_snapshot_and_tag_history(self, spark, output):
        table = StoredTable(spark, output, ID_SCHEMA)
        table.append(spark.range(2), "first")
        snapshot_df = table.read()
        table.replace(snapshot_df.selectExpr("id + 10 AS id"), "shift")
        assert (ids(table), snapshot_df.count(), table.holds("first")) == (
            [10, 11],
            2,
            True,
        )
        assert len(table.unused_folders()) == 1

    def test_rewrite_replaces_only_files_with_affected_rows(self, spark, tmp_path):
        history_path = str(tmp_path / "old history")
        spark.range(0, 30, numPartitions=3).write.parquet(history_path)
        table = StoredTable(spark, str(tmp_path / "the table"), ID_SCHEMA)
        table.adopt(history_path, "history")
        for id_to_delete in (12, 13):
            table.rewrite(
                lambda df, row_id=id_to_delete: df.filter(col("id") == row_id),
                lambda df, row_id=id_to_delete: df.filter(col("id") != row_id).coalesce(
                    1
                ),
                f"drop-{id_to_delete}",
            )
        assert ids(table) == [n for n in range(30) if n not in (12, 13)]
        assert table.read("drop-13").count() == 8
        assert len(table.unused_folders()) == 1
        assert spark.read.parquet(history_path).count() == 30

    def test_copy_of_rewritten_table_has_same_rows(self, spark, tmp_path):
        plans = []
        for n_files in (4, 40):
            table = StoredTable(spark, str(tmp_path / f"table{n_files}"), ID_SCHEMA)
            table.append(spark.range(100, numPartitions=n_files), "first")
            table.rewrite(
                lambda df: df.filter("id < 75"), lambda df: df.filter("id > 0"), "drop"
            )
            copy_path = shutil.copytree(table.path, tmp_path / f"copy{n_files}")
            assert (
                ids(StoredTable(spark, str(copy_path), ID_SCHEMA))
                == ids(table)
                == list(range(1, 100))
            )
            plans.append(table.read()._jdf.queryExecution().optimizedPlan().toString())
        assert len(plans[1]) < 1.1 * len(plans[0]) and "part-" not in plans[1]

    def test_create_does_not_alter_existing_table(self, spark, output):
        StoredTable(spark, output, ID_SCHEMA).append(spark.range(2), "first")
        with pytest.raises(SchemaMismatchError):
            StoredTable(spark, output, schema_of(id=TEXT)).create()
        assert ids(StoredTable(spark, output, ID_SCHEMA).create()) == [0, 1]

    def test_reading_missing_table_raises(self, spark, output):
        with pytest.raises(MissingInputError):
            StoredTable(spark, output, ID_SCHEMA).read()

    def test_concurrent_write_fails_the_later_commit(self, spark, output):
        table = StoredTable(spark, output, ID_SCHEMA).create()

        def simulate_concurrent_append(df):
            table.append(spark.range(1), "quick")
            return df

        with pytest.raises(ConcurrentWriteError):
            table.rewrite(lambda df: df, simulate_concurrent_append, "slow")
        assert table.tags() == ["quick"]


class TestStage:
    def test_restaging_overwrites_only_matching_source_and_tag(self, spark, output):
        stage = Stage(spark, output + "/it's here")
        df = spark.createDataFrame([("NA",), ("na",)], "item string")
        stage.put_many("orders", df.withColumn("run_tag", explode(lit(["a", "b"]))))
        stage.put("customers", "a", df)
        stage.put("orders", "a", df.limit(0))
        assert stage.read("orders", "a").isEmpty()
        assert (
            to_multiset(stage.read("orders", "b"))
            == to_multiset(stage.read("customers", "a"))
            == to_multiset([(None,), ("na",)])
        )

    def test_failed_restage_preserves_staged_data(self, spark, output):
        stage = Stage(spark, output)
        stage.put("orders", "run", spark.range(3))
        with pytest.raises(Exception, match="is not true"):
            stage.put("orders", "run", make_late_failing_df(spark))
        assert stage.read("orders", "run").count() == 3

    def test_purge_deletes_only_matching_run(self, spark, output):
        stage = Stage(spark, output)
        stage.put_many(
            "orders",
            spark.createDataFrame(
                [("x", "a"), ("y", "ab")], "item string, run_tag string"
            ),
        )
        other_run_mtimes = {
            path: path.stat().st_mtime_ns for path in Path(output).rglob("run_tag=ab/*")
        }
        for tag in ("a", "a", "*", "", None):
            stage.purge(tag)
        assert (
            {
                path: path.stat().st_mtime_ns
                for path in Path(output).rglob("run_tag=*/*")
            }
            == other_run_mtimes
            != {}
        )

    @pytest.mark.parametrize("tag", ["", "../x", "a'b", "a b"])
    def test_rejects_unsafe_tags(self, spark, output, tag):
        with pytest.raises(ValueError, match="run tag"):
            Stage(spark, output).put("orders", tag, spark.range(1))


class TestCsvFiles:
    def test_special_characters_round_trip(self, spark, output):
        rows = make_special_char_rows(3000, [*SPECIAL_STRINGS, "\r", "\ufeff"])
        write_csv(spark.createDataFrame([("old",)], "x string"), output)
        write_csv(spark.createDataFrame(rows, "a string, b string, n string"), output)
        assert to_multiset(read_written_csv(spark, output)) == to_multiset(rows)

    def test_write_does_not_overwrite_unrelated_files(self, spark, tmp_path):
        (tmp_path / "notes.txt").write_text("keep")
        for path in (tmp_path, tmp_path / "notes.txt"):
            with pytest.raises(FileExistsError):
                write_csv(spark.range(1), str(path))
        assert (tmp_path / "notes.txt").read_text() == "keep"

    @pytest.mark.parametrize("ending", ["\n", "\r\n"])
    @pytest.mark.parametrize("line_breaks", [True, False])
    def test_reads_large_file_across_input_splits(
        self, spark, tmp_path, ending, line_breaks
    ):
        rows = make_special_char_rows(
            2000,
            [
                token
                for token in SPECIAL_STRINGS
                if (line_breaks or "\n" not in token) and token != "NA"
            ],
        )
        rows += [("long\n" * 900 if line_breaks else "long", "x", "last")]
        content = io.StringIO()
        csv.writer(content, lineterminator=ending).writerows(
            [("customer_name", "signup_date", "customer_id"), *rows]
        )
        path = tmp_path / "large.csv"
        path.write_text("\ufeff" + content.getvalue(), encoding="utf-8", newline="")
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
            result = read_csv(spark, str(path), "customers")
            assert to_multiset(
                result.rows.select("customer_name", "signup_date", "customer_id")
            ) == to_multiset(rows)
            assert result.refused.isEmpty()

    @pytest.mark.parametrize("split_bytes", ["7", "40", "128m"])
    def test_valid_and_rejected_rows_are_independent_of_split_size(
        self, spark, tmp_path, split_bytes
    ):
        records = [
            '1,5" nail,2020-01-01',
            '2,"a\r\nb",2020-01-02',
            "3,short",
            "",
            "4,too,many,fields",
            '5,"x\n\ny",',
        ]
        (tmp_path / "a.csv").write_text(
            "\r\n".join(["customer_id,customer_name,signup_date", *records]), newline=""
        )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            result = read_csv(spark, str(tmp_path), "customers")
        valid_df = result.rows
        rejected_df = result.refused
        expected = [
            ("2", "a\r\nb", "2020-01-02"),
            ("3", "short", None),
            ("5", "x\n\ny", None),
        ]
        assert to_multiset(valid_df.drop("email")) == to_multiset(expected)
        assert to_multiset(rejected_df.select("record", "reason")) == to_multiset(
            [(records[0], "malformed"), (records[4], "malformed")]
        )

    def test_unbalanced_quote_does_not_corrupt_other_records(self, spark, tmp_path):
        (tmp_path / "one.csv").write_text(
            'a,b\n1,5" nail\n2,"two\n\nlines"\n\n3,x\n4,"open\nend'
        )
        (tmp_path / "two.csv").write_text("b,a\n5,6\n")
        records_df = split_records(
            record_files.read_records(spark, str(tmp_path))
        ).orderBy("file_name", "row_no")
        assert records_df.select("header", "record", "status").collect() == [
            ("a,b", '1,5" nail', "malformed"),
            ("a,b", '2,"two\n\nlines"', "ok"),
            ("a,b", "", "blank"),
            ("a,b", "3,x", "ok"),
            ("a,b", '4,"open', "malformed"),
            ("a,b", "end", "short"),
            ("b,a", "5,6", "ok"),
        ]

    def test_infers_date_format_per_file(self, spark, tmp_path):
        for file_name, dates in {
            "a": ["5 Jan 2025", "soon"],
            "b": ["3/4/2025", "25/4/2025"],
            "c": ["3/5/2025"],
        }.items():
            records = "".join(f"\n1,x,{raw_date}" for raw_date in dates)
            (tmp_path / file_name).write_text(
                f"customer_id,customer_name,signup_date{records}"
            )
        dates = (
            read_csv(spark, str(tmp_path), "customers", guess_dates=True)
            .rows.select("signup_date")
            .collect()
        )
        expected = [
            "2025-01-05",
            "2025-03-05",
            "2025-04-03",
            "2025-04-25",
            "soon (not in its file's format)",
        ]
        assert sorted(row[0] for row in dates) == expected

    def test_infers_types_from_all_values(self, spark):
        raw_df = spark.createDataFrame(
            [("1", "1", "1"), (" 2", "NA", "x"), ("", "1.5", "2")], list("abc")
        )
        typed_df = cast_to_inferred_types(raw_df)
        assert [dtype for _, dtype in typed_df.dtypes] == ["bigint", "double", "string"]
        assert typed_df.collect() == [(1, 1.0, "1"), (2, None, "x"), (None, 1.5, "2")]


class TestSqlTables:
    def test_failed_load_is_rolled_back(self, spark):
        database = Database.embedded(spark)
        with database.transaction() as statement:
            statement.executeUpdate(
                'CREATE TABLE sales ("id" BIGINT CHECK ("id" < 99), remark INT)'
            )
        table = DatabaseTable(database, "sales", ID_SCHEMA, split_by="id").create()
        table.append(spark.range(-1, 1), "first")
        with pytest.raises(Exception, match="check constraint"):
            table.append(spark.range(100), "second")
        assert (ids(table), table.holds("first"), table.holds("second")) == (
            [-1, 0],
            True,
            False,
        )
        assert database.count("sys.systables WHERE tablename LIKE 'SALES_WORK%'") == 0

    def test_duplicate_task_commits_do_not_duplicate_rows_or_repeat_upload(
        self, spark, monkeypatch
    ):
        original_fill, fill_calls = Database._fill, []

        def fill_with_retries(database, staging_table, batch_df):
            fill_calls.append(staging_table)
            original_fill(database, staging_table, batch_df)
            original_fill(database, staging_table, batch_df.filter("upload_part < 3"))

        monkeypatch.setattr(Database, "_fill", fill_with_retries)
        table = DatabaseTable(Database.embedded(spark), "sales", ID_SCHEMA).create()
        table.append(spark.range(50, numPartitions=1).union(spark.range(1)), "run")
        assert (ids(table), len(fill_calls)) == ([0, *range(50)], 1)

    def test_retried_task_gets_new_attempt_id(self, spark):
        attempts_df = with_attempt_ids(
            spark.range(30).selectExpr("int(id % 3) AS upload_part"), 3
        )
        # The second action reuses the shuffle output and reruns only the final stage, like a task retry.
        first_run = to_multiset(attempts_df)
        second_run = to_multiset(attempts_df)
        assert (
            list(first_run.values()) == list(second_run.values()) == [10] * 3
            and not first_run.keys() & second_run.keys()
        )

    @pytest.mark.parametrize("faulty_fills", [1, 3])
    def test_retries_only_partitions_without_complete_attempt(
        self, spark, monkeypatch, faulty_fills
    ):
        original_fill, batch_sizes = Database._fill, []

        def fill_with_duplicate_row(database, staging_table, batch_df):
            batch_sizes.append(batch_df.count())
            original_fill(
                database,
                staging_table,
                (
                    batch_df.union(batch_df.filter("id = 0"))
                    if len(batch_sizes) <= faulty_fills
                    else batch_df
                ),
            )

        monkeypatch.setattr(Database, "_fill", fill_with_duplicate_row)
        table = DatabaseTable(Database.embedded(spark), "sales", ID_SCHEMA).create()
        if faulty_fills == 1:
            table.append(spark.range(40, numPartitions=1), "run")
            assert (ids(table), batch_sizes) == (list(range(40)), [40, 5])
        else:
            with pytest.raises(IncompleteLoadError):
                table.append(spark.range(40, numPartitions=1), "run")
            assert ids(table) == []

    def test_read_uses_balanced_range_partitions_and_pushes_down_only_numeric_filters(
        self, spark
    ):
        database = Database.embedded(spark)
        table = DatabaseTable(
            database, "shop.sales", schema_of(id=ID, name=TEXT), split_by="id"
        ).create()
        sparse_ids_df = spark.range(801).selectExpr(
            "nullif(id, 800) + id div 400 * 1e15BD AS id", "'Ada ' AS name"
        )
        table.append(sparse_ids_df, "run")
        predicates = database.id_ranges(table.name, "id")
        assert predicates[:3] == [
            '"id" IS NULL',
            '"id" < 99',
            '"id" >= 99 AND "id" < 199',
        ]
        partition_sizes = [
            database.count(f"{table.name} WHERE {predicate}")
            for predicate in predicates
        ]
        assert sum(partition_sizes) == 801 and max(partition_sizes) <= 101
        filtered_df = table.read().filter("id < 5 AND name <> 'Ada'")
        pushed_filters = (
            filtered_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("PushedFilters")[2]
        )
        assert (
            filtered_df.count() == 5
            and "LessThan(id,5)" in pushed_filters
            and "Ada" not in pushed_filters
        )

    def test_query_without_integer_columns_runs_once_and_is_read_in_equal_partitions(
        self, spark
    ):
        database = Database.embedded(spark)
        DatabaseTable(database, "sales", ID_SCHEMA).create().append(
            spark.range(800), "run"
        )
        result_df = database.read_query(
            'SELECT CAST("id" AS CHAR(5)) AS "label", RANDOM() AS "draw" FROM sales'
        )
        assert result_df.dtypes == [("label", "string"), ("draw", "double")]
        assert sorted(int(row.label) for row in result_df.collect()) == list(
            range(800)
        ) and to_multiset(result_df) == to_multiset(result_df)
        assert [
            row[1] for row in result_df.groupBy(input_file_name()).count().collect()
        ] == [100] * 8
        assert database.count("sys.systables WHERE tablename LIKE 'ANSWER_WORK%'") == 0


class TestInputs:
    def test_missing_table_or_column_fails_fast(self, spark, tmp_path):
        with pytest.raises(MissingInputError):
            read_history(spark, str(tmp_path))
        spark.range(1).toDF("row_no").write.parquet(
            str(tmp_path / "customer_feed.parquet")
        )
        with pytest.raises(MissingColumnsError, match="customer_id"):
            read_table(spark, str(tmp_path), "customer_feed")

    @pytest.mark.parametrize("ansi", ["true", "false"])
    def test_conform_to_schema_raises_on_unrepresentable_values(self, spark, ansi):
        def conform_value(value, dtype):
            return conform_to_schema(
                spark.range(1).select(lit(value).alias("x"), "id"), schema_of(x=dtype)
            ).collect()

        with settings(spark, {"spark.sql.ansi.enabled": ansi}):
            assert (conform_value(0.125, PRICE), conform_value(3.0, INT)) == (
                [(Decimal("0.13"),)],
                [(3,)],
            )
            for value, dtype in [
                (1e8, PRICE),
                (float("nan"), PRICE),
                (2**31, INT),
                (3.7, INT),
            ]:
                with pytest.raises(Exception, match="x does not fit"):
                    conform_value(value, dtype)

    def test_scratch_path_is_under_shared_checkpoint_dir(self, spark):
        scratch_path = folders.new_scratch_path(spark, "test")
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert scratch_path.startswith(checkpoint_dir)
