import pytest

from tillroll.cli import main
from tillroll.errors import MissingInputError
from tillroll.sources.workspace import Workspace


def test_generated_files_load_through_every_load_command(spark, tmp_path, capsys):
    input_dir = str(tmp_path / "files")
    workspace = Workspace(spark, str(tmp_path / "workspace"))
    main(
        [
            "generate",
            "--customers",
            "20",
            "--orders",
            "100",
            "--out",
            input_dir,
            "--today",
            "2025-03-31",
        ]
    )
    common_args = [
        "--customers",
        f"{input_dir}/customers",
        "--workspace",
        workspace.folder,
    ]
    main(
        [
            "daily",
            *common_args,
            "--orders",
            f"{input_dir}/orders",
            "--run-tag",
            "monday",
        ]
    )
    assert "total_spend" in capsys.readouterr().out
    main(["resume", "--workspace", workspace.folder, "--run-tag", "monday"])
    main(["branches", *common_args, "--orders", f"{input_dir}/orders"])
    main(["catch-up", *common_args, "--inbox", f"{input_dir}/orders"])
    capsys.readouterr()
    main(["report", "--workspace", workspace.folder])
    assert "total_spend" in capsys.readouterr().out
    loaded_df = workspace.warehouse().read().dropna()
    assert (loaded_df.count(), loaded_df.distinct().count()) == (300, 100)
    with pytest.raises(MissingInputError):
        main(["resume", "--workspace", workspace.folder, "--run-tag", "tuesday"])


def test_report_fails_when_warehouse_is_missing(spark, output):
    with pytest.raises(MissingInputError):
        main(["report", "--workspace", output])


def test_table_option_requires_database_url(spark, output):
    with pytest.raises(ValueError, match="spark.tillroll.database.url"):
        main(
            ["resume", "--workspace", output, "--run-tag", "monday", "--table", "sales"]
        )


def test_jobs_are_listed_and_run_by_name(spark, tiny_dir, output, capsys):
    main(["list"])
    assert "rfm_scores: Score every customer" in capsys.readouterr().out
    main(["run", "top_customers_report", tiny_dir, "--workspace", output])
    assert Workspace(spark, output).read("results/top_customers_report").count() == 10
