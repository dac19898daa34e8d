"""Reference SQL queries for validating job results on a single machine with DuckDB."""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_FILES = Path(__file__).with_name("csv_records.sql"), Path(
    __file__
).with_name("feeds.sql")


def get_sql_path(job: Callable) -> Path:
    """Return the path of `<job name>.sql` in the directory of the job's module. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def load_job_sql(job: Callable) -> str:
    """Return the job's SQL as a single DuckDB query over views named after the tables in a data folder."""
    shared_ctes = ",\n".join(
        path.read_text(encoding="utf-8").strip() for path in _SHARED_SQL_FILES
    )
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{get_sql_path(job).read_text(encoding='utf-8')})"
