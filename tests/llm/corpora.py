"""Helpers for building small test corpora. All words, names and pages are synthetic."""

import os
import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.plans.statements import get_sql_path
from tillroll.sources.tables import table_path

DOCUMENTS_SCHEMA = "doc_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "found",
    "text_hash",
    "hash",
    "line",
    "digest",
    "tokens",
    "count",
    "first",
    "a.b",
    "x y",
)

_SYLLABLES = "ka lo mi ren tu vas po del shi gor an é wu ß".split()


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, n_sentences: int) -> str:
    def generate_sentence() -> str:
        words = [
            word
            for pair in zip(
                generate_words(rng, 6), rng.choices(["the", "of", "and"], k=6)
            )
            for word in pair
        ]
        return " ".join(words[:-1]).capitalize() + "."

    return "\n".join(generate_sentence() for _ in range(n_sentences))


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, blanks, duplicate rows, ids and texts, non-Latin scripts and one very long text."""
    rng = random.Random(7)
    duplicate_row_text = generate_prose(rng, 8)
    shared_text = generate_prose(rng, 8)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, generate_prose(rng, 8)),
        (None, shared_text),
        (4, duplicate_row_text),
        (4, duplicate_row_text),
        (5, generate_prose(rng, 8)),
        (5, generate_prose(rng, 8)),
        (6, shared_text),
        (7, shared_text),
        (8, "one"),
        (9, "日本語のテキスト 🙂\u00a0Привет, мир\x00 <s> <|endoftext|> ▁▁x"),
        (2**62, generate_prose(rng, 4000)),
    ]


def table(
    spark, rows: list[tuple], ddl_schema: str = DOCUMENTS_SCHEMA, clashing: bool = False
):
    """Create a DataFrame via Arrow so reading it needs no Python workers. If `clashing`, add `CONFLICTING_COLUMNS`."""
    arrow_types = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema(
        [
            (name, arrow_types[dtype])
            for name, dtype in map(str.split, ddl_schema.split(","))
        ]
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def sort_distinct_by_id(rows: list[tuple]) -> list[tuple]:
    """Return the distinct rows sorted by id, nulls last."""
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))


def write_corpus(data_dir, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, table_path(str(data_dir), name))
    return str(data_dir)


def get_reference_sql_rows(job, data_dir: str, *table_names: str) -> list[tuple]:
    """Run the job's reference SQL file in DuckDB and return the rows."""
    connection = duckdb.connect()
    for name in table_names:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection.execute(get_sql_path(job).read_text()).fetchall()
