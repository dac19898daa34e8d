"""Infer a file's date format from its values.

`3/4/2025` means March in one branch and April in another. Unambiguous values such as `25/4/2025` resolve
this for the whole file: formats are ranked by how many of the file's values they parse, and the
top-ranked format is tried first on each value.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    lit,
    lower,
    map_from_arrays,
    min_by,
    nullif,
    posexplode,
    regexp_extract,
    struct,
    try_element_at,
    when,
)

from tillroll.functions.dates import TIME_OF_DAY_PATTERN, YEAR_PATTERN
from tillroll.operators.joins import join_to_aggregate
from tillroll.session import cached_expressions
from tillroll.sources.folders import materialise

_MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_MONTH_NUMBERS = {
    name[:length]: number for number, name in enumerate(_MONTHS, 1) for length in (3, 9)
}
_YEAR = f"({YEAR_PATTERN})"
_NUMBER = "([0-9]{1,2})"
_NAME = r"([A-Za-z]{3,9})\.?"
_DAY_PATTERN = f"{_NUMBER}(?:st|nd|rd|th)?"


@dataclass(frozen=True)
class _DateFormat:
    """A regex-based date format. `order` gives the date part in each capture group; `N` is a month name."""

    name: str
    pattern: str
    order: str

    def read(self, text: Column, exactly: bool = False) -> Column:
        """Parse `text` to a date or null. Allows surrounding whitespace and a trailing time unless `exactly` is set."""
        regex = (
            rf"\A{self.pattern}\z"
            if exactly
            else rf"\A\s*{self.pattern}(?:{TIME_OF_DAY_PATTERN})?\s*\z"
        )
        parts = {
            letter: regexp_extract(text, regex, group)
            for group, letter in enumerate(self.order, 1)
        }
        if "N" in parts:
            months = _MONTH_NUMBERS if exactly else _MONTH_NUMBERS | {"sept": 9}
            month_map = map_from_arrays(lit(list(months)), lit(list(months.values())))
            parts["M"] = try_element_at(month_map, lower(parts["N"])).cast("string")
        dash = lit("-")
        return when(
            text.rlike(regex),
            concat(parts["y"], dash, parts["M"], dash, parts["d"]).try_cast("date"),
        )


# File-level formats accepted during a load, in order of preference.
LOAD_FORMATS = (
    _DateFormat(
        "yyyy-MM-dd",
        f"{_YEAR}-([0-9]{{2}})-([0-9]{{2}})(?:{TIME_OF_DAY_PATTERN})?",
        "yMd",
    ),
    _DateFormat("yyyyMMdd", f"{_YEAR}([0-9]{{2}})([0-9]{{2}})", "yMd"),
    _DateFormat("M/d/yyyy", f"{_NUMBER}/{_NUMBER}/{_YEAR}", "Mdy"),
    _DateFormat("d/M/yyyy", f"{_NUMBER}/{_NUMBER}/{_YEAR}", "dMy"),
    _DateFormat("d.M.yyyy", rf"{_NUMBER}\.{_NUMBER}\.{_YEAR}", "dMy"),
    _DateFormat("yyyy/M/d", f"{_YEAR}/{_NUMBER}/{_NUMBER}", "yMd"),
    _DateFormat("d MMM yyyy", f"{_NUMBER} ([A-Za-z]+) {_YEAR}", "dNy"),
    _DateFormat("d-MMM-yyyy", f"{_NUMBER}-([A-Za-z]+)-{_YEAR}", "dNy"),
    _DateFormat("MMM d, yyyy", f"([A-Za-z]+) {_NUMBER}, {_YEAR}", "Ndy"),
)

# Listed in order of preference, which breaks ties.
FORMATS = (
    _DateFormat("yyyy-MM-dd", f"{_YEAR}-{_NUMBER}-{_NUMBER}", "yMd"),
    _DateFormat("yyyyMMdd", f"{_YEAR}([0-9]{{2}})([0-9]{{2}})", "yMd"),
    _DateFormat("yyyy/M/d", f"{_YEAR}[/.]{_NUMBER}[/.]{_NUMBER}", "yMd"),
    _DateFormat("M/d/yyyy", f"{_NUMBER}/{_NUMBER}/{_YEAR}", "Mdy"),
    _DateFormat("d/M/yyyy", f"{_NUMBER}/{_NUMBER}/{_YEAR}", "dMy"),
    _DateFormat("M-d-yyyy", f"{_NUMBER}-{_NUMBER}-{_YEAR}", "Mdy"),
    _DateFormat("d-M-yyyy", f"{_NUMBER}-{_NUMBER}-{_YEAR}", "dMy"),
    _DateFormat("d.M.yyyy", rf"{_NUMBER}\.{_NUMBER}\.{_YEAR}", "dMy"),
    _DateFormat("M.d.yyyy", rf"{_NUMBER}\.{_NUMBER}\.{_YEAR}", "Mdy"),
    _DateFormat("d MMM yyyy", f"{_DAY_PATTERN}[ -]{_NAME},?[ -]{_YEAR}", "dNy"),
    _DateFormat("MMM d, yyyy", f"{_NAME} {_DAY_PATTERN},? {_YEAR}", "Ndy"),
)


@cached_expressions
def _parse_with_all_formats() -> Column:
    """Return an array of `_text` parsed with each of `FORMATS`, with null where parsing fails."""
    return array(*(fmt.read(col("_text")) for fmt in FORMATS))


def _rank_formats(parsed_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Rank each file's formats by descending match count, keeping only the best of those that share a regex."""
    patterns = [fmt.pattern for fmt in FORMATS]
    pattern_id = get(
        lit([patterns.index(pattern) for pattern in patterns]), col("format")
    )
    return (
        parsed_df.groupBy(*file_keys, "format")
        .agg((-F.sum("n")).alias("against"))
        .groupBy(*file_keys, pattern_id.alias("look"))
        .agg(F.min(struct("against", "format")).alias("rank"))
        .groupBy(*file_keys)
        .agg(array_sort(collect_list("rank"))["format"].alias("ranking"))
    )


def with_inferred_dates(
    df: DataFrame, column: str, file_keys: Sequence[str]
) -> DataFrame:
    """Add `file_format`, `read_as` and `parsed_date` for a string column; the `file_keys` columns identify a file.

    Files can mix formats, so a value that the file's format cannot parse falls back to the next-ranked
    format. The fallback never swaps day and month within the same pattern, because `13/4/2025` in a month-first
    file is an error. Each distinct value is parsed once per file.
    """
    join_key = struct(*file_keys, col(column).alias("_text")).alias("_key")
    value_counts_df = (
        df.filter(col(column).isNotNull())
        .groupBy(join_key)
        .agg(count("*").alias("n"))
        .select("*", "_key.*")
    )
    parsed_df = value_counts_df.select(
        "_key",
        *file_keys,
        "n",
        posexplode(_parse_with_all_formats()).alias("format", "date"),
    )
    parsed_df = materialise(parsed_df.filter("date IS NOT NULL"), "date-readings")
    rankings_df = _rank_formats(parsed_df, file_keys)
    format_rank = nullif(array_position("ranking", col("format")), lit(0))
    best_match_df = (
        join_to_aggregate(parsed_df, rankings_df, list(file_keys), "inner")
        .groupBy("_key")
        .agg(min_by(struct("format", "date"), format_rank).alias("best"))
    )
    format_names = lit([fmt.name for fmt in FORMATS])
    return join_to_aggregate(
        join_to_aggregate(df.select("*", join_key), best_match_df, "_key"),
        rankings_df,
        list(file_keys),
    ).select(
        *df.columns,
        get(format_names, get("ranking", 0)).alias("file_format"),
        get(format_names, col("best.format")).alias("read_as"),
        col("best.date").alias("parsed_date"),
    )


@cached_expressions
def _parse_with_load_formats(column: str) -> list[Column]:
    return [fmt.read(col(column), exactly=True) for fmt in LOAD_FORMATS]


def normalise_dates_by_dominant_format(df: DataFrame, column: str) -> DataFrame:
    """Normalise a string column to ISO dates, using the format that matches the most values per `file_name`.

    A load must not fall back to a second format, so other values get an error suffix that invalidates their row.
    Missing values must already be null. Format detection parses each distinct value once per file.
    """
    parsed_cols = _parse_with_load_formats(column)
    value_counts_df = (
        df.filter(col(column).isNotNull()).groupBy("file_name", column).count()
    )
    match_counts_df = (
        value_counts_df.select(
            "file_name",
            "count",
            posexplode(array(*parsed_cols)).alias("format", "date"),
        )
        .filter("date IS NOT NULL")
        .groupBy("file_name", "format")
        .agg(F.sum("count").alias("votes"))
    )
    dominant_format = F.min(struct(-col("votes"), "format"))["format"]
    formats_df = materialise(
        match_counts_df.groupBy("file_name").agg(dominant_format.alias("_format")),
        "file-formats",
    )
    parsed_date = coalesce(
        *(
            when(col("_format") == index, parsed)
            for index, parsed in enumerate(parsed_cols)
        )
    )
    invalid_value = concat(column, lit(" (not in its file's format)"))
    normalised_df = df.join(formats_df, "file_name", "left").withColumn(
        column, coalesce(parsed_date.cast("string"), invalid_value)
    )
    return normalised_df.select(*df.columns)
