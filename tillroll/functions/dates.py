"""Column expressions for parsing and formatting dates.

Input is validated with regular expressions because Spark's cast also accepts strings such as `2024`
and `2024-03-04 pending`. Times and UTC offsets are validated and then discarded, so the parsed date
is the day as written, regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    month,
    regexp_replace,
    replace,
    substring,
    trunc,
    when,
    year,
)

# Matches the years 1678 to 2261. Anything outside this range is a placeholder such as 9999-12-31, or a typo.
YEAR_PATTERN = (
    r"(?:167[89]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[01])"
)
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
TIME_OF_DAY_PATTERN = (
    rf"[T ]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:Z|[+-]{_HOUR_MINUTE_PATTERN})?"
)

_ISO_DATE_PATTERN = (
    rf"\A{YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}(?:{TIME_OF_DAY_PATTERN})?\z"
)
_COMPACT_DATE_PATTERN = rf"\A({YEAR_PATTERN})([0-9]{{2}})([0-9]{{2}})\z"
_MONTH_FIRST_DATE_PATTERN = rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({YEAR_PATTERN})\z"


def _normalize_year_first_date(text: Column) -> Column:
    return when(text.rlike(_ISO_DATE_PATTERN), substring(text, 1, 10)).when(
        text.rlike(_COMPACT_DATE_PATTERN),
        regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3"),
    )


def parse_year_first_date(text: Column) -> Column:
    """Parse `yyyy-MM-dd` (with an optional time) or `yyyyMMdd` as a date. Return null otherwise."""
    return _normalize_year_first_date(text).try_cast("date")


def parse_date(text: Column) -> Column:
    """Parse `yyyy-MM-dd` (with an optional time), `yyyyMMdd` or `M/d/yyyy` as a date. Return null otherwise."""
    normalized = _normalize_year_first_date(text).when(
        text.rlike(_MONTH_FIRST_DATE_PATTERN),
        regexp_replace(text, _MONTH_FIRST_DATE_PATTERN, "$3-$1-$2"),
    )
    return normalized.try_cast("date")


def parse_date_or_default(text: Column, default: Column) -> Column:
    """Parse a year-first date, falling back to `default` for any other input."""
    return coalesce(parse_year_first_date(text), default)


def format_iso_date(date_col: Column) -> Column:
    """Format a date as `yyyy-MM-dd`."""
    return date_col.cast("string")


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def calendar_months_between(start_date: Column, end_date: Column) -> Column:
    """Return the difference in calendar months, ignoring the day of the month."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def format_run_tag(run_date: Column) -> Column:
    """Format the tag of a run starting at midnight on `run_date`, such as `20250331T000000`."""
    return concat(replace(format_iso_date(run_date), lit("-")), lit("T000000"))
