"""String column expressions for missing values, title case, names and email addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    transform,
    translate,
    trim,
    when,
)

from tillroll.session import cached_expressions

# Raw strings treated as null: the empty string and the markers written by spreadsheet and
# DataFrame exports. Matching is sensitive to case and whitespace.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_CASED_LETTER = r"[\p{L}&&[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]]"
_LETTER_RUN_PATTERN = rf"(?s){_CASED_LETTER}++|(?:(?!{_CASED_LETTER}).)++"


@cached_expressions
def _missing_marker_literals() -> list[Column]:
    return [lit(marker) for marker in MISSING_MARKERS]


def is_missing(text: Column) -> Column:
    """Check whether a string is null, empty or a missing-value marker."""
    return text.isNull() | text.isin(_missing_marker_literals())


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return when(~text.isin(_missing_marker_literals()), text)


def title_case(text: Column) -> Column:
    """Convert each sequence of cased letters to title case, leaving other characters unchanged.

    `initcap` alone only treats spaces as word boundaries, which would give "O'neil" and "Anne-marie".
    """
    tokens = regexp_extract_all(text, lit(_LETTER_RUN_PATTERN), 0)
    titled_tokens = transform(
        tokens,
        lambda token: when(
            token.rlike(rf"\A{_CASED_LETTER}"), initcap(token)
        ).otherwise(token),
    )
    return when(text.rlike(r"\A[A-Za-z ]*+\z"), initcap(text)).otherwise(
        array_join(titled_tokens, "")
    )


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate the first and last name, separated by a space."""
    return concat(first_name, lit(" "), last_name)


def example_email(first_name: Column, last_name: Column, customer_id: Column) -> Column:
    """An address such as `ada.byron42@example.com`, numbered by the id's last three digits."""
    suffix = pmod(customer_id, lit(1000)).cast("string")
    return concat(
        lower(first_name), lit("."), lower(last_name), suffix, lit("@example.com")
    )


def normalised_email(email: Column) -> Column:
    """Trim an email address and lowercase its ASCII letters. Return null if it has no `@`."""
    lowercased = translate(
        trim(email), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return when(email.contains("@"), lowercased)
