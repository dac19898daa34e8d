"""Column expressions for strictly parsing a single CSV line.

`from_csv` requires one schema for all rows and silently repairs stray quotes. Each branch file has
its own header, and malformed records must be rejected, so the grammar is defined explicitly here. All
quantifiers are possessive, which keeps matching linear and avoids stack overflows on long fields.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    substring,
    transform,
    when,
)

_OPEN_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|[^",\r\n]*+)'
_UNTERMINATED_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTED_FIELD_PATTERN}\z"
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quote or line break is misplaced."""
    is_simple = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)
    return when(is_simple, F.split(line, ",")).when(is_valid_record(line), fields)


def split_record(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if a quote or line break is misplaced."""
    fields = split_raw_fields(line)
    return when(line.contains('"'), transform(fields, unquoted)).otherwise(fields)


def split_header(header: Column) -> Column:
    """Split a header into column names, ignoring a byte-order mark. Return null if it is malformed."""
    return split_record(
        when(header.startswith("\ufeff"), substr(header, lit(2))).otherwise(header)
    )


def get_field_by_name(
    column_names: Column, fields: Column, name: Column | str
) -> Column:
    """Return the field for the first column called `name`, or null if the column or field is missing."""
    return get(fields, (array_position(column_names, name) - 1).cast("int"))


def is_valid_record(text: Column) -> Column:
    """Check that a record has no misplaced quotes or line breaks and no unclosed quotes."""
    return text.rlike(_LINE_PATTERN)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record's first line ends inside an unclosed quoted field."""
    return line.rlike(_UNTERMINATED_LINE_PATTERN)


def escape_malformed_record(
    text: Column, split: Callable[[Column], Column] = split_record
) -> Column:
    """Escape a malformed record so that it is read back from a file as a single record.

    Valid records are unchanged. A record that `split` cannot parse could be read as several records or merge with
    adjacent ones, so its line breaks are escaped and it gets a prefix that is invalid both inside and outside quotes.
    """
    escaped = replace(replace(text, lit("\r"), lit(r"\r")), lit("\n"), lit(r"\n"))
    return when(split(text).isNotNull(), text).otherwise(
        concat(lit('"malformed": '), escaped)
    )
