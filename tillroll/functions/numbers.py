"""Column expressions for parsing numeric strings and handling monetary amounts.

Parsers return null for invalid input and never raise, whether or not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    greatest,
    length,
    lit,
    regexp_extract,
    rint,
    rtrim,
    when,
)

from tillroll.schemas import AMOUNT, PRICE, TOTAL

# Validate with regular expressions because Spark's casts also accept "inf", "12.5d" and tabs.
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER_PARTS_PATTERN = r"\A *+[+-]?([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"


def is_number(text: Column) -> Column:
    """Check for ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a numeric string as a double."""
    return when(is_number(text), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a numeric string with no decimal point or exponent as a 64-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def is_whole_number(text: Column) -> Column:
    """Check whether a numeric string represents a whole number by inspecting its digits.

    Casting to double would lose the fractional part of `3.00000000000000000001` and `1e-400`.
    """
    integer_part, fractional_part, exponent = (
        regexp_extract(text, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    last_nonzero_position = length(
        rtrim(concat(integer_part, fractional_part), lit("0"))
    )
    decimal_position = length(integer_part) + coalesce(
        exponent.try_cast("double"), lit(0.0)
    )
    return last_nonzero_position <= greatest(decimal_position, lit(0.0))


def to_quantity(text: Column, number: Column) -> Column:
    """Convert to a 32-bit integer, or null if fractional or out of range. `number` is `parse_number(text)`."""
    int_value = number.try_cast("int")
    # Fast path: most quantities are plain integers and can skip the digit check.
    return when(int_value.cast("string") == text, int_value).when(
        is_whole_number(text), int_value
    )


def to_price(text: Column, number: Column) -> Column:
    """Convert to a price, rounded half away from zero to cents. `number` is `parse_number(text)`.

    Rounding is applied to the original string, not the double. The double is only used to short-circuit
    very small and very large values, since casting `1e-999999999` to decimal would expand all its zeros.
    """
    magnitude = F.abs(number)
    return when(magnitude < 0.001, lit(0).cast(PRICE)).when(
        magnitude < 1e9, text.try_cast(PRICE)
    )


def from_cents(cents: Column) -> Column:
    """Convert integer cents to an exact decimal amount. Return null on overflow."""
    return (cents.try_cast("bigint") * expr("0.01BD")).try_cast(AMOUNT)


def line_amount(quantity: Column, price: Column) -> Column:
    """Multiply quantity by the unrounded price as doubles and round half to even to cents. Return null on overflow.

    This matches how historical amounts in the warehouse were computed. `round` and `bround` both give
    different results for some prices with three decimal places.
    """
    return from_cents(rint(quantity.cast("double") * price.cast("double") * 100))


def money_text(value: Column) -> Column:
    """Format an amount with exactly two decimal places and no thousands separators or exponent."""
    return value.cast(TOTAL).cast("string")


def total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if there are none."""
    return F.sum(amount).cast(TOTAL)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to the `TOTAL` type."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return coalesce_zero(F.sum(amount))
