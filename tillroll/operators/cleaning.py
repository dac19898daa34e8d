"""Clean and validate the customers and orders files, separating valid rows from invalid ones."""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, lit, struct, when

from tillroll.functions.dates import parse_date
from tillroll.functions.numbers import (
    is_whole_number,
    line_amount,
    parse_integer,
    parse_number,
    to_price,
    to_quantity,
)
from tillroll.functions.text import is_missing, null_if_missing, title_case
from tillroll.operators.conform import require_columns
from tillroll.schemas import REQUIRED_COLUMNS, TEXT
from tillroll.session import cached_expressions

FAULTS = "faults"
IS_GOOD = "is_good"


@dataclass(frozen=True)
class _ValidationRule:
    """A field-level failure condition that invalidates a row, and the error details to report."""

    column: str
    broken: Column
    reason: Column
    raw_value: Column

    def fault(self) -> Column:
        details = (
            lit(self.column).alias("column_name"),
            self.raw_value.alias("raw_value"),
            self.reason.alias("reason"),
        )
        return when(self.broken, struct(*details))


@dataclass(frozen=True)
class _CleaningSpec:
    """Cleaning logic for one file type. Each entry in `steps` adds intermediate columns that later steps may use."""

    steps: list[dict[str, Column]]
    cleaned: dict[str, Column]
    rules: list[_ValidationRule]

    @cached_property
    def verdict(self) -> Column:
        # Wrap the flag in a generator (explode) to block predicate pushdown. Otherwise the optimizer would
        # inline every parsing expression into the filter and evaluate it several times per row.
        return explode(
            array(~reduce(operator.or_, (rule.broken for rule in self.rules)))
        ).alias(IS_GOOD)

    @cached_property
    def faults(self) -> Column:
        return array_compact(array(*(rule.fault() for rule in self.rules))).alias(
            FAULTS
        )


class ValidatedRows:
    """Raw rows validated field by field. Each row is either valid (`good`) or invalid (`bad`).

    Columns outside the file's schema, such as `row_no` or `delivered_on`, pass through to both outputs.
    """

    def __init__(self, raw: DataFrame, spec: _CleaningSpec):
        self._raw_columns = raw.columns
        self._recipe = spec
        self._rows = reduce(DataFrame.withColumns, spec.steps, raw).select(
            "*", spec.verdict
        )

    @property
    def flagged(self) -> DataFrame:
        """All rows, cleaned where possible, with an `is_good` flag. Invalid fields are null."""
        cleaned = self._recipe.cleaned
        output_columns = dict.fromkeys([*self._raw_columns, *cleaned])
        return self._rows.withColumns(cleaned).select(*output_columns, IS_GOOD)

    @property
    def good(self) -> DataFrame:
        """The valid rows, cleaned and typed."""
        return self.flagged.filter(IS_GOOD).drop(IS_GOOD)

    @property
    def good_raw(self) -> DataFrame:
        """The valid rows, unchanged."""
        return self._rows.filter(IS_GOOD).select(*self._raw_columns)

    @property
    def bad(self) -> DataFrame:
        """The invalid rows, unchanged, with `faults`: the column name, raw value and reason for each invalid field."""
        return self._rows.filter(~col(IS_GOOD)).select(
            *self._raw_columns, self._recipe.faults
        )


def check_customers(raw: DataFrame) -> ValidatedRows:
    """Validate a customers file. Cleaning title-cases the name, parses the signup date and nulls missing values."""
    require_columns(raw, REQUIRED_COLUMNS["customers"], "the customers file")
    return ValidatedRows(
        raw,
        _build_customer_spec(
            _get_string_id_columns(raw, "customer_id"), "email" in raw.columns
        ),
    )


def check_orders(raw: DataFrame) -> ValidatedRows:
    """Validate an orders file. Cleaning parses the date and numeric fields and adds `order_amount`.

    The amount is computed from the original price, before it is rounded to cents.
    """
    require_columns(raw, REQUIRED_COLUMNS["orders"], "the orders file")
    return ValidatedRows(
        raw, _build_order_spec(_get_string_id_columns(raw, "order_id", "customer_id"))
    )


def nullify_missing_values(
    df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace missing-value markers with null in the given string columns (all string columns by default)."""
    selected_columns = set(df.columns if columns is None else columns)
    string_columns = [
        field.name
        for field in df.schema
        if field.dataType == TEXT and field.name in selected_columns
    ]
    return df.withColumns({name: null_if_missing(col(name)) for name in string_columns})


def _get_string_id_columns(raw: DataFrame, *id_columns: str) -> tuple[str, ...]:
    """Return the string-typed id columns. CSV ids are strings and need validation; typed feeds have numeric ids."""
    return tuple(name for name in id_columns if raw.schema[name].dataType == TEXT)


def _parse_failure_rule(
    column: str, parsed_column: str, reason: Column
) -> _ValidationRule:
    return _ValidationRule(
        column,
        col(parsed_column).isNull() & ~is_missing(col(column)),
        reason,
        col(column),
    )


def _build_id_spec(id_columns: tuple[str, ...]) -> _CleaningSpec:
    return _CleaningSpec(
        steps=(
            [{f"_{name}": parse_integer(col(name)) for name in id_columns}]
            if id_columns
            else []
        ),
        cleaned={name: col(f"_{name}") for name in id_columns},
        rules=[
            _parse_failure_rule(name, f"_{name}", lit("not_an_integer"))
            for name in id_columns
        ],
    )


@cached_expressions
def _build_customer_spec(text_ids: tuple[str, ...], has_email: bool) -> _CleaningSpec:
    id_spec = _build_id_spec(text_ids)
    cleaned = {
        "customer_name": title_case(null_if_missing(col("customer_name"))),
        "signup_date": col("_day"),
    }
    if has_email:
        cleaned["email"] = null_if_missing(col("email"))
    return _CleaningSpec(
        steps=[*id_spec.steps, {"_day": parse_date(col("signup_date"))}],
        cleaned=id_spec.cleaned | cleaned,
        rules=[
            *id_spec.rules,
            _parse_failure_rule("signup_date", "_day", lit("not_a_date")),
        ],
    )


@cached_expressions
def _build_order_spec(text_ids: tuple[str, ...]) -> _CleaningSpec:
    id_spec = _build_id_spec(text_ids)
    raw_quantity = col("quantity")
    raw_price = col("unit_price")
    exact_quantity = col("_units")
    exact_price = col("_exact_price")
    quantity = col("_quantity")
    price = col("_price")
    amount = col("_amount")
    steps = [
        {
            "_day": parse_date(col("order_date")),
            "_units": parse_number(raw_quantity),
            "_exact_price": parse_number(raw_price),
        },
        {
            "_quantity": to_quantity(raw_quantity, exact_quantity),
            "_price": to_price(raw_price, exact_price),
        },
        {"_amount": line_amount(quantity, exact_price)},
    ]
    cleaned = {
        "order_date": col("_day"),
        "item": null_if_missing(col("item")),
        "quantity": quantity,
        "unit_price": price,
        "order_amount": amount,
    }
    quantity_error = (
        when(exact_quantity.isNull(), "not_a_number")
        .when(is_whole_number(raw_quantity), "overflow")
        .otherwise("fraction")
    )
    price_error = when(exact_price.isNull(), "not_a_number").otherwise("overflow")
    amount_overflows = amount.isNull() & quantity.isNotNull() & price.isNotNull()
    rules = [
        _parse_failure_rule("order_date", "_day", lit("not_a_date")),
        _parse_failure_rule("quantity", "_quantity", quantity_error),
        _parse_failure_rule("unit_price", "_price", price_error),
        _ValidationRule(
            "order_amount", amount_overflows, lit("overflow"), lit(None).cast(TEXT)
        ),
    ]
    return _CleaningSpec(
        [*id_spec.steps, *steps], id_spec.cleaned | cleaned, [*id_spec.rules, *rules]
    )
