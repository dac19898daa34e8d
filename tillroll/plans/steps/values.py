"""Jobs that show the output of each column-level transformation alongside the raw text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, trim
from pyspark.sql.types import BooleanType

from tillroll.functions import dates, numbers, text
from tillroll.functions.draws import UniformSampler
from tillroll.operators import synthetic
from tillroll.operators.cleaning import check_orders, nullify_missing_values
from tillroll.operators.conform import conform_to_schema
from tillroll.plans.exchange.files import format_warehouse_as_text
from tillroll.plans.samples.generators import SEED, TODAY
from tillroll.schemas import ID, INT, PRICE, schema_of
from tillroll.sources.tables import read_history, read_table


def orders_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order feed with empty strings and missing-value markers replaced by null, otherwise unchanged."""
    return nullify_missing_values(read_table(spark, data_dir, "order_feed"))


def title_cased_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's raw and title-cased name."""
    title_cased = text.title_case(text.null_if_missing(col("customer_name")))
    return read_table(spark, data_dir, "customer_feed").select(
        "row_no", "customer_name", title_cased.alias("title_cased")
    )


def parsed_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's raw date string and parsed date, which is null if parsing fails."""
    return read_table(spark, data_dir, "order_feed").select(
        "row_no", "order_date", dates.parse_date(col("order_date")).alias("day")
    )


def parsed_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's quantity and price without rounding. Non-numeric values become null."""
    parsed_columns = (
        numbers.parse_number(col(name)).alias(name)
        for name in ("quantity", "unit_price")
    )
    return read_table(spark, data_dir, "order_feed").select("row_no", *parsed_columns)


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid order's amount alongside its raw quantity and price."""
    amount = numbers.line_amount(
        numbers.parse_number(col("quantity")), numbers.parse_number(col("unit_price"))
    )
    valid_df = check_orders(read_table(spark, data_dir, "order_feed")).good_raw
    return valid_df.select(
        "row_no", "quantity", "unit_price", amount.alias("order_amount")
    )


def conformed_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each order's quantity and price to the warehouse types. Failed casts become null and set `misfit`."""
    quantity = col("quantity")
    price = col("unit_price")
    typed_columns = {
        "quantity": numbers.to_quantity(quantity, numbers.parse_number(quantity)),
        "unit_price": numbers.to_price(price, numbers.parse_number(price)),
    }
    cast_failures = [
        value.isNull() & ~text.is_missing(col(name))
        for name, value in typed_columns.items()
    ]
    df = read_table(spark, data_dir, "order_feed").withColumns(
        typed_columns | {"misfit": cast_failures[0] | cast_failures[1]}
    )
    return conform_to_schema(
        df, schema_of(row_no=ID, quantity=INT, unit_price=PRICE, misfit=BooleanType())
    )


def signup_dates_or_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each customer row's year-first signup date, defaulting to the file's as-of date."""
    signup_date = dates.parse_date_or_default(col("signup_date"), lit(TODAY))
    return read_table(spark, data_dir, "customer_feed").select(
        "row_no", signup_date.alias("signup_date")
    )


def formatted_dates_and_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse row's dates and monetary values as strings in the export format."""
    return format_warehouse_as_text(read_history(spark, data_dir)).select(
        "order_id", "signup_date", "order_date", "unit_price", "order_amount"
    )


def composed_names_and_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short name and an example address for every customer row, from the first and last word of its name."""
    name = trim(text.null_if_missing(col("customer_name")))
    first_name = substring_index(name, " ", 1)
    last_name = substring_index(name, " ", -1)
    return read_table(spark, data_dir, "customer_feed").select(
        "row_no",
        text.full_name(first_name, last_name).alias("customer_name"),
        text.example_email(first_name, last_name, col("customer_id")).alias("email"),
    )


def days_drawn_since_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every customer row with a signup date, a repeatable random day from then to the file's own day."""
    signups = read_table(spark, data_dir, "customer_feed").select(
        "row_no", dates.parse_date(col("signup_date")).alias("signup_date")
    )
    return signups.withColumn(
        "drawn_day",
        UniformSampler(SEED, col("row_no")).date(
            "order date", col("signup_date"), lit(TODAY)
        ),
    )


def drawn_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a seeded random item, quantity and price for each row of the order feed."""
    df = read_table(spark, data_dir, "order_feed").select("row_no")
    return synthetic.with_random_order_line(
        df,
        read_table(spark, data_dir, "word_lists"),
        UniformSampler(SEED, col("row_no")),
    )
