"""Generate synthetic customers and orders files of any size. A seed yields the same rows regardless of partitioning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.errors import MissingInputError
from tillroll.operators import synthetic
from tillroll.operators.conform import conform_to_schema, create_empty_df
from tillroll.schemas import CUSTOMER_FEED, CUSTOMER_FIELDS, ID, INT, TEXT, schema_of
from tillroll.sources.csv_files import read_written_csv, write_csv
from tillroll.sources.tables import read_table
from tillroll.sources.workspace import Workspace

SEED = 0
# The as-of date of the current customers file.
TODAY = date(2025, 3, 31)

_ORDERS_WITH_SIGNUP_SCHEMA = schema_of(
    order_id=ID,
    customer_id=ID,
    signup_date=TEXT,
    order_date=TEXT,
    item=TEXT,
    quantity=INT,
    unit_price=TEXT,
)


def write_customers_file(
    word_lists: DataFrame, n_customers: int, seed: int, today: date, output: str
) -> DataFrame:
    """Write `n_customers` synthetic customers to `<output>/customers` as CSV and read them back."""
    folder = f"{output}/customers"
    write_csv(
        synthetic.generate_synthetic_customers(word_lists, n_customers, seed, today),
        folder,
    )
    return conform_to_schema(
        read_written_csv(word_lists.sparkSession, folder), CUSTOMER_FIELDS
    )


def write_input_files(
    word_lists: DataFrame,
    n_customers: int,
    n_orders: int,
    seed: int,
    today: date,
    output: str,
) -> tuple[DataFrame, DataFrame]:
    """Write matching `<output>/customers` and `<output>/orders` as CSV and read both back."""
    customers = write_customers_file(word_lists, n_customers, seed, today, output)
    signups = synthetic.build_signup_lookup(
        customers.withColumn("row_no", col("customer_id")), seed, today
    )
    folder = f"{output}/orders"
    write_csv(
        synthetic.generate_synthetic_orders(
            word_lists, signups, n_orders, n_customers, seed, today
        ),
        folder,
    )
    return customers, read_written_csv(word_lists.sparkSession, folder)


def generate_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = SEED,
    today: date = TODAY,
) -> DataFrame:
    """Generate a customers file with the real feed's row count and synthetic names, emails and signup dates."""
    n_customers = read_table(spark, data_dir, "customer_feed").count()
    return write_customers_file(
        read_table(spark, data_dir, "word_lists"),
        n_customers,
        seed,
        today,
        Workspace(spark, output).folder,
    )


def generate_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = SEED,
    today: date = TODAY,
) -> DataFrame:
    """Generate both files with the real feeds' row counts and return the orders with their customer's signup date."""
    row_counts = (
        read_table(spark, data_dir, table).count()
        for table in ("customer_feed", "order_feed")
    )
    word_lists = read_table(spark, data_dir, "word_lists")
    customers, orders = write_input_files(
        word_lists, *row_counts, seed, today, Workspace(spark, output).folder
    )
    typed_orders = orders.withColumn("customer_id", col("customer_id").cast(ID))
    return conform_to_schema(
        typed_orders.join(
            customers.select("customer_id", "signup_date"), "customer_id"
        ),
        _ORDERS_WITH_SIGNUP_SCHEMA,
    )


def signup_lookup(
    spark: SparkSession, data_dir: str, seed: int = SEED, today: date = TODAY
) -> DataFrame:
    """Return each customer's signup date from their last usable row, with a fallback for unparseable dates.

    If the customers file is missing, the lookup is empty so that orders can still be generated.
    """
    try:
        customers = read_table(spark, data_dir, "customer_feed")
    except MissingInputError:
        customers = create_empty_df(spark, CUSTOMER_FEED)
    return synthetic.build_signup_lookup(customers, seed, today)


def order_signup_or_default(
    spark: SparkSession, data_dir: str, seed: int = SEED, today: date = TODAY
) -> DataFrame:
    """Look up the customer's signup date for each incoming order, with a fallback for unknown customers."""
    orders = read_table(spark, data_dir, "order_feed").select("row_no", "customer_id")
    return synthetic.with_signup_date(
        orders, signup_lookup(spark, data_dir, seed, today), "row_no", seed, today
    )
