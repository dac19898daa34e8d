"""Synthetic customers and orders for testing a load, and the signup date lookup that links them."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, date_sub, lit, row_number

from tillroll.errors import MissingInputError
from tillroll.functions.dates import format_iso_date, parse_year_first_date
from tillroll.functions.draws import UniformSampler
from tillroll.functions.numbers import money_text, parse_integer
from tillroll.functions.text import example_email, full_name
from tillroll.operators.joins import last_per_key, join_to_aggregate
from tillroll.schemas import TEXT, WORD_LISTS

# Inclusive ranges for generated values.
SIGNUP_WINDOW_DAYS = 3650
QUANTITY_RANGE = (1, 10)
PRICE_RANGE_CENTS = (500, 20_000)

# Default vocabulary for synthetic data, used when no word lists are provided.
DEFAULT_WORDS = {
    "first": (
        "Amara",
        "Bruno",
        "Chiara",
        "Dmitri",
        "Elif",
        "Farid",
        "Greta",
        "Hiro",
        "Ines",
        "Jonas",
        "Keiko",
        "Luca",
    ),
    "last": (
        "Abara",
        "Berg",
        "Costa",
        "Duval",
        "Eriksen",
        "Fontana",
        "Haddad",
        "Ivanova",
        "Kowal",
        "Lindqvist",
        "Moreau",
        "Okafor",
    ),
    "item": (
        "Apron",
        "Blanket",
        "Candle",
        "Flask",
        "Kettle",
        "Ladle",
        "Lantern",
        "Notebook",
        "Satchel",
        "Trowel",
    ),
}

GUEST_ID = 0
_ROWS_PER_TASK = 2_000_000


def create_default_word_lists(spark: SparkSession) -> DataFrame:
    """Return `DEFAULT_WORDS` as a DataFrame with the `WORD_LISTS` schema."""
    words = [
        (kind, word) for kind, word_list in DEFAULT_WORDS.items() for word in word_list
    ]
    return spark.createDataFrame(
        [(word_no, *entry) for word_no, entry in enumerate(words)], WORD_LISTS
    )


def generate_id_range(spark: SparkSession, count: int, column: str) -> DataFrame:
    """Generate IDs 1 to `count`, scaling the number of partitions with the row count."""
    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    return spark.range(1, count + 1, numPartitions=num_partitions).toDF(column)


def random_recent_date(sampler: UniformSampler, salt: str, today: date) -> Column:
    """Return a random date in the ten years up to and including `today`."""
    return sampler.date(salt, date_sub(lit(today), SIGNUP_WINDOW_DAYS), lit(today))


def with_random_word(
    df: DataFrame, word_lists: DataFrame, kind: str, sampler: UniformSampler
) -> DataFrame:
    """Add a column named `kind` with a random word of that kind. Assumes a fixed-size vocabulary."""
    words = word_lists.filter(col("kind") == kind)
    word_count = words.count()
    if word_count == 0:
        raise MissingInputError(f"the word lists have no word of kind {kind!r}")
    indexed_words = words.select(
        (row_number().over(Window.orderBy("word_no")) - 1).alias("_index"),
        col("word").alias(kind),
    )
    return (
        df.withColumn("_index", sampler.below(kind, word_count))
        .join(indexed_words, "_index")
        .drop("_index")
    )


def generate_synthetic_customers(
    word_lists: DataFrame, count: int, seed: int, today: date
) -> DataFrame:
    """Generate customers with IDs 1 to `count` and the four columns of a customers file."""
    customer_id = col("customer_id")
    sampler = UniformSampler(seed, customer_id)
    ids = generate_id_range(word_lists.sparkSession, count, "customer_id")
    customers = with_random_word(
        with_random_word(ids, word_lists, "first", sampler), word_lists, "last", sampler
    )
    return customers.select(
        customer_id,
        full_name(col("first"), col("last")).alias("customer_name"),
        example_email(col("first"), col("last"), customer_id).alias("email"),
        format_iso_date(random_recent_date(sampler, "signup", today)).alias(
            "signup_date"
        ),
    )


def filter_usable_signups(raw_customers: DataFrame) -> DataFrame:
    """Keep rows with a valid, non-guest customer ID and a non-empty `signup_date`."""
    if raw_customers.schema["customer_id"].dataType == TEXT:
        raw_customers = raw_customers.withColumn(
            "customer_id", parse_integer(col("customer_id"))
        )
    return raw_customers.filter(
        (col("customer_id") != GUEST_ID) & (col("signup_date") != "")
    )


def build_signup_lookup(raw_customers: DataFrame, seed: int, today: date) -> DataFrame:
    """Return the signup date from each customer's last usable row, or a random recent date if it fails to parse."""
    latest = last_per_key(
        filter_usable_signups(raw_customers).select(
            "customer_id", "row_no", "signup_date"
        ),
        "customer_id",
    )
    fallback_date = random_recent_date(
        UniformSampler(seed, col("customer_id")), "unreadable signup", today
    )
    parsed = latest.select(
        "customer_id",
        "row_no",
        parse_year_first_date(col("signup_date")).alias("parsed_date"),
    )
    return parsed.withColumn("signup_date", coalesce("parsed_date", fallback_date))


def with_signup_date(
    orders: DataFrame, signups: DataFrame, key: str, seed: int, today: date
) -> DataFrame:
    """Add `found`, `known_signup` and `signup_date`. Unmatched orders get a random signup date seeded by `key`."""
    lookup = signups.select(
        "customer_id", col("parsed_date").alias("known_signup"), "signup_date"
    )
    fallback_date = random_recent_date(
        UniformSampler(seed, col(key)), "unknown customer", today
    )
    return join_to_aggregate(orders, lookup, "customer_id").select(
        *orders.columns,
        col("signup_date").isNotNull().alias("found"),
        "known_signup",
        coalesce("signup_date", fallback_date).alias("signup_date"),
    )


def with_random_order_line(
    df: DataFrame, word_lists: DataFrame, sampler: UniformSampler
) -> DataFrame:
    """Add a random `item`, `quantity` and `unit_price`. The price is a string with two decimal places."""
    return with_random_word(df, word_lists, "item", sampler).withColumns(
        {
            "quantity": sampler.integer("quantity", *QUANTITY_RANGE).cast("int"),
            "unit_price": money_text(sampler.price("price", *PRICE_RANGE_CENTS)),
        }
    )


def generate_synthetic_orders(
    word_lists: DataFrame,
    signups: DataFrame,
    count: int,
    n_customers: int,
    seed: int,
    today: date,
) -> DataFrame:
    """Generate orders 1 to `count` with the six columns of an orders file. No order predates its customer's signup."""
    if count > 0 and n_customers < 1:
        raise ValueError("orders need at least one customer")
    sampler = UniformSampler(seed, col("order_id"))
    ids = generate_id_range(word_lists.sparkSession, count, "order_id")
    orders = ids.withColumn(
        "customer_id", sampler.integer("customer", 1, max(n_customers, 1))
    )
    order_date = format_iso_date(
        sampler.date("order date", col("signup_date"), lit(today))
    ).alias("order_date")
    dated_orders = with_signup_date(orders, signups, "order_id", seed, today).select(
        "order_id", "customer_id", order_date
    )
    return with_random_order_line(dated_orders, word_lists, sampler)


def sample_by_customer(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all rows for a deterministic sample of customers.

    Sampling depends only on the customer ID and seed, so it is consistent across tables without a join.
    """
    customer_id = col("customer_id")
    return df.filter(
        customer_id.isNotNull()
        & UniformSampler(seed, customer_id).chance("sample", fraction)
    )
