"""Schemas of the shop's tables."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
DAY = DateType()
TIMESTAMP = TimestampType()


def schema_of(**column_types) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The columns of the two input files, in their usual order.
CUSTOMER_FIELDS = schema_of(
    customer_id=ID, customer_name=TEXT, email=TEXT, signup_date=TEXT
)
ORDER_FIELDS = schema_of(
    order_id=ID,
    customer_id=ID,
    order_date=TEXT,
    item=TEXT,
    quantity=TEXT,
    unit_price=TEXT,
)
FILE_COLUMNS = {
    "customers": tuple(CUSTOMER_FIELDS.names),
    "orders": tuple(ORDER_FIELDS.names),
}

DATE_COLUMNS = {"customers": "signup_date", "orders": "order_date"}

# The email column is optional because it is never loaded into the warehouse.
REQUIRED_COLUMNS = {
    source: tuple(c for c in columns if c != "email")
    for source, columns in FILE_COLUMNS.items()
}

CUSTOMER_FEED = StructType([*schema_of(row_no=ID), *CUSTOMER_FIELDS])
CUSTOMER_SNAPSHOTS = StructType(
    [*schema_of(row_no=ID, delivered_on=DAY), *CUSTOMER_FIELDS]
)
ORDER_FEED = StructType([*schema_of(row_no=ID, delivered_on=DAY), *ORDER_FIELDS])
CSV_RECORDS = schema_of(row_no=ID, file_name=TEXT, header=TEXT, record=TEXT)
ERASURE_REQUESTS = schema_of(row_no=ID, requested_on=DAY, customer_id=ID)
WORD_LISTS = schema_of(word_no=ID, kind=TEXT, word=TEXT)

WAREHOUSE = schema_of(
    customer_id=ID,
    customer_name=TEXT,
    signup_date=DAY,
    order_id=ID,
    order_date=DAY,
    item=TEXT,
    quantity=INT,
    unit_price=PRICE,
    order_amount=AMOUNT,
)

# The tables in a data folder, each stored as `<name>.parquet`.
TABLES = {
    "customer_feed": CUSTOMER_FEED,
    "customer_snapshots": CUSTOMER_SNAPSHOTS,
    "order_feed": ORDER_FEED,
    "customer_orders": WAREHOUSE,
    "customer_csv": CSV_RECORDS,
    "order_csv": CSV_RECORDS,
    "partner_csv": CSV_RECORDS,
    "erasure_requests": ERASURE_REQUESTS,
    "word_lists": WORD_LISTS,
}
