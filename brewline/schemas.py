"""Explicit schemas for orders, messages and output tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TIME = TimestampType()
DATE = DateType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from keyword arguments that add columns to ``base`` or override its types."""
    column_types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Shop order fields, in serialization order. The r_* fields are the date parts of datereceived.
SHOP_ORDER_SCHEMA = build_schema(
    uuid=TEXT,
    event_time=TIME,
    name=TEXT,
    address=TEXT,
    tel=TEXT,
    aba=TEXT,
    bankaccount=TEXT,
    creditcardinfo=TEXT,
    datereceived=TIME,
    r_year=TEXT,
    r_month=TEXT,
    r_day=TEXT,
    product=TEXT,
    number=INT,
    total_amount=INT,
)

# Web order fields, in serialization order. The payload does not include a price.
WEB_ORDER_SCHEMA = build_schema(
    myuuid=TEXT,
    event_time=TIME,
    name=TEXT,
    address=TEXT,
    city=TEXT,
    zipcode=TEXT,
    country=TEXT,
    email=TEXT,
    phone=TEXT,
    coffee=TEXT,
    account=TEXT,
    currency=TEXT,
    num_ordered=INT,
    ccnum=TEXT,
    ccexpiry=TEXT,
    ccsecurecode=TEXT,
    ip=TEXT,
    browser=TEXT,
)

_PRICE_INSERT_INDEX = WEB_ORDER_SCHEMA.names.index("coffee") + 1

# Stored web orders: price columns follow coffee, and columns derived from event_time come last.
ENRICHED_WEB_ORDER_SCHEMA = StructType(
    [
        *WEB_ORDER_SCHEMA[:_PRICE_INSERT_INDEX],
        *build_schema(unit_price=DOUBLE, total_amount=DOUBLE),
        *WEB_ORDER_SCHEMA[_PRICE_INSERT_INDEX:],
        *build_schema(r_year=TEXT, r_month=TEXT, r_day=TEXT, r_hour=TEXT),
    ]
)

DAY_PARTITION_COLUMNS = ("r_year", "r_month", "r_day")

# Common schema for all message sources. log_position is a string because the sequence numbers of a
# live sharded stream do not fit in 64 bits.
MESSAGE_SCHEMA = build_schema(
    source_table=TEXT,
    source_partition=TEXT,
    log_position=TEXT,
    arrived_at=TIME,
    payload=TEXT,
)
MESSAGE_KEY_COLUMNS = ("source_table", "source_partition", "log_position")

QUARANTINED_MESSAGE_SCHEMA = build_schema(
    MESSAGE_SCHEMA[:-1], reason=TEXT, bad_field=TEXT, payload=TEXT, arrived_on=DATE
)


def build_window_stats_schema(product_column: str) -> StructType:
    """Build the schema of a windowed statistics table with the given product column name."""
    return build_schema(
        window_start=TIME,
        window_end=TIME,
        **{product_column: TEXT},
        min_total_amount=DOUBLE,
        max_total_amount=DOUBLE,
        sum_total_amount=DOUBLE,
        stddev_total_amount=DOUBLE,
    )
