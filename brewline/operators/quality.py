"""Data quality checks for order fields, which the jobs store without validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.functions.clock import date_parts
from brewline.functions.pricing import MENU_PRICES, menu_price
from brewline.schemas import DAY_PARTITION_COLUMNS

# Value ranges and formats expected from producers.
QUANTITY_RANGE = (1, 10)
DAYS_SINCE_RECEIVED_RANGE = (0, 5)
CARD_PATTERN = r"\A[0-9]{4}(-[0-9]{4}){3}\z"
EXPIRY_PATTERN = r"\A(0[1-9]|1[0-2])/[0-9]{4}\z"
SECURITY_CODE_PATTERN = r"\A[0-9]{3}\z"


def with_rule_violations(orders: DataFrame) -> DataFrame:
    """Add ``reasons``: a comma-separated list of the rules a web order violates, empty if none."""
    expiry = F.col("ccexpiry")
    has_expiry = expiry.rlike(EXPIRY_PATTERN)
    expiry_month = expiry.substr(4, 4).try_cast("int") * 12 + expiry.substr(
        1, 2
    ).try_cast("int")
    order_month = F.year("event_time") * 12 + F.month("event_time")
    rules = {
        "id": F.col("myuuid") != "",
        "time": F.col("event_time").isNotNull(),
        "coffee": F.col("coffee").isin(*MENU_PRICES),
        "quantity": F.col("num_ordered").between(*QUANTITY_RANGE),
        "card": F.col("ccnum").rlike(CARD_PATTERN),
        "expiry": has_expiry,
        "expired": ~_null_as_false(has_expiry & (expiry_month < order_month)),
        "code": F.col("ccsecurecode").rlike(SECURITY_CODE_PATTERN),
    }
    violations = [F.when(~_null_as_false(rule), name) for name, rule in rules.items()]
    return orders.withColumn("reasons", F.concat_ws(",", *violations))


def audit_producer_fields(orders: DataFrame) -> DataFrame:
    """Return shop orders whose total, partition date or received date contradicts other fields.

    Adds ``expected_total`` and the flags ``wrong_total``, ``wrong_partition``, ``wrong_received``.
    """
    expected = (menu_price("product") * F.col("number")).cast("bigint")
    expected_partition = F.array(
        *date_parts("datereceived", DAY_PARTITION_COLUMNS).values()
    )
    partition_mismatch = expected_partition.cast("array<string>") != F.array(
        *DAY_PARTITION_COLUMNS
    )
    age_days = F.datediff("event_time", "datereceived")
    audited = orders.withColumns(
        {
            "expected_total": expected,
            "wrong_total": expected.isNotNull()
            & ~expected.eqNullSafe(F.col("total_amount")),
            "wrong_partition": F.col("datereceived").isNotNull() & partition_mismatch,
            "wrong_received": _null_as_false(
                ~age_days.between(*DAYS_SINCE_RECEIVED_RANGE)
            ),
        }
    )
    return audited.filter("wrong_total OR wrong_partition OR wrong_received")


def find_duplicate_orders(
    orders: DataFrame, id_col: str, fields: Sequence[str]
) -> DataFrame:
    """Return each duplicate ID with its count and number of distinct ``versions`` of ``fields``.

    Each version is shuffled as a 128-bit digest instead of the full order. Digests only need to be
    unique within an order ID.
    """
    # xxhash64 skips nulls, so add a null indicator after each field.
    hash_inputs = [part for name in fields for part in (F.col(name), F.isnull(name))]
    digest = F.xxhash64(*hash_inputs), F.xxhash64(*reversed(hash_inputs))
    versions = (
        orders.filter(F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("order_id"), *digest)
        .agg(
            F.count("*").alias("copies"),
            F.min("arrived_at").alias("earliest"),
            F.max("arrived_at").alias("latest"),
        )
    )
    return (
        versions.groupBy("order_id")
        .agg(
            F.sum("copies").alias("times_received"),
            F.count("*").alias("versions"),
            F.min("earliest").alias("first_arrived_at"),
            F.max("latest").alias("last_arrived_at"),
        )
        .filter(F.col("times_received") > 1)
    )


def _null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))
