"""Data quality checks for orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.operators import quality
from brewline.schemas import SHOP_ORDER_SCHEMA, WEB_ORDER_SCHEMA
from brewline.sinks.table import Table
from brewline.sources.tables import read_table
from brewline.workspace import new_scratch_folder


def validate_web_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate web orders against their allowed value ranges and return the invalid ones.

    One pass writes both tables: ``validated/outcome=clean`` and ``validated/outcome=quarantine``.
    """
    validated = quality.with_rule_violations(read_table(spark, data_dir, "web_orders"))
    classified = validated.withColumn(
        "outcome", F.expr("if(reasons = '', 'clean', 'quarantine')")
    )
    path = f"{output or new_scratch_folder(spark, 'validation')}/validated"
    table = Table(spark, path, classified.schema, ["outcome"], cluster_writes=False)
    table.overwrite(classified)
    quarantine = table.read().filter("outcome = 'quarantine'")
    return quarantine.select(
        "myuuid", "event_time", "arrived_at", "coffee", "num_ordered", "reasons"
    )


def audit_producer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shop orders whose producer-derived total or dates conflict with their other fields.

    The jobs store these fields without validation, and the date determines the partition. Three
    flags indicate which checks failed.
    """
    return quality.audit_producer_fields(
        read_table(spark, data_dir, "shop_orders")
    ).select(
        "uuid",
        "event_time",
        "datereceived",
        "product",
        "number",
        "total_amount",
        "expected_total",
        "wrong_total",
        "wrong_partition",
        "wrong_received",
    )


def resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order ids in each channel, whether retries or different versions.

    The jobs do not deduplicate. A single version indicates plain retries; multiple versions mean
    that the producer changed an order under the same id.
    """
    channels = (
        ("shop", "uuid", SHOP_ORDER_SCHEMA),
        ("web", "myuuid", WEB_ORDER_SCHEMA),
    )
    shop, web = (
        quality.find_duplicate_orders(
            read_table(spark, data_dir, f"{channel}_orders"), id_col, schema.names
        ).select(F.lit(channel).alias("channel"), "*")
        for channel, id_col, schema in channels
    )
    return shop.unionByName(web)
