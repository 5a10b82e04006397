"""Customer account and payment card analytics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.operators import linking, segments, sketches
from brewline.sinks.table import Table
from brewline.sources.tables import read_table, stream_table
from brewline.streaming.aggregations import card_velocity
from brewline.streaming.runner import StateProfile, drain_to_files
from brewline.workspace import materialize, new_scratch_folder


def approx_accounts_per_hour(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate hourly and daily distinct accounts per coffee from stored hourly sketches.

    Distinct counts are not additive, but sketches are mergeable, so longer periods need no rescan
    of the orders. Each run overwrites only the day partitions present in its input.
    """
    hourly_sketches = sketches.build_hourly_account_sketches(
        read_table(spark, data_dir, "web_orders")
    )
    hourly_sketches = hourly_sketches.withColumn("day", F.to_date("window_start"))
    path = f"{output or new_scratch_folder(spark, 'sketches')}/hourly_accounts"
    table = Table(spark, path, hourly_sketches.schema, ["day"])
    table.replace_partitions(hourly_sketches)
    hourly, daily = (
        sketches.estimate_distinct_accounts(table.read(), grain)
        for grain in ("hour", "day")
    )
    return hourly.unionByName(daily)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts, cards and IP addresses that appear in at least 1% of web orders.

    These hot keys would overload one shard or task if their column were the partition key. Counts
    are approximate; values below half that share are never returned.
    """
    orders = read_table(spark, data_dir, "web_orders")
    return sketches.find_heavy_hitters(orders, ("account", "ccnum", "ip"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group web accounts into connected components by shared cards and emails.

    Links are transitive, which exposes one person or fraud ring behind many accounts. Each group
    is identified by its smallest account.
    """
    return linking.find_linked_accounts(read_table(spark, data_dir, "web_orders"))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web account's ordering profile and assign it to one of four learned segments.

    The features are the shares of the three coffees and the typical number of cups. Segmentation
    is deterministic for a given set of orders.
    """
    profiles = segments.account_profiles(read_table(spark, data_dir, "web_orders"))
    return segments.with_segments(materialize(profiles, "account-profiles"))


def stream_card_velocity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit alerts for cards used in five or more distinct web orders within one minute.

    This pattern indicates card testing fraud. Retries and punctuation in the card number are
    ignored.
    """
    alerts = card_velocity(stream_table(spark, data_dir, "web_orders"))
    return drain_to_files(
        alerts,
        output or new_scratch_folder(spark, "card-velocity"),
        StateProfile.PER_ORDER,
    )
