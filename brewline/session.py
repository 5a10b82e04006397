"""Spark session settings required by the library."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Producers send UTC timestamps without a time zone.
    "spark.sql.session.timeZone": "UTC",
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Join keys such as account, email or timestamp can be heavily skewed. Splitting the skewed
    # partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied only while the library writes a table.
WRITE_SETTINGS = {
    # The default, INT96, has no statistics, so readers could not skip row groups by timestamp.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings. Every source calls this before it reads."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str, web_ui: bool = False) -> SparkSession:
    """Build a session for the CLI; master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", web_ui)
    return configure_session(builder.getOrCreate())


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that scale with data volume."""
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, skipping those already set to the requested value.

    A streaming query clones the session when it starts, so this can scope settings to one query.
    """
    current_values = {key: spark.conf.get(key, None) for key in settings}
    to_restore = {
        key: value for key, value in current_values.items() if value != settings[key]
    }
    try:
        for key in to_restore:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
