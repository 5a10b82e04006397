"""Check success markers and plan compaction from a sink listing (path, size_bytes, modified_at)."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.functions.clock import HOUR
from brewline.functions.paths import (
    SUCCESS_MARKER,
    file_name,
    parent_path,
    is_data_file,
)
from brewline.operators.ordered import with_preceding_sum

SMALL_FILE_BYTES = 32 * 2**20
TARGET_FILE_BYTES = 128 * 2**20


def marker_status(files: DataFrame, delay: timedelta = HOUR) -> DataFrame:
    """Return the success marker status of each folder that contains data.

    The status is ``marked``, ``stale`` (data written after the marker), ``due`` or ``waiting``. The
    latest modification time serves as the current time, so results are as of the listing.
    """
    now = files.agg(F.max("modified_at")).scalar()
    data_modified_at = F.when(is_data_file(), F.col("modified_at"))
    folders = files.groupBy(parent_path().alias("folder")).agg(
        F.count(data_modified_at).alias("data_files"),
        F.min(data_modified_at).alias("created_at"),
        F.max(data_modified_at).alias("last_write"),
        F.max(F.when(file_name() == SUCCESS_MARKER, F.col("modified_at"))).alias(
            "marked_at"
        ),
    )
    status = (
        F.when(F.col("marked_at") >= F.col("last_write"), "marked")
        .when(F.col("marked_at").isNotNull(), "stale")
        .when(F.col("created_at") + delay <= now, "due")
        .otherwise("waiting")
    )
    return folders.filter(F.col("data_files") > 0).withColumn("status", status)


def plan_compaction_batches(
    files: DataFrame,
    small_file_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Group each folder's small files, in write order, into batches of roughly the target size.

    Empty files and single-file batches are not worth rewriting and are excluded.
    """
    size = F.col("size_bytes")
    small_files = files.filter(is_data_file() & (size > 0) & (size < small_file_bytes))
    sort_keys = ["modified_at", "path"]
    files_with_offsets = with_preceding_sum(
        small_files.withColumn("folder", parent_path()),
        ["folder"],
        sort_keys,
        size,
        "bytes_before",
    )
    batch_no = F.expr(f"bytes_before div {int(target_bytes)}").alias("batch_no")
    return (
        files_with_offsets.groupBy("folder", batch_no)
        .agg(
            F.count("*").alias("file_count"),
            F.sum(size).alias("total_bytes"),
            F.min(F.struct(*sort_keys))["path"].alias("first_path"),
            F.max(F.struct(*sort_keys))["path"].alias("last_path"),
        )
        .filter(F.col("file_count") > 1)
    )
