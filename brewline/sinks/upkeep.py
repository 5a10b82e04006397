"""Table maintenance: compaction, merging late-arriving data and PII erasure.

Each operation is idempotent and rewrites only the affected partitions. Stop the job that appends
to the table before running one.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewline.functions.identity import extract_emails, normalize_email
from brewline.operators.file_listing import TARGET_FILE_BYTES
from brewline.operators.joins import join_null_safe
from brewline.schemas import MESSAGE_KEY_COLUMNS
from brewline.sinks.table import Table
from brewline.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)

# Broadcast threshold for the emails to erase, including per-entry hash table overhead.
MAX_BROADCAST_EMAIL_BYTES = 128 * 2**20
_BYTES_PER_ENTRY = 64

# Web order fields that identify a person or a payment card.
PII_FIELDS = (
    "name",
    "address",
    "city",
    "zipcode",
    "email",
    "phone",
    "account",
    "ccnum",
    "ccexpiry",
    "ccsecurecode",
    "ip",
)


def get_partition_sizes(table: Table) -> DataFrame:
    """Return the file count (``files``) and ``size_bytes`` per partition from a fresh listing."""
    return (
        table.files()
        .groupBy(*table.partition_by)
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("size_bytes"))
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact the partitions that would fit in fewer files of about ``target_bytes`` each.

    Each output file is written by its own task. Rows are distributed by a hash of their source
    file and row index rather than their content, so file sizes stay even regardless of data skew.
    """
    table.recover()
    partition_cols = list(table.partition_by)
    # The unpartitioned window processes only one row per table partition.
    cumulative_tasks = F.sum("needed").over(Window.orderBy(*partition_cols))
    plan_df = (
        get_partition_sizes(table)
        .withColumn(
            "needed", F.expr(f"greatest(ceil(size_bytes / {target_bytes:d}), 1)")
        )
        .filter("needed < files")
        .select(*partition_cols, "needed", cumulative_tasks.alias("end_task"))
    )
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    task_id = F.expr("int(end_task - needed + pmod(origin, needed))")
    with scratch_folder(table.spark, "compaction") as scratch_dir:
        # Materialize so that Spark picks a broadcast or shuffle join from the plan's actual size.
        plan_df = materialize(plan_df, "plan", scratch_dir)
        (num_tasks,) = plan_df.agg(F.max("end_task")).first()
        if num_tasks:
            df = table.read_partitions_of(plan_df, origin=position_hash)
            repartitioned_df = join_null_safe(
                df, plan_df, partition_cols
            ).repartitionById(num_tasks, task_id)
            table.replace_partitions(repartitioned_df, arranged=True)


def merge_backlog(table: Table, backlog_df: DataFrame, name: str) -> None:
    """Rewrite each partition in ``backlog_df`` with the union of its existing and new rows.

    Identical orders are valid, so row content cannot show whether a backlog was already merged.
    ``name`` serves as the idempotency key instead.
    """
    table.recover()
    if not table.has_applied(name):
        new_df = backlog_df.select(table.schema.names)
        table.replace_partitions(
            table.read_partitions_of(new_df).unionByName(new_df), name
        )


def erase_customers(
    table: Table, requests: DataFrame, broadcast_bytes: int = MAX_BROADCAST_EMAIL_BYTES
) -> None:
    """Null out the PII fields of web orders whose email appears in ``requests``.

    A scan of the email column finds the partitions to rewrite. If the emails can be broadcast,
    the rewrite avoids shuffling the orders. If the table has an ``erased`` column, it is set to
    true for the matching orders.
    """
    table.recover()
    updates = {
        name: F.expr(f"if(requested IS NULL, {name}, NULL)") for name in PII_FIELDS
    }
    if "erased" in table.schema.names:
        updates["erased"] = F.expr("erased OR requested IS NOT NULL")
    join_cond = normalize_email() == F.col("requested")
    with scratch_folder(table.spark, "erasure") as scratch_dir:
        emails_df = _materialize_erasure_emails(requests, scratch_dir)
        (size_bytes,) = emails_df.agg(
            F.sum(F.octet_length("requested") + _BYTES_PER_ENTRY)
        ).first()
        if can_broadcast := (size_bytes or 0) <= broadcast_bytes:
            emails_df = F.broadcast(emails_df)
        affected_df = table.read_partitions_of(
            table.read().join(emails_df, join_cond, "left_semi")
        )
        erased_df = affected_df.join(emails_df, join_cond, "left").withColumns(updates)
        table.replace_partitions(erased_df, arranged=can_broadcast)
    warn_about_orphaned_folders(table)


def erase_quarantined_payloads(quarantine: Table, requests: DataFrame) -> None:
    """Null out quarantined payloads that contain an email listed in ``requests``.

    A malformed payload cannot be redacted field by field, so it is removed entirely. The row is
    retained as a record of the message's arrival and the reason it was quarantined.
    """
    quarantine.recover()
    join_keys = [*MESSAGE_KEY_COLUMNS, *quarantine.partition_by]
    with scratch_folder(quarantine.spark, "erasure") as scratch_dir:
        emails_df = _materialize_erasure_emails(requests, scratch_dir)
        exploded_df = quarantine.read().select(
            *join_keys, F.explode(extract_emails()).alias("email")
        )
        matched_df = exploded_df.join(
            emails_df, normalize_email() == F.col("requested"), "left_semi"
        )
        matched_df = materialize(
            matched_df.selectExpr(*join_keys, "true AS is_hit").distinct(),
            "hits",
            scratch_dir,
        )
        affected_df = quarantine.read_partitions_of(matched_df)
        redacted_payload = F.expr("if(is_hit, NULL, payload)")
        erased_df = join_null_safe(
            affected_df, matched_df, join_keys, "left"
        ).withColumn("payload", redacted_payload)
        quarantine.replace_partitions(erased_df)
    warn_about_orphaned_folders(quarantine)


def _materialize_erasure_emails(requests: DataFrame, scratch_dir: str) -> DataFrame:
    """Materialize the distinct, normalized emails in ``requests``.

    If the result is too large to broadcast, joining it is then a plain shuffle on both sides, the
    only plan shape in which Spark's skew join optimization splits the partition of a hot key.
    """
    emails_df = (
        requests.select(normalize_email().alias("requested")).dropna().distinct()
    )
    return materialize(emails_df, "emails", scratch_dir)


def warn_about_orphaned_folders(table: Table) -> None:
    for path in table.leftovers():
        log.warning(
            "%s is no part of the table but may hold personal data; delete it", path
        )
