"""DataFrame helpers for row keys, derived columns and deterministic training samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**62


def row_key(*content_cols: str) -> Column:
    """Build a join key from the id and a hash of ``content_cols``. Handles null and duplicate ids."""
    hash_inputs = [
        expr for name in content_cols for expr in (F.isnull(name), F.col(name))
    ]
    # Make the hash nullable so its type is unchanged when read back. Otherwise a join would cast
    # the key, and a later operation on the same key would trigger another shuffle.
    return F.struct(
        "doc_id", F.try_add(F.xxhash64(*hash_inputs), F.lit(0)).alias("mark")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    temp_col = unique_column_name(df, "_record")
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def hash_fraction(*columns: str | Column) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(_HASH_RANGE)) / _HASH_RANGE


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, with deterministic selection and order.

    Rows are pre-filtered within each partition, so little more than the sample is shuffled.
    """
    row_hash = hash_fraction(*df.columns)
    candidates = df.filter(row_hash < 1.25 * max_rows / max(df.count(), 1))
    return candidates.distinct().orderBy(row_hash).limit(max_rows)
