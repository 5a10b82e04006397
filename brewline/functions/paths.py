"""Expressions for file paths and partition values."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"

# The name length limit on common file systems, and the characters that Spark escapes as %XX.
MAX_FOLDER_NAME_BYTES = 255
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f\x7f"#%'*/:=?\[\\\]^{]"""

# Placeholders for null and for partition values that cannot be used in a folder name.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
DIGEST_PREFIX = "__SHA256_"


def file_name(path_col: str = "path") -> Column:
    return F.substring_index(path_col, "/", -1)


def parent_path(path_col: str = "path") -> Column:
    """Return everything before the last slash, or an empty string if there is no slash."""
    return F.left(path_col, F.length(path_col) - F.length(file_name(path_col)) - 1)


def safe_partition_value(column: str) -> Column:
    """Return the partition value, or its digest if it would not round-trip as a folder name.

    A value is hashed if ``column=value`` exceeds the name length limit, or if it contains a NUL or
    could be mistaken for a digest or for null. Empty strings and nulls share a partition.
    """
    value = F.col(column)
    max_value_bytes = MAX_FOLDER_NAME_BYTES - len(f"{column}=")
    escaped = F.regexp_replace(value, _ESCAPED_CHARS_PATTERN, "%XX")
    is_too_long = (F.octet_length(value) > max_value_bytes // 3) & (
        F.octet_length(escaped) > max_value_bytes
    )
    is_reserved = value.startswith(DIGEST_PREFIX) | (value == NULL_PARTITION_VALUE)
    digest = F.concat(F.lit(DIGEST_PREFIX), F.sha2(value, 256))
    return F.when(is_too_long | is_reserved | value.contains("\0"), digest).when(
        value != "", value
    )


def partition_name(column: str, value: str | None) -> str:
    """Return the partition folder name that Spark writes for a value."""
    escaped = re.sub(
        _ESCAPED_CHARS_PATTERN,
        lambda match: f"%{ord(match[0]):02X}",
        value or NULL_PARTITION_VALUE,
    )
    return f"{column}={escaped}"


def is_data_file(path_col: str = "path") -> Column:
    """Check that a file is not hidden. Readers skip names starting with a dot or an underscore."""
    return ~F.left(file_name(path_col), F.lit(1)).isin(".", "_")
