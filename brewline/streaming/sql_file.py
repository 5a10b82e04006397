"""Parse a job definition from a script of semicolon-separated Spark SQL statements.

A job consists of three kinds of statement::

    CREATE TEMPORARY VIEW sales USING orders OPTIONS (delay '5 seconds', window '1 minute');
    CREATE TABLE stats (...) USING parquet PARTITIONED BY (...) OPTIONS (marker_delay '1 hour');
    INSERT INTO stats SELECT ...;

The first declares the job's order stream and the second a sink; they accept the options of
``SqlJob.declare_source`` and ``declare_sink``. Only the outer structure of each is parsed here.
Spark parses the columns, intervals and queries, and any other temporary view or function.
"""

import re
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from brewline.streaming.sql_job import SqlJob

_REGEX_FLAGS = re.IGNORECASE | re.DOTALL
_QUOTED_REGEX = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_COMMENT_PATTERN = re.compile(
    rf"({_QUOTED_REGEX})|--[^\n]*|/\*(?!\+).*?\*/", _REGEX_FLAGS
)
_STATEMENT_PATTERN = re.compile(rf"(?:{_QUOTED_REGEX}|[^;])+", _REGEX_FLAGS)

_CREATE_TEMP_REGEX = r"CREATE\s+(?:OR\s+REPLACE\s+)?TEMP(?:ORARY)?\s+"
_OPTIONS_CLAUSE_REGEX = r"(?:\s*OPTIONS\s*\((?P<options>[^()]*)\))?"
_SOURCE_PATTERN = re.compile(
    rf"{_CREATE_TEMP_REGEX}VIEW\s+(?P<name>\w+)\s+USING\s+orders{_OPTIONS_CLAUSE_REGEX}",
    _REGEX_FLAGS,
)
_SINK_PATTERN = re.compile(
    r"CREATE\s+TABLE\s+(?P<name>\w+)\s*\((?P<columns>.+)\)\s*USING\s+parquet"
    rf"(?:\s+PARTITIONED\s+BY\s*\((?P<keys>[^()]*)\))?{_OPTIONS_CLAUSE_REGEX}",
    _REGEX_FLAGS,
)
_OPTION_PATTERN = re.compile(r"\s*(\w+)\s*=?\s*('[^']*')\s*")


def add_statements(job: SqlJob, script: str, orders: DataFrame) -> None:
    """Register and validate the statements in ``script`` without starting queries or writing data."""
    spark = orders.sparkSession
    sql_without_comments = _COMMENT_PATTERN.sub(lambda match: match[1] or " ", script)
    for statement in filter(
        None, map(str.strip, _STATEMENT_PATTERN.findall(sql_without_comments))
    ):
        if source_match := _SOURCE_PATTERN.fullmatch(statement):
            intervals = _parse_interval_options(
                spark, source_match["options"], "delay", "window"
            )
            job.declare_source(source_match["name"], orders, **intervals)
        elif sink_match := _SINK_PATTERN.fullmatch(statement):
            partition_columns = re.findall(r"\w+", sink_match["keys"] or "")
            intervals = _parse_interval_options(
                spark, sink_match["options"], "marker_delay"
            )
            job.declare_sink(
                sink_match["name"],
                sink_match["columns"],
                partition_columns,
                **intervals,
            )
        elif re.match(_CREATE_TEMP_REGEX, statement, _REGEX_FLAGS):
            spark.sql(statement)
        else:
            job.add_insert(statement)


def _parse_interval_options(
    spark: SparkSession, options: str | None, *allowed_keys: str
) -> dict[str, timedelta]:
    intervals = {}
    for option in options.split(",") if options else ():
        match = _OPTION_PATTERN.fullmatch(option)
        if not match or match[1].lower() not in allowed_keys:
            raise ValueError(
                f"{option.strip()}: expected an interval for {' or '.join(allowed_keys)}"
            )
        intervals[match[1].lower()] = spark.sql(f"SELECT INTERVAL {match[2]}").first()[
            0
        ]
    return intervals
