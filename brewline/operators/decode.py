"""Decode JSON payloads into typed orders, reporting a reason for each invalid payload.

A payload is *valid* if it is exactly one standard JSON object in which every order field is
absent, null or compatible with its type:

* a text field accepts any value; non-strings become their JSON text, with digits preserved exactly;
* a timestamp accepts a ``yyyy-MM-dd HH:mm:ss`` string with up to six fractional digits;
* an int accepts a number whose integer part fits in 32 bits, and truncates the fraction.

Field names must match exactly, unknown fields are ignored, and duplicate keys take the last value.
Each payload is parsed once, in the JVM. The functions support both batch and streaming DataFrames.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from brewline.schemas import DOUBLE, INT, TEXT, TIME, build_schema

EMPTY = "empty"
NOT_OBJECT = "not_object"
BAD_FIELD = "bad_field"

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)
_ISO_TIMESTAMP_PATTERN = r"\A([0-9-]{10})[T ]([0-9:.]+)Z?\z"
_QUOTED_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '__damage')"""

# Marks content inserted into a payload before parsing. It is random so producers cannot forge it.
_NUMBER_SENTINEL = secrets.token_hex(12)

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Numbers that the parser would normalize: 1.50 to 1.5, 1e3 to 1000.0 and -0 to 0.
_LOSSY_NUMBER_PATTERN = rf"(?=-?\d++[.eE]|-0){_JSON_NUMBER_PATTERN}(?=\s*+[,\]}}])"


def parse_json_objects(
    messages: DataFrame, schema: StructType | MapType, payload_sql: str = "payload"
) -> DataFrame:
    """Parse the payload into a ``fields`` column, null unless it is exactly one JSON object.

    ``from_json`` stops after the first value and would accept ``{} and more``. To reject trailing
    content, the payload is wrapped in an array whose second element must be a sentinel.
    """
    if isinstance(schema, StructType):
        schema = build_schema(schema, __end=TEXT)
    envelope_json = f"""concat('{{"__body":[', {payload_sql}, ',{{"__end":"{_NUMBER_SENTINEL}"}}]}}')"""
    envelope_schema = build_schema(
        __body=ArrayType(schema), __damage=TEXT
    ).simpleString()
    envelope_sql = (
        f"from_json({envelope_json}, '{envelope_schema}', {_STRICT_JSON_OPTIONS})"
    )
    fields_sql = f"""
        CASE WHEN frame.__damage IS NULL
              AND array_size(frame.__body) = 2
              AND string(get(frame.__body, 1)['__end']) = '{_NUMBER_SENTINEL}'
        THEN get(frame.__body, 0) END AS fields"""
    parsed = messages.selectExpr("*", _pushdown_barrier_sql({"frame": envelope_sql}))
    return parsed.selectExpr("* EXCEPT (frame)", fields_sql)


def decode_messages(
    messages: DataFrame,
    schema: StructType,
    *,
    text_fields: tuple[str, ...] | None = None,
    keep_cents: bool = False,
    repair: bool = False,
) -> DataFrame:
    """Decode the ``payload`` column, adding the order fields, ``reason`` and ``bad_field``.

    ``reason`` is null for a valid payload; ``bad_field`` names the first field that fails to cast.
    ``text_fields`` limits which text fields are extracted, which saves work without affecting
    validation. ``keep_cents`` returns total_amount as an untruncated double. ``repair`` also
    accepts ISO-style timestamps and quoted numbers.
    """
    field_types = {
        field.name: field.dataType
        for field in schema
        if field.dataType != TEXT or text_fields is None or field.name in text_fields
    }
    # A variant preserves the distinction between a JSON number and a quoted one.
    raw_schema = build_schema(
        **{
            name: VariantType() if dtype == INT else TEXT
            for name, dtype in field_types.items()
        }
    )
    cast_exprs = {
        name: _cast_field_sql(name, dtype, repair)
        for name, dtype in field_types.items()
        if dtype != TEXT
    }
    text_exprs = {
        name: _unquote_numbers_sql(f"fields.{name}")
        for name in field_types
        if name not in cast_exprs
    }
    int_fields = [name for name in cast_exprs if field_types[name] == INT]
    payload_sql = _quote_numbers_sql(except_in=int_fields) if text_exprs else "payload"
    converted = parse_json_objects(messages, raw_schema, payload_sql).selectExpr(
        "*", _pushdown_barrier_sql(cast_exprs)
    )

    cast_failure_cases = [
        f"WHEN {name} IS NULL AND {_sent(name, field_types[name])} THEN '{name}'"
        for name in cast_exprs
    ]
    bad_field_sql = f"CASE {' '.join(cast_failure_cases)} END"
    reason_sql = rf"""
        CASE WHEN fields IS NOT NULL THEN nvl2({bad_field_sql}, '{BAD_FIELD}', NULL)
             WHEN btrim(payload, ' \t\r\n') <> '' THEN '{NOT_OBJECT}'
             ELSE '{EMPTY}' END"""

    output_exprs = {name: text_exprs.get(name, name) for name in field_types}
    output_exprs["event_time"] = "date_trunc('millisecond', event_time)"
    if keep_cents and "total_amount" in output_exprs:
        output_exprs["total_amount"] = (
            "try_variant_get(fields.total_amount, '$', 'double')"
        )
    output_exprs |= {"reason": reason_sql, "bad_field": bad_field_sql}
    return converted.selectExpr(
        f"* EXCEPT (fields, {', '.join(cast_exprs)})",
        *[f"{expr} AS {name}" for name, expr in output_exprs.items()],
    )


def filter_valid_messages(decoded: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid messages. With ``strict``, fail on invalid ones instead of dropping them.

    The error includes the message's position but not its payload, which may contain card data.
    """
    predicate = "reason IS NULL"
    if strict:
        position_cols = [
            name
            for name in ("source_partition", "log_position")
            if name in decoded.columns
        ]
        details_sql = (
            f"to_json(struct({', '.join([*position_cols, 'reason', 'bad_field'])}))"
        )
        predicate = f"if({predicate}, true, raise_error('unreadable message ' || {details_sql}))"
    return decoded.filter(predicate).drop("payload", "reason", "bad_field")


def unreadable(decoded: DataFrame) -> DataFrame:
    return decoded.filter("reason IS NOT NULL")


def schema_with_cents(schema: StructType) -> StructType:
    """Return the schema of orders decoded with ``keep_cents``."""
    return build_schema(schema, total_amount=DOUBLE)


def _quote_numbers_sql(except_in: Sequence[str]) -> str:
    """Build SQL that wraps numbers the parser would normalize in sentinel-delimited strings.

    A cheap pre-check lets nearly all payloads skip the token-by-token scan.
    """
    name_patterns = (
        "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in name) for name in except_in
    )
    excluded_patterns = [
        rf'"{name_pattern}"\s*+:\s*+{_JSON_NUMBER_PATTERN}'
        for name_pattern in name_patterns
    ]
    skip_pattern = "|".join(
        [
            *excluded_patterns,
            _JSON_STRING_PATTERN,
            r'[^"\d-]++',
            rf"(?!{_LOSSY_NUMBER_PATTERN})[\w.+-]++",
        ]
    )
    replacement = f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"'
    exclusion_lookbehinds = "".join(f'(?<!"{name}":)' for name in except_in)
    return rf"""
        CASE WHEN contains(payload, '[') OR payload RLIKE r':(?! ?"){exclusion_lookbehinds}\s*{_LOSSY_NUMBER_PATTERN}'
             THEN regexp_replace(payload, r'\G((?:{skip_pattern})*+)({_LOSSY_NUMBER_PATTERN})', '{replacement}')
             ELSE payload END"""


def _unquote_numbers_sql(text_sql: str) -> str:
    """Build SQL that restores sentinel-delimited strings in a text field to unquoted numbers."""
    return f"""replace(replace(replace({text_sql}, '"{_NUMBER_SENTINEL}'), '{_NUMBER_SENTINEL}"'), '{_NUMBER_SENTINEL}')"""


def _sent(name: str, dtype: DataType) -> str:
    """Build a SQL predicate that checks whether the field is present and non-null."""
    is_present = f"fields.{name} IS NOT NULL"
    return (
        f"{is_present} AND NOT is_variant_null(fields.{name})"
        if dtype == INT
        else is_present
    )


def _cast_field_sql(name: str, dtype: DataType, repair: bool) -> str:
    """Build SQL that casts the field to its declared type, yielding null on failure."""
    if dtype == TIME:
        return _parse_timestamp_sql(f"fields.{name}", repair)
    if dtype == INT:
        return _parse_integer_sql(f"fields.{name}", repair)
    raise TypeError(f"{name}: payloads cannot carry {dtype.simpleString()} fields")


def _parse_timestamp_sql(text_sql: str, repair: bool) -> str:
    if repair:
        text_sql = f"regexp_replace({text_sql}, r'{_ISO_TIMESTAMP_PATTERN}', '$1 $2')"
    return f"CASE WHEN {text_sql} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({text_sql} AS timestamp) END"


def _parse_integer_sql(variant_sql: str, repair: bool) -> str:
    # Numbers are the only JSON values that start with a minus sign or a digit.
    is_number = f"contains('-0123456789', left(to_json({variant_sql}), 1))"
    cases = f"WHEN {is_number} THEN try_variant_get({variant_sql}, '$', 'int')"
    if repair:
        text_sql = f"try_variant_get({variant_sql}, '$', 'string')"
        integer_part = f"try_cast(substring_index({text_sql}, '.', 1) AS int)"
        cases += (
            f" WHEN {text_sql} RLIKE r'{_QUOTED_NUMBER_PATTERN}' THEN {integer_part}"
        )
    return f"CASE {cases} END"


def _pushdown_barrier_sql(columns: dict[str, str]) -> str:
    """Build SQL that wraps the columns in a single-row generator to block predicate pushdown.

    The optimizer inlines a projection's expressions into every filter pushed through it, which
    would parse each payload many times. Filters on a generator's output cannot be pushed below it.
    """
    aliased_exprs = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return f"inline(array(struct({aliased_exprs})))"
