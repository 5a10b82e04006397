"""Helpers for arrays of spans: structs with a zero-based ``start`` and an exclusive ``end``."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def empty_spans() -> Column:
    return F.array().cast(SPANS_SCHEMA)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start.

    With starts and ends sorted separately, a gap occurs exactly where a start is greater than the
    previous end.
    """

    def merge_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.ifnull(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.ifnull(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(SPANS_SCHEMA)

    bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    # Passing the bounds through a lambda sorts them once instead of once per span.
    return F.transform(F.array(bounds), merge_bounds)[0]


def total_length(spans: Column) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def replace_spans(
    content: Column, spans: Column, data_type: str, replacement: str | bytes
) -> Column:
    """Replace each merged span in ``content`` with ``replacement``.

    ``data_type`` is string or binary. Spans must be sorted by start and may overlap. Only content
    with spans is sent to Python, which replaces them in a single pass, whereas Spark would rescan
    or copy the content for every span.
    """

    def replace_value(value: str | bytes, row_spans: list[dict]) -> str | bytes:
        parts, position = [], 0
        for span in row_spans:
            if span["start"] > position or not parts:
                parts.append(value[position : span["start"]])
            position = max(position, span["end"])
        return replacement.join([*parts, value[position:]])

    @F.arrow_udf(data_type)
    def replace_batch(values: pa.Array, batch_spans: pa.Array) -> pa.Array:
        pairs = zip(values.to_pylist(), batch_spans.to_pylist())
        return pa.array(
            [value and replace_value(value, row_spans) for value, row_spans in pairs],
            values.type,
        )

    return F.coalesce(replace_batch(F.when(F.size(spans) > 0, content), spans), content)
