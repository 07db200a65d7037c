"""Utilities for merging half-open spans within a document and removing them from its text."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.documents import arrow_column

SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def merge_spans(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping or adjacent (``start``, ``end``) ranges into a sorted ``spans`` array.

    All distinct ranges for a key are collected into one row, so the key should identify a single document. Starts and
    ends are sorted independently; a gap occurs exactly where a start is greater than the previous end.
    """
    return (
        df.groupBy(*key_columns)
        .agg(F.expr("collect_set(shiftleft(bigint(start), 32) + end) AS packed"))
        .selectExpr(
            *key_columns,
            "sort_array(transform(packed, span -> shiftright(span, 32))) AS starts",
            f"sort_array(transform(packed, span -> span & {2**32 - 1}L)) AS ends",
        )
        .selectExpr(
            *key_columns,
            """zip_with(
                filter(starts, (at, i) -> i = 0 OR at > get(ends, i - 1)),
                filter(ends, (at, i) -> i = size(ends) - 1 OR at < get(starts, i + 1)),
                (first, last) -> named_struct('start', first, 'end', last)
            ) AS spans""",
        )
    )


def spans_or_empty(spans: Column) -> Column:
    return F.coalesce(
        spans, F.array().cast("array<struct<start: bigint, end: bigint>>")
    )


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans_or_empty(spans),
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )


def remove_spans(
    spark: SparkSession, content: Column, spans: Column, data_type: pa.DataType
) -> Column:
    """Remove sorted, disjoint ``spans`` from string or binary ``content``. Only content with spans is sent to Python."""

    def process_batch(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_cut, contents.to_pylist(), span_lists.to_pylist()), data_type
        )

    return F.coalesce(
        arrow_column(
            spark, process_batch, data_type, F.when(F.size(spans) > 0, content), spans
        ),
        content,
    )


def _cut(content: str | bytes | None, spans: list[dict] | None) -> str | bytes | None:
    if content is None:
        return None
    offsets = [
        0,
        *(offset for span in spans for offset in (span["start"], span["end"])),
        len(content),
    ]
    return content[:0].join(
        content[start:end]
        for start, end in zip(offsets[0::2], offsets[1::2], strict=True)
    )
