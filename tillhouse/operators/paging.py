"""Limit/offset pagination over an ordered table."""

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ordering import Order, number_rows

DEFAULT_LIMIT = 50
MAX_LIMIT = 500

# A top-k holds offset + limit rows in each task; beyond this offset, most preceding rows are counted and pruned first.
DEEP_OFFSET = 10_000
_RANGES_PER_COUNT = 4096


def page(
    df: DataFrame,
    order: Order,
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
    max_limit: int = MAX_LIMIT,
) -> DataFrame:
    """Return up to ``limit`` rows after the first ``offset`` of a total ordering, with their position as ``row_no``.

    An out-of-range request raises ``ValueError``. Clamping it would let a caller mistake a short page for the
    end of the table.
    """
    if not 0 <= limit <= max_limit:
        raise ValueError(f"limit must be between 0 and {max_limit}, not {limit}")
    if offset < 0:
        raise ValueError(f"offset must not be negative, not {offset}")
    skip = offset
    if (
        skip > DEEP_OFFSET
        and len(order) == 1
        and isinstance(order[0], str)
        and (order[0], "bigint") in df.dtypes
    ):
        df, skip = _prune_to_page_range(df, order[0], offset, limit)
    if skip > DEEP_OFFSET:
        numbered_df = number_rows(df, order).filter(
            F.col("row_no").between(skip + 1, skip + limit)
        )
        return numbered_df.withColumn(
            "row_no", F.col("row_no") + (offset - skip)
        ).orderBy("row_no")
    # The unpartitioned window is safe: it only covers the page itself, at most max_limit rows.
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint") + offset
    return (
        df.orderBy(*order)
        .offset(skip)
        .limit(limit)
        .select(row_number.alias("row_no"), "*")
    )


def apply_optional_filters(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter for each given column, ignoring values that are ``None`` or empty."""
    for name, value in filters.items():
        if value:
            df = df.filter(F.col(name) == value)
    return df


def _prune_to_page_range(
    df: DataFrame, key: str, skip: int, limit: int
) -> tuple[DataFrame, int]:
    """Return the rows in a ``key`` range that contains the page, and the page's offset within that range.

    ``key`` must be a non-null id column. It is the only column scanned to find the range.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    span = 0 if min_key is None else max_key - min_key
    while skip > DEEP_OFFSET and span:
        span //= _RANGES_PER_COUNT
        shift = span.bit_length()
        buckets = sorted(df.groupBy(F.shiftright(key, shift)).count().collect())
        end_offsets = list(accumulate(count for _, count in buckets))
        first = bisect_right(end_offsets, skip)
        last = min(bisect_right(end_offsets, skip + limit), len(end_offsets) - 1)
        if first == len(end_offsets):
            return df.limit(0), 0
        df = df.filter(
            F.col(key).between(
                buckets[first][0] << shift, ((buckets[last][0] + 1) << shift) - 1
            )
        )
        skip -= end_offsets[first] - buckets[first][1]
    return df, skip
