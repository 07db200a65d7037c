"""Exact arithmetic on money and scores. Arguments are column names or SQL expressions."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,2)"

# Aggregates for computing a mean score. The cast allows 10^14 rows without overflow while Spark still sums longs.
SCORE_AGGREGATES = {
    "score_total": "sum(CAST(sentiment_score AS decimal(8,4)))",
    "scored_count": "count(sentiment_score)",
}


def to_money(total: str) -> str:
    """Return SQL that casts a total to ``MONEY_TYPE``, replacing null with 0."""
    return f"CAST(coalesce({total}, 0) AS {MONEY_TYPE})"


def exact_mean(total: str, count: str, precision: int, places: int) -> Column:
    """Return ``total / count`` rounded once, half away from zero, or null if the count is 0.

    Decimal ``avg`` and ``/`` already round their result, so rounding again can incorrectly round up a value just
    below the midpoint. Integer division avoids this double rounding.
    """
    unscaled_mean = (
        f"(abs({total}) * {2 * 10**places} + {count}) div nullif(2 * {count}, 0)"
    )
    scale_factor = f"{Decimal(1).scaleb(-places):f}"
    return F.expr(
        f"CAST(if({total} < 0, -1, 1) * ({unscaled_mean}) * {scale_factor} AS decimal({precision},{places}))"
    )


def mean_price(total: str = "price_total", count: str = "num_transactions") -> Column:
    return exact_mean(total, count, precision=28, places=2)


def mean_score(total: str = "score_total", count: str = "scored_count") -> Column:
    return exact_mean(total, count, precision=9, places=8)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.expr(
        f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"
    )


def alias_expressions(*groups: Mapping[str, str], **expressions: str) -> list[Column]:
    """Build aliased columns from SQL, as in ``agg(*alias_expressions(SCORE_AGGREGATES, rows="count(*)"))``."""
    return [
        F.expr(f"{sql} AS {name}")
        for group in (*groups, expressions)
        for name, sql in group.items()
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]
