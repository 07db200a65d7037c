"""Date and timestamp expressions that do not depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_and_month(date_col: str) -> list[Column]:
    return [F.expr(f"year({date_col}) AS year"), F.expr(f"month({date_col}) AS month")]


def month_key(date_col: str) -> Column:
    """Return the month as a yyyyMM integer, which is a cheaper grouping key than a string."""
    return F.expr(f"year({date_col}) * 100 + month({date_col})")


def format_month_key(key_col: str) -> Column:
    """Format a yyyyMM month key as ``yyyy-MM``."""
    return F.expr(
        f"if({key_col} IS NULL, NULL, format_string('%04d-%02d', {key_col} div 100, pmod({key_col}, 100)))"
    )


def week_start(date_col: str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date_col, "week")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. Avoids ``date_trunc``, which converts via the session time zone."""
    parts = ", ".join(
        f"{part}({timestamp_col})" for part in ("year", "month", "day", "hour")
    )
    return F.expr(f"make_timestamp_ntz({parts}, 0, 0)")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so it stays the same across task retries."""
    return F.expr(f"TIMESTAMP_NTZ '{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}'")
