"""Count violations of not-null and unique constraints, which Parquet does not enforce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolationError(ValueError):
    """Raised when rows violate a constraint of the target table."""


def null_counts(columns: Sequence[str]) -> list[Column]:
    """Return a null-count aggregate for each column, aliased to the column's name."""
    return [F.expr(f"count_if({name} IS NULL) AS {name}") for name in columns]


def count_not_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count, computed in a single scan."""
    return df.agg(*null_counts(columns)).unpivot(
        [], list(columns), "column_names", "violations"
    )


def count_unique_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row with the number of duplicates beyond the first row per key. Keys containing a null are ignored.

    A single bigint key is aggregated into 64-bit bitmaps, one bit per id, so adjacent ids share a shuffle row.
    """
    group_columns, distinct_count_sql = key, "1"
    if df.select(*key).dtypes == [(key[0], "bigint")]:
        group_columns = [F.shiftright(key[0], 6).alias("_word")]
        distinct_count_sql = f"bit_count(bit_or(shiftleft(1L, int({key[0]} & 63))))"
    return (
        df.filter(" AND ".join(f"{name} IS NOT NULL" for name in key))
        .groupBy(*group_columns)
        .agg(F.expr(f"count(*) - {distinct_count_sql} AS repeats"))
        .selectExpr(
            f"'{','.join(key)}' AS column_names",
            "coalesce(sum(repeats), 0) AS violations",
        )
    )
