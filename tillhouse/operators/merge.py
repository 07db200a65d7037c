"""Insert-or-ignore and upsert as set operations on DataFrames.

Unless stated otherwise, keys follow SQL UNIQUE semantics: a row with a null in any key column matches no other row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.sizing import get_shuffle_partitions


def dedup_grouping_columns(key_cols: Sequence[str], id_col: str) -> list[Column | str]:
    """Return grouping columns for deduplicating by key. Each row with a null in its key forms its own group."""
    return [
        *key_cols,
        F.expr(f"if({_key_not_null_sql(key_cols)}, NULL, {id_col}) AS _alone"),
    ]


def filter_new_rows(
    df: DataFrame,
    target_df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``target_df``. With ``order``, keep only the first row per key.

    Rows with a null in their key bypass the join, since they cannot match and would only skew it.
    """
    candidates = df.filter(_key_not_null_sql(key_cols))
    target_keys = prefilter_by_keys(
        target_df.select(*key_cols), candidates, key_cols
    ).distinct()
    if order:
        candidates = top_n_per_group(candidates, key_cols, order, keep=1).drop("row_no")
    return candidates.join(target_keys, list(key_cols), "left_anti").unionByName(
        df.filter(f"NOT ({_key_not_null_sql(key_cols)})")
    )


def upsert(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``. Both must have one row per key.

    Matched rows take every source column, including nulls, and retain target-only columns such as the id.
    Unmatched target rows are unchanged. Unmatched source rows are inserted with nulls in the target-only columns.
    """
    update_cols = [name for name in source_df.columns if name not in key_cols]
    updates_df = source_df.select(*key_cols, F.struct(*update_cols).alias("_fresh"))
    select_exprs = [
        (
            f"if(_fresh IS NULL, {name}, _fresh.{name}) AS {name}"
            if name in update_cols
            else name
        )
        for name in target_df.columns
    ]
    return target_df.join(updates_df, list(key_cols), "full").selectExpr(*select_exprs)


def assign_missing_ids(df: DataFrame, key_cols: Sequence[str], after: int) -> DataFrame:
    """Fill each null ``id`` with a unique value greater than ``after``. ``key_cols`` must uniquely identify a row.

    Rows are hashed into buckets that generate interleaved ids. This avoids a global sort, leaves few gaps,
    and is deterministic across task retries.
    """
    num_buckets = 4 * get_shuffle_partitions(df.sparkSession)
    key_sql = ", ".join(key_cols)
    row_number_sql = (
        f"row_number() OVER (PARTITION BY _lane ORDER BY id NULLS FIRST, {key_sql})"
    )
    return (
        df.withColumn("_lane", F.expr(f"pmod(xxhash64({key_sql}), {num_buckets})"))
        .withColumn(
            "id",
            F.expr(
                f"coalesce(id, {after + 1}L + _lane + {num_buckets}L * ({row_number_sql} - 1))"
            ),
        )
        .drop("_lane")
    )


def _key_not_null_sql(key_cols: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
