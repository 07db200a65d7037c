"""Row numbers, running totals and quantiles that never shuffle an entire table or group into a single task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, null_safe_join
from tillhouse.operators.sizing import get_shuffle_partitions
from tillhouse.scratch import materialize

Order = Sequence[Column | str]


def number_rows(df: DataFrame, order: Order, output_col: str = "row_no") -> DataFrame:
    """Prepend a column of consecutive row numbers starting at 1. ``order`` must be a total ordering.

    A distributed sort range-partitions the rows. Each partition numbers its rows locally, offset by the row count
    of the preceding partitions. Only one summary row per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    preceding_rows = 0
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = preceding_rows + 1 - min_row_id
        preceding_rows += row_count
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return sorted_df.selectExpr(f"_place + {offset_sql} AS {output_col}", *df.columns)


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    value_sql: str,
    output_col: str,
) -> DataFrame:
    """Add the per-group cumulative sum of the non-null expression ``value_sql``, including the current row.

    A plain window would sort a skewed group in a single task. Instead, rows are split into range partitions of similar
    size, so a skewed group spans many. A window runs per partition, and the group's total from earlier ones is added.
    """
    ranged_df = df.withColumn("_value", F.expr(value_sql)).repartitionByRange(
        *group_cols, *order
    )
    partitioned_df = materialize(ranged_df.withColumn("_slice", F.spark_partition_id()))
    partition_cols = [*group_cols, "_slice"]

    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(F.sum("_value").alias("_total"))
        .select(
            *partition_cols, F.sum("_total").over(preceding_window).alias("_carried")
        )
        .filter("_carried IS NOT NULL")
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    repartitioned_df = partitioned_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    local_totals_df = repartitioned_df.withColumn(
        "_local", F.sum("_value").over(running_window)
    )
    # Only a partition's first group can start in an earlier one, so there is at most one offset row per partition.
    joined_df = null_safe_join(
        local_totals_df, F.broadcast(offsets_df), partition_cols, "left"
    )
    return joined_df.selectExpr(
        *df.columns, f"_local + coalesce(_carried, 0) AS {output_col}"
    )


def exact_quantile(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    q: Fraction,
    output_col: str,
) -> DataFrame:
    """For each non-null group, return the value at rank ``ceil(q * n)`` of its n non-null values, sorted ascending.

    Values are aggregated into counts before sorting, so the cost scales with the number of distinct values.
    """
    counts_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    counts_df = materialize(counts_df)
    rank_sql = f"(sum(_rows) * {q.numerator} + {q.denominator - 1}) div {q.denominator}"
    target_ranks_df = counts_df.groupBy(*group_cols).agg(
        F.expr(f"{rank_sql} AS _wanted")
    )
    joined_df = lookup_join(
        counts_df, target_ranks_df, group_cols, "inner", spread_by=[value_col]
    )
    return (
        running_total(joined_df, group_cols, [value_col], "_rows", "_through")
        .filter("_through - _rows < _wanted AND _wanted <= _through")
        .selectExpr(*group_cols, f"{value_col} AS {output_col}")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[Column | str], order: Order, keep: int
) -> DataFrame:
    """Return the first ``keep`` rows of each group, with their rank as ``row_no``.

    Spark applies a small rank limit in each task before the shuffle, so no task receives an entire skewed group.
    """
    ranked_df = df.withColumn(
        "row_no", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked_df.filter(f"row_no <= {keep}").withColumn(
        "row_no", F.expr("CAST(row_no AS bigint)")
    )
