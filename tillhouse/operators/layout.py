"""Repartition rows for a partitioned write, avoiding small files with minimal shuffling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A partition value is fragmented if its file count exceeds _FILES_PER_VALUE plus one per _ROWS_PER_FILE rows.
_FILES_PER_VALUE = 16
_ROWS_PER_FILE = 50_000


def repartition_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Prepare ``df`` for a write partitioned by a low-cardinality, non-null ``partition_column``.

    Each task writes one file per partition value it holds, so only values fragmented across many tasks are shuffled;
    all other rows stay in place. ``df`` is evaluated up to three times and must be deterministic.

    Tasks are not coalesced to reduce the file count: Spark reads files in size order, so one task would get all the
    large files.
    """
    file_row_counts = (
        df.select(partition_column, F.spark_partition_id().alias("_task"))
        .groupBy(partition_column, "_task")
        .count()
    )
    excess_files = F.expr(
        f"count(*) - {_FILES_PER_VALUE} - sum(count) / {_ROWS_PER_FILE} AS _surplus"
    )
    fragmented_values = [
        row[0]
        for row in file_row_counts.groupBy(partition_column)
        .agg(excess_files)
        .filter("_surplus > 0")
        .collect()
    ]
    if not fragmented_values:
        return df
    is_fragmented = F.col(partition_column).isin(fragmented_values)
    return df.filter(~is_fragmented).union(
        df.filter(is_fragmented).hint("rebalance", partition_column)
    )
