"""Input size estimates for choosing broadcast and partitioning strategies without running a Spark job."""

from pyspark.sql import DataFrame, SparkSession

BROADCAST_SETTING = "spark.tillhouse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 8 << 20

# Parquet only splits at row group boundaries, so an input below this size per core may leave cores idle.
_THIN_BYTES_PER_CORE = 16 << 20
# Minimum input size that justifies the overhead of a separate task.
_MIN_TASK_BYTES = 128 << 10
# Sentinel that Spark reports for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Return the total size of the sources of ``df`` from Spark's plan statistics, or ``None`` if it is unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(str(sources.apply(i).computeStats().sizeInBytes()))
        for i in range(sources.size())
    )
    return total_bytes if total_bytes < _UNKNOWN_BYTES else None


def estimate_partitions(df: DataFrame, bytes_per_task: int) -> int:
    """Return a partition count that gives each task at most ``bytes_per_task`` of input and every core a task."""
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    num_partitions = (
        get_shuffle_partitions(spark)
        if input_bytes is None
        else input_bytes // bytes_per_task + 1
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    The size of its sources is used as an upper bound, so ``df`` must be a filter or an aggregation of them.
    Materialise the result of any operation that multiplies rows before calling this.
    """
    input_bytes = estimate_input_bytes(df)
    return input_bytes is not None and input_bytes < get_broadcast_threshold(
        df.sparkSession
    )


def repartition_if_small(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input across the cores before expensive per-row work. Return a large input unchanged.

    Partitioning by ``unique_key`` avoids another shuffle in a later aggregation or join on that key.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df) or 0
    num_tasks = min(cores, input_bytes // _MIN_TASK_BYTES)
    if (
        num_tasks <= 1
        or input_bytes > cores * _THIN_BYTES_PER_CORE
        or not unique_key
        and len(df.inputFiles()) >= cores
    ):
        return df
    return df.repartition(num_tasks, *unique_key)
