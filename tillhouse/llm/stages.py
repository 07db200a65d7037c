"""Stage checkpointing for long-running jobs, so a new Spark application can resume where the previous one stopped."""

from collections.abc import Callable
from itertools import count

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession

from tillhouse import scratch
from tillhouse.sources import filesystem


def load_or_compute(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the completed result from ``checkpoint_dir``, computing and writing it first if none exists.

    Each attempt writes to its own subdirectory, so nothing is overwritten and incomplete output is never read. An
    attempt's scratch space is released as soon as it ends.
    """
    checkpoint_dir = filesystem.qualify_path(spark, checkpoint_dir)
    for attempt in count(1):
        attempt_dir = f"{checkpoint_dir}/attempt-{attempt}"
        if not _exists(attempt_dir):
            with scratch.scope():
                compute().write.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
                ).parquet(attempt_dir)
            break
        if _exists(f"{attempt_dir}/_SUCCESS"):
            break
    return spark.read.parquet(attempt_dir)


def _exists(location: str) -> bool:
    fs, path = filesystem.resolve(location)
    return fs.get_file_info(path).type != FileType.NotFound
