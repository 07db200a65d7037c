"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import atexit
import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import filesystem

logger = logging.getLogger(__name__)

# Write options for calling ``materialize`` on full records, which are large because of their text columns.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}

_process_folders: list[str] = []
_scoped_folders: ContextVar[list[str]] = ContextVar(
    "scratch_folders", default=_process_folders
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder, falling back to a temporary folder in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        folder = sc.getCheckpointDir()
    return filesystem.qualify_path(spark, folder)


def new_scratch_folder(
    spark: SparkSession, prefix: str, outlive_scope: bool = False
) -> str:
    """Return a unique scratch location that is removed when the enclosing ``scope`` or the process exits."""
    location = f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    (_process_folders if outlive_scope else _scoped_folders.get()).append(location)
    return location


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, to truncate its lineage and get accurate size statistics."""
    location = new_scratch_folder(df.sparkSession, "rows")
    df.write.options(**(options or {})).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


@contextmanager
def scope() -> Iterator[None]:
    """Remove the scratch folders created in the block on exit. DataFrames backed by them must not be used afterwards."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        _remove_folders(folders)


def _remove_folders(folders: list[str]) -> None:
    for folder in folders:
        try:
            filesystem.remove_own_folder(folder)
        except OSError as error:
            logger.warning("could not remove the scratch folder %s: %s", folder, error)


atexit.register(_remove_folders, _process_folders)
