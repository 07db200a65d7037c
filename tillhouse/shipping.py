"""Distribute the library to the Python workers of a cluster where it is not installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tillhouse import scratch
from tillhouse.sources import filesystem

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-sources.zip"
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Send the library's sources to the executors once per application, unless it was imported from an archive."""
    with _ship_lock:
        if _PACKAGE_DIR.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            spark.sparkContext.addPyFile(_write_archive(spark))


def _write_archive(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    folder = scratch.new_scratch_folder(spark, "library", outlive_scope=True)
    filesystem.make_folder(folder)
    fs, path = filesystem.resolve(f"{folder}/{_ARCHIVE_NAME}")
    with fs.open_output_stream(path, compression=None) as stream:
        stream.write(buffer.getvalue())
    return f"{folder}/{_ARCHIVE_NAME}"
