"""File system operations that Spark's readers and writers do not provide.

Locations use the formats Spark accepts: a URI (``hdfs://``, ``s3a://``, ``gs://``, ``abfss://``, ``file:``)
or a path on a file system that is mounted on every node.
"""

import os
import posixpath
import uuid
from functools import lru_cache
from urllib.parse import urlsplit

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@lru_cache(maxsize=8)
def _default_file_system(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first().value


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a path that has no scheme against Spark's default file system."""
    location = str(location).rstrip("/")
    if urlsplit(location).scheme:
        return location
    default_fs = _default_file_system(spark)
    if urlsplit(default_fs).scheme in ("", "file"):
        return os.path.abspath(location)
    if not location.startswith("/"):
        raise ValueError(f"give an absolute path or a URI, not {location!r}")
    return default_fs.rstrip("/") + location


def resolve(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system for a location and the path within it."""
    scheme = urlsplit(location).scheme
    if not scheme:
        return arrow_fs.LocalFileSystem(), os.path.abspath(location)
    without_scheme = location[len(scheme) + 1 :]
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), os.path.abspath(
            "/" + without_scheme.lstrip("/")
        )
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{without_scheme}"
    )


def exists(location: str) -> bool:
    fs, path = resolve(location)
    return fs.get_file_info(path).type != arrow_fs.FileType.NotFound


def make_folder(location: str) -> None:
    fs, path = resolve(location)
    fs.create_dir(path)


def remove_own_folder(location: str) -> None:
    """Remove a folder if it exists. Use only for folders that the caller named and created in this run."""
    fs, path = resolve(location)
    if exists(location):
        fs.delete_dir(path)


def list_files(folder: str, recursive: bool = False) -> dict[str, arrow_fs.FileInfo]:
    """Return a folder's files keyed by relative path, including empty and hidden files."""
    fs, path = resolve(folder)
    entries = fs.get_file_info(
        arrow_fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    return {
        posixpath.relpath(info.path, path): info for info in entries if info.is_file
    }


def list_folders(folder: str) -> list[str]:
    fs, path = resolve(folder)
    entries = fs.get_file_info(arrow_fs.FileSelector(path, allow_not_found=True))
    return [
        info.base_name for info in entries if info.type == arrow_fs.FileType.Directory
    ]


def list_data_files(location: str) -> dict[str, int]:
    """Return the locations and sizes of the files Spark would read at ``location``, which may be a single file."""
    fs, path = resolve(location)
    info = fs.get_file_info(path)
    if info.is_file:
        return {location: info.size}
    files = list_files(location)
    return {
        f"{location}/{name}": files[name].size
        for name in files
        if not name.startswith(("_", "."))
    }


def read_text(location: str) -> str:
    fs, path = resolve(location)
    with fs.open_input_stream(path, compression=None) as stream:
        return stream.read().decode()


def rename_no_overwrite(source: str, target: str) -> None:
    """Rename a file written by this run; raise ``FileExistsError`` if the target exists.

    The existence check is atomic on mounted file systems. Elsewhere the check and the move are separate steps.
    """
    fs, source_path = resolve(source)
    _, target_path = resolve(target)
    if isinstance(fs, arrow_fs.LocalFileSystem) and _try_hard_link(
        source_path, target_path
    ):
        fs.delete_file(source_path)
    elif exists(target):
        raise FileExistsError(target)
    else:
        fs.move(source_path, target_path)


def _try_hard_link(source: str, target: str) -> bool:
    try:
        os.link(source, target)
    except OSError:
        return False
    return True


def write_text_exclusive(location: str, text: str) -> None:
    """Write a text file atomically; raise ``FileExistsError`` if it already exists."""
    temp_location = f"{posixpath.dirname(location)}/.draft-{uuid.uuid4().hex}"
    fs, path = resolve(temp_location)
    fs.create_dir(posixpath.dirname(path))
    with fs.open_output_stream(path, compression=None) as stream:
        stream.write(text.encode())
    try:
        rename_no_overwrite(temp_location, location)
    except FileExistsError:
        fs.delete_file(path)
        raise
