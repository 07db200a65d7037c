"""List drop folders, route their files to target tables, and restore a folder from a table of files."""

import os
import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import Self

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.ordering import running_total
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.scratch import materialize
from tillhouse.sources import filesystem

CSV = "csv"
FEEDBACKS = "feedbacks"

ORDER_BY_NAME = ("file_name",)
ORDER_BY_TIME = ("modified_at", "file_name")

# The target table for a file, by folder kind. Routing uses only the file name and is case-sensitive.
_ROUTING_SQL = {
    CSV: """
        CASE WHEN contains(file_name, '/') OR NOT endswith(file_name, '.csv') THEN 'ignored'
             WHEN contains(file_name, 'campaign_product') THEN 'campaign_product'
             WHEN contains(file_name, 'sales') THEN 'sales'
             ELSE 'ignored' END""",
    FEEDBACKS: "if(NOT contains(file_name, '/') AND endswith(file_name, '.json'), 'feedback', 'ignored')",
}

# Subfolders are listed with a null size.
_LISTING_SCHEMA = "file_name string, modified_at timestamp_ntz, size_bytes bigint"
_LISTING_ARROW_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("modified_at", pa.timestamp("us")),
        ("size_bytes", pa.int64()),
    ]
)


@dataclass(frozen=True)
class FileBatch:
    """A batch of files under ``location``, in ingestion order.

    ``listing`` holds each file's ``file_name``, ``modified_at``, ``size_bytes`` and target ``table_name``, plus its
    ``file_no`` and ``bytes_before`` offset among that table's files. ``route`` is the routing SQL, set when the batch
    covers a whole folder. Otherwise the files were selected explicitly, and no others are read.
    """

    location: str
    listing: DataFrame
    route: str | None = None

    @classmethod
    def of(
        cls, location: str, files_df: DataFrame, order_by: Sequence[str], **kwargs
    ) -> Self:
        """Build a batch numbered by the ``order_by`` SQL. A listing too large for one task is range-partitioned."""
        files_df = materialize(files_df.drop("file_no", "bytes_before"))
        if fits_broadcast(files_df):
            window_sql = (
                f"OVER (PARTITION BY table_name ORDER BY {', '.join(order_by)})"
            )
            files_df = files_df.selectExpr(
                "*",
                f"row_number() {window_sql} AS file_no",
                f"sum(size_bytes) {window_sql} AS bytes",
            )
        else:
            sort_keys = [F.expr(key) for key in dict.fromkeys([*order_by, "file_name"])]
            files_df = running_total(
                files_df, ["table_name"], sort_keys, "1", "file_no"
            )
            files_df = running_total(
                files_df, ["table_name"], ["file_no"], "size_bytes", "bytes"
            )
        numbered_df = files_df.selectExpr(
            "bigint(file_no) AS file_no",
            *("file_name", "modified_at", "size_bytes", "table_name"),
            "bytes - size_bytes AS bytes_before",
        )
        return cls(location, materialize(numbered_df), **kwargs)


@dataclass(frozen=True)
class DropFolder:
    """A landing folder for incoming files; ``kind`` is ``CSV`` or ``FEEDBACKS``.

    ``drop_times`` (``file_name``, ``modified_at``) supplies modification times lost in a copy to an object store.
    """

    spark: SparkSession
    location: str
    kind: str
    drop_times: DataFrame | None = None

    def __post_init__(self):
        object.__setattr__(
            self, "location", filesystem.qualify_path(self.spark, self.location)
        )

    def contents(self) -> FileBatch:
        """Return the folder's current files as a batch ordered by name."""
        return FileBatch.of(
            self.location, self.files(), ORDER_BY_NAME, route=_ROUTING_SQL[self.kind]
        )

    def files(self, subfolders: bool = False) -> DataFrame:
        """List each file's name, modification time, size and target table.

        Spark's file sources skip empty files and names that start with ``_`` or ``.``. Every file must be loaded or
        reported regardless of its name and size, so tasks list the folders directly, level by level.
        """
        level_df = listing_df = self._entries(
            self.spark.range(1, numPartitions=1).selectExpr("'' AS folder")
        )
        while (
            subfolders
            and not (folders_df := level_df.filter("size_bytes IS NULL")).isEmpty()
        ):
            level_df = materialize(
                self._entries(
                    folders_df.selectExpr("file_name || '/' AS folder").repartition(
                        "folder"
                    )
                )
            )
            listing_df = listing_df.union(level_df)
        if self.drop_times is not None:
            drop_times_df = self.drop_times.groupBy("file_name").agg(
                F.max("modified_at").alias("dropped_at")
            )
            listing_df = listing_df.join(drop_times_df, "file_name", "left")
            listing_df = listing_df.withColumn(
                "modified_at", F.coalesce("dropped_at", "modified_at")
            ).drop("dropped_at")
        return listing_df.filter("size_bytes IS NOT NULL").withColumn(
            "table_name", F.expr(_ROUTING_SQL[self.kind])
        )

    def _entries(self, folders_df: DataFrame) -> DataFrame:
        fs, root = filesystem.resolve(self.location)

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for folder in (
                folder for batch in batches for folder in batch["folder"].to_pylist()
            ):
                selector = arrow_fs.FileSelector(
                    f"{root}/{folder}", allow_not_found=True
                )
                for entries in batched(fs.get_file_info(selector), 10_000):
                    names = [folder + entry.base_name for entry in entries]
                    mtimes_us = [(entry.mtime_ns or 0) // 1000 for entry in entries]
                    yield pa.record_batch(
                        [names, mtimes_us, [entry.size for entry in entries]],
                        schema=_LISTING_ARROW_SCHEMA,
                    )

        # A folder can only be listed sequentially, so repartition its entries to parallelize downstream work.
        return folders_df.mapInArrow(list_entries, _LISTING_SCHEMA).repartition(
            "file_name"
        )


def batch_from_paths(
    spark: SparkSession, paths: Sequence[str] | DataFrame, table_name: str
) -> FileBatch:
    """Build a batch from paths on one file system, deduplicated, in input order and relative to their common parent.

    A DataFrame input must have each file's full ``path``, which is compared verbatim, and an integer ``place`` as the
    sort key. It is not collected to the driver; tasks fetch the file metadata.
    """
    if not isinstance(paths, DataFrame):
        locations = pa.array(
            [filesystem.qualify_path(spark, path) for path in paths], pa.string()
        )
        positions = pa.array(range(len(locations)), pa.int64())
        paths = spark.createDataFrame(pa.table({"path": locations, "place": positions}))
    # The common prefix of the minimum and maximum paths is shared by all paths.
    path_bounds = [
        path or "" for path in paths.agg(F.min("path"), F.max("path")).first()
    ]
    folder, separator, _ = os.path.commonprefix(path_bounds).rpartition("/")
    if not separator:
        raise ValueError(
            "name at least one file, and all on one file system and in one notation"
        )
    # Append a placeholder name so that the trailing slash of a root path is not stripped.
    location = filesystem.qualify_path(spark, f"{folder}/_").removesuffix("_")
    fs, root = filesystem.resolve(location)

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["file_name"].to_pylist()
            file_infos = fs.get_file_info(
                [posixpath.join(root, name) for name in names]
            )
            columns = [
                names,
                [(info.mtime_ns or 0) // 1000 for info in file_infos],
                [info.size or 0 for info in file_infos],
            ]
            yield pa.record_batch(
                [*columns, batch["place"]],
                schema=_LISTING_ARROW_SCHEMA.append(batch.field("place")),
            )

    relative_paths_df = paths.selectExpr(
        f"trim(LEADING '/' FROM substr(path, {len(folder) + 1})) AS file_name", "place"
    )
    files_df = relative_paths_df.groupBy("file_name").agg(
        F.expr("bigint(min(place)) AS place")
    )
    files_df = files_df.mapInArrow(
        fetch_metadata, f"{_LISTING_SCHEMA}, place bigint"
    ).withColumn("table_name", F.lit(table_name))
    return FileBatch.of(location, files_df, ["place", "file_name"])


def route_files(*folders: DropFolder) -> DataFrame:
    """Recursively list the files in the folders, with each file's size and its target table or ``ignored``."""
    listings = (
        folder.files(subfolders=True).withColumn("folder", F.lit(folder.kind))
        for folder in folders
    )
    return reduce(DataFrame.unionByName, listings).select(
        "folder", "file_name", "table_name", "size_bytes"
    )


def restore_files(files_df: DataFrame, folder: DropFolder) -> DropFolder:
    """Write each ``file_text`` to a file with its ``file_name`` and ``modified_at``, for example to replay a backup.

    The executors write the files. A name that resolves outside the folder raises an error.
    """
    fs, root = filesystem.resolve(folder.location)
    can_set_mtime = isinstance(fs, arrow_fs.LocalFileSystem)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["file_name"].to_pylist()
            mtimes_us = batch["modified_at"].cast(pa.int64()).to_pylist()
            for name, mtime_us, text in zip(
                names, mtimes_us, batch["file_text"], strict=True
            ):
                path = posixpath.normpath(f"{root}/{name}")
                if not path.startswith(f"{root}/"):
                    raise ValueError(
                        f"the file name {name!r} points outside the drop folder"
                    )
                fs.create_dir(posixpath.dirname(path))
                with fs.open_output_stream(path, compression=None) as stream:
                    stream.write(text.as_py().encode())
                if can_set_mtime:
                    os.utime(path, ns=(mtime_us * 1000, mtime_us * 1000))
            yield batch.select(["file_name"])

    filesystem.make_folder(folder.location)
    written_df = files_df.select("file_name", "modified_at", "file_text").mapInArrow(
        write_files, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()
    if can_set_mtime:
        return folder
    drop_times_df = files_df.select("file_name", "modified_at")
    drop_times_df = (
        drop_times_df
        if folder.drop_times is None
        else drop_times_df.union(folder.drop_times)
    )
    return DropFolder(folder.spark, folder.location, folder.kind, drop_times_df)
