"""Read files from the drop folder as splits aligned to record boundaries.

A typical file is a single split, read by Spark's native file source. That source skips empty and hidden files and
cannot read part of a file, so those cases use byte-range reads. Large files are split so that no task holds one whole.
Neither multiline CSV nor JSON can be split at arbitrary offsets, so a first pass summarises each block to determine
the quoting and nesting state at its start. Validation results do not depend on the split points.

Files selected from a folder, such as a watcher's batch, are also read by byte range. The file source would list the
whole folder again for each batch, and could select the files only from a list of their names held on the driver.
"""

import posixpath
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizing import fits_broadcast
from tillhouse.scratch import materialize
from tillhouse.sources import filesystem
from tillhouse.sources.drop_folder import FileBatch

SPLIT_BYTES_SETTING = "spark.tillhouse.pieceBytes"
DEFAULT_SPLIT_BYTES = 8 << 20

FILE_ORDER_WINDOW = "PARTITION BY file_no ORDER BY start"

# Adds a ``bytes`` column with the contents of each row's file from ``start`` to ``end``.
RangeReader = Callable[[DataFrame], DataFrame]

_BOUNDARY_SEARCH_BYTES = 1 << 18
# Smaller inputs do not justify the overhead of a separate task.
_MIN_TASK_BYTES = 1 << 18
# File names that Spark's file source neither treats as hidden nor URL-encodes, except for spaces.
_IS_SAFE_FILE_NAME = r"file_name RLIKE r'\A[A-Za-z0-9][\w ().+-]*\z'"


@dataclass(frozen=True)
class SplitStrategy:
    """Format-specific rules for splitting a file.

    A block ends with a character that matches ``boundary``. ``find_cuts`` adds three columns to a file's blocks:
    ``cut``, the block's first split point, if any; ``context``, the state needed to parse a split starting there; and
    ``stop``, an offset beyond which the file need not be read because it is certain to fail validation.
    """

    boundary: str
    find_cuts: Callable[[DataFrame, RangeReader], DataFrame]


def read_splits(
    batch: FileBatch, table_name: str, strategy: SplitStrategy
) -> DataFrame:
    """Read a table's source files as splits, with their listing columns, ``start``, ``text`` and ``read_fault``.

    ``context`` and ``next_context`` hold the parser context at the split's start and end, and are null at file
    boundaries. An empty file has one empty split. An ``unreadable`` row applies only if its split has no other row.
    """
    spark = batch.listing.sparkSession
    split_bytes = int(spark.conf.get(SPLIT_BYTES_SETTING, str(DEFAULT_SPLIT_BYTES)))
    files = batch.listing.filter(F.col("table_name") == table_name)
    is_large = F.col("size_bytes") > split_bytes
    use_native_scan = (
        F.expr(f"{batch.route is not None} AND {_IS_SAFE_FILE_NAME}") & ~is_large
    )
    n_native, n_large, range_read_bytes = files.agg(
        F.count_if(use_native_scan),
        F.count_if(is_large),
        F.sum(F.when(~use_native_scan, F.col("size_bytes"))),
    ).first()
    whole_file_exprs = (
        "0L AS start",
        "size_bytes AS end",
        "string(NULL) AS context",
        "string(NULL) AS next_context",
    )

    native_files = files.filter(use_native_scan).selectExpr("*", *whole_file_exprs)
    split_dfs = [native_files.selectExpr("*", "if(size_bytes = 0, X'', NULL) AS bytes")]
    if n_native:
        split_dfs.append(
            _scan_binary_files(batch, table_name, native_files, split_bytes)
        )
    if range_read_bytes is not None:
        n_tasks = min(
            range_read_bytes // min(split_bytes, _MIN_TASK_BYTES),
            spark.sparkContext.defaultParallelism,
        )
        read_ranges = partial(
            _read_byte_ranges,
            batch.location,
            1 + max(n_tasks, range_read_bytes // DEFAULT_SPLIT_BYTES),
        )
        ranges = files.filter(~use_native_scan & ~is_large).selectExpr(
            "*", *whole_file_exprs
        )
        if n_large:
            ranges = ranges.unionByName(
                _cut(files.filter(is_large), split_bytes, strategy, read_ranges)
            )
        split_dfs.append(read_ranges(ranges))

    read_error = "CASE WHEN bytes IS NULL THEN 'unreadable' WHEN text IS NULL THEN 'not_utf8' END AS read_fault"
    decoded = reduce(DataFrame.unionByName, split_dfs).withColumn(
        "text", F.expr("try_validate_utf8(string(bytes))")
    )
    return decoded.selectExpr("*", read_error).drop("bytes")


def decode_single_byte_sql(data: str) -> str:
    """Return SQL that decodes each byte as one character, so that character offsets equal byte offsets."""
    return f"decode({data}, 'ISO-8859-1')"


def _scan_binary_files(
    batch: FileBatch, table_name: str, files: DataFrame, split_bytes: int
) -> DataFrame:
    """Read the ``bytes`` of files whose name and size still match the listing. Metadata filters prune the scan."""
    scanned = (
        files.sparkSession.read.format("binaryFile")
        .options(recursiveFileLookup=True, ignoreMissingFiles=True)
        .load(re.sub(r"[][{}*?\\]", r"\\\g<0>", batch.location))
        .selectExpr(
            "replace(_metadata.file_name, '%20', ' ') AS file_name",
            "_metadata.file_size AS size_bytes",
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
            "content AS bytes",
        )
    )
    matches_table = F.expr(batch.route) == table_name
    is_direct_child = F.endswith(
        "path",
        F.concat(F.lit(f"{filesystem.resolve(batch.location)[1]}/"), "file_name"),
    )
    scanned = scanned.filter(
        matches_table
        & is_direct_child
        & F.expr(_IS_SAFE_FILE_NAME)
        & (F.col("size_bytes") <= split_bytes)
    )
    return scanned.drop("path").join(
        F.broadcast(files) if fits_broadcast(files) else files,
        ["file_name", "size_bytes"],
    )


def _cut(
    files: DataFrame,
    split_bytes: int,
    strategy: SplitStrategy,
    read_ranges: RangeReader,
) -> DataFrame:
    probes = files.withColumn(
        "start", F.expr(f"explode(sequence(0L, size_bytes - 1, {split_bytes}L))")
    )
    probes = probes.withColumn(
        "end", F.expr(f"least(start + {_BOUNDARY_SEARCH_BYTES}, size_bytes)")
    )
    boundary = f"nullif(regexp_instr({decode_single_byte_sql('bytes')}, r'{strategy.boundary}'), 0)"
    block_starts = materialize(
        read_ranges(probes).selectExpr(
            *files.columns, f"if(start = 0, 0, start + {boundary}) AS start"
        )
    )
    block_end = F.expr(f"coalesce(lead(start) OVER ({FILE_ORDER_WINDOW}), size_bytes)")
    blocks = (
        block_starts.filter("start < size_bytes")
        .distinct()
        .withColumn("end", block_end)
    )
    return (
        strategy.find_cuts(blocks, read_ranges)
        .withColumn(
            "stop",
            F.expr("coalesce(min(stop) OVER (PARTITION BY file_no), size_bytes)"),
        )
        .filter("start = 0 OR cut < stop")
        .selectExpr(
            *files.columns,
            "if(start = 0, 0, cut) AS start",
            f"coalesce(lead(cut) OVER ({FILE_ORDER_WINDOW}), stop) AS end",
            "if(start = 0, NULL, context) AS context",
            f"lead(context) OVER ({FILE_ORDER_WINDOW}) AS next_context",
        )
    )


def _read_byte_ranges(location: str, n_partitions: int, ranges: DataFrame) -> DataFrame:
    fs, root = filesystem.resolve(location)

    def read_range(name: str, start: int, end: int) -> bytes | None:
        # Errors not caught here may be transient, so let them fail the task and trigger a Spark retry.
        try:
            if not fs.get_file_info(path := posixpath.join(root, name)).is_file:
                return None
            with fs.open_input_file(path) as file:
                return file.read_at(end - start, start)
        except (FileNotFoundError, PermissionError):
            return None

    @F.arrow_udf("binary")
    def read_bytes(names: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array(
            map(read_range, names.to_pylist(), starts.to_pylist(), ends.to_pylist()),
            pa.binary(),
        )

    return ranges.repartition(n_partitions).withColumn(
        "bytes", read_bytes("file_name", "start", "end")
    )
