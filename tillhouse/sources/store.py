"""A store of Parquet tables under one root folder, with atomic multi-table commits.

Spark writes each change to a new folder, then a small versioned JSON manifest lists the folders (parts) of each table.
Readers use the latest manifest, so they see either the old or the new version, a failed job leaves nothing visible,
and rows, log entries and progress markers are committed atomically. Published files are never modified or deleted.

Tables with a ``dated_by`` column are partitioned by month. A write too small to be worth partitioning stays in one
unpartitioned folder until it is compacted with others.
"""

import json
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass
from typing import Any, Self, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.dates import month_key
from tillhouse.operators.constraints import (
    ConstraintViolationError,
    null_counts,
    count_unique_violations,
)
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.layout import repartition_for_write
from tillhouse.operators.sizing import fits_broadcast, estimate_input_bytes
from tillhouse.sources import filesystem
from tillhouse.tables import Table, to_ddl

T = TypeVar("T")

CONFLICT_RETRIES = 5

SMALL_PART_SETTING = "spark.tillhouse.smallPartBytes"
DEFAULT_SMALL_PART_BYTES = 32 << 20
# Frequent appends create many small parts. Compact them once this many share a month or are unpartitioned.
SMALL_PARTS_LIMIT = 24

_MONTH = "stored_month"
# Every build leaves a full table version on disk, so favour compression ratio over speed.
_COMPRESSION = "zstd"


class WriteConflict(RuntimeError):
    """Another job changed a table between this transaction's start and its commit."""

    def __init__(self, table_names: list[str]):
        super().__init__(f"another job has changed {', '.join(table_names)}")
        self.table_names = table_names


@dataclass(frozen=True)
class Snapshot:
    """One version of a table: its schema, parts and their sizes, id high-water mark and version number."""

    schema: str
    parts: Mapping[str, int]
    last_id: int | None
    version: int = 0


@dataclass(frozen=True)
class WriteResult:
    """The written rows, read back from their files, and the metrics observed during the write."""

    rows: DataFrame
    count: int
    measures: Mapping[str, Any]


class Store:
    """The tables under ``root``. On an object store, only one application may write at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.commit_lock = threading.RLock()
        manifest_names = filesystem.list_files(f"{self.root}/_manifests")
        self._version = max(
            (int(name[:-5]) for name in manifest_names if name.endswith(".json")),
            default=0,
        )

    def snapshots(self) -> dict[str, Snapshot]:
        """Return the current snapshot of every table, keyed by name."""
        return self.state()[0]

    def state(self) -> tuple[dict[str, Snapshot], dict[str, Any]]:
        """Return the snapshots and progress markers from the same manifest version."""
        manifest = self._newest()[1]
        return _parse_snapshots(manifest), manifest["markers"]

    def snapshot(self, table: Table) -> Snapshot:
        return _get_snapshot(self.snapshots(), table)

    def is_empty(self, table: Table) -> bool:
        return not self.snapshot(table).parts

    def read(self, table: Table, internal: bool = False) -> DataFrame:
        """Read the table's current snapshot. The DataFrame stays pinned to this version after later commits."""
        return self.scan(table, self.snapshot(table).parts, internal)

    def marker(self, name: str) -> Any:
        """Return a committed progress marker, or ``None`` if it is not set."""
        return self.state()[1].get(name)

    def create(self, *tables: Table) -> list[Table]:
        """Create any missing tables as empty tables and return those created."""
        while True:
            existing = self.snapshots()
            missing = [table for table in tables if table.name not in existing]
            with suppress(WriteConflict):
                self.publish(
                    {
                        table.name: (None, Snapshot(to_ddl(table.columns), {}, 0))
                        for table in missing
                    },
                    {},
                )
                return missing

    def adopt(self, table: Table, location: str) -> None:
        """Initialise a table from an existing Parquet file or flat folder, which is never copied or modified."""
        location = filesystem.qualify_path(self.spark, location)
        if not filesystem.exists(location):
            raise FileNotFoundError(location)
        current = self.snapshots().get(table.name)
        if current and current.parts:
            raise ValueError(f"{table.name} already holds data")
        parts = {location: sum(filesystem.list_data_files(location).values())}
        version = current.version + 1 if current else 1
        self.publish(
            {
                table.name: (
                    current,
                    Snapshot(to_ddl(table.columns), parts, None, version),
                )
            },
            {},
        )

    def save(self, table: Table, df: DataFrame) -> int:
        """Overwrite the table with ``df``, creating it if needed, and return the row count."""
        self.create(table)
        with self.transaction() as txn:
            return txn.replace(table, df).count

    def transaction(self) -> "Transaction":
        return Transaction(self)

    def transact(self, operation: Callable[["Transaction"], T]) -> T:
        """Run ``operation`` in a transaction and a scratch scope, retrying on write conflicts."""
        retries_left = CONFLICT_RETRIES
        while True:
            try:
                with scratch.scope(), self.transaction() as txn:
                    return operation(txn)
            except WriteConflict:
                if not retries_left:
                    raise
                retries_left -= 1

    def superseded_folders(self) -> list[str]:
        """List data folders that no current snapshot references. A running job may still be reading or writing them."""
        snapshots = self.snapshots()
        referenced = {
            "/".join(part.split("/")[:2])
            for snapshot in snapshots.values()
            for part in snapshot.parts
        }
        folders = (
            f"{name}/{folder}"
            for name in snapshots
            for folder in filesystem.list_folders(self.locate(name))
        )
        return sorted(
            self.locate(folder) for folder in folders if folder not in referenced
        )

    def locate(self, part: str) -> str:
        """Resolve a part's full path. Parts inside the store use relative paths, so that the store can be moved."""
        return part if part.startswith("/") or ":" in part else f"{self.root}/{part}"

    def scan(self, table: Table, parts: Iterable[str], internal: bool) -> DataFrame:
        locations = [self.locate(part) for part in parts]
        df = self.spark.read.schema(
            to_ddl(table.all_columns if internal else table.columns)
        ).parquet(*locations)
        # limit(0) tells the optimiser that the table is empty, so it can eliminate joins against it.
        return df if locations else df.limit(0)

    def publish(
        self,
        changes: Mapping[str, tuple[Snapshot | None, Snapshot]],
        markers: Mapping[str, Any],
    ) -> None:
        """Atomically commit the markers and ``changes``, which maps table names to (expected, new) snapshots."""
        while changes or markers:
            with self.commit_lock, suppress(FileExistsError):
                version, manifest = self._newest()
                current = _parse_snapshots(manifest)
                if conflicts := [
                    name
                    for name, (expected, _) in changes.items()
                    if current.get(name) != expected
                ]:
                    raise WriteConflict(conflicts)
                manifest["tables"].update(
                    {name: asdict(snapshot) for name, (_, snapshot) in changes.items()}
                )
                manifest["markers"].update(markers)
                filesystem.write_text_exclusive(
                    self._manifest(version + 1), json.dumps(manifest, indent=1)
                )
                return

    def _manifest(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:012}.json"

    def _newest(self) -> tuple[int, dict]:
        version = self._version
        while filesystem.exists(self._manifest(version + 1)):
            version += 1
        self._version = version
        if not version:
            return version, {"tables": {}, "markers": {}}
        return version, json.loads(filesystem.read_text(self._manifest(version)))


class Transaction:
    """Changes to any number of tables that become visible atomically on ``commit``.

    A transaction sees the store as of its start, plus its own writes. As a context manager, it commits on exit, or
    deletes the files it wrote if the block raises. Threads may share it to write different tables.
    """

    def __init__(self, store: Store):
        self.store = store
        self.spark = store.spark
        self._before, self._known_markers = store.state()
        self._after: dict[str, Snapshot] = {}
        self._last_ids: dict[str, int] = {}
        self._markers: dict[str, Any] = {}
        self._folders: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self.commit()
        for folder in self._folders:
            filesystem.remove_own_folder(folder)

    def commit(self) -> None:
        changes = {
            name: (self._before[name], snapshot)
            for name, snapshot in self._after.items()
        }
        # The manifest write may succeed even if it reports an error, so the data files must be kept from here on.
        self._folders = []
        self.store.publish(changes, self._markers)
        self._before, self._after, self._markers = self._before | self._after, {}, {}

    def refresh(self, table: Table) -> None:
        """Discard this transaction's changes to the table and continue from its latest snapshot."""
        self._before[table.name] = self.store.snapshot(table)
        self._after.pop(table.name, None)

    def marker(self, name: str) -> Any:
        return self._known_markers.get(name)

    def set_marker(self, name: str, value: Any) -> None:
        self._markers[name] = self._known_markers[name] = value

    def read(
        self, table: Table, internal: bool = False, months_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally pruning partitions to the months present in ``months_of``."""
        parts = (
            self._snapshot(table).parts
            if months_of is None
            else self._parts_for(table, months_of)
        )
        return self.store.scan(table, parts, internal)

    def is_empty(self, table: Table) -> bool:
        """Return whether the table is missing or has no rows."""
        return table.name not in self._before or not self._snapshot(table).parts

    def version(self, table: Table) -> int:
        """Return the table version, which each write increments by one."""
        return self._snapshot(table).version

    def last_id(self, table: Table) -> int:
        """Return the table's id high-water mark, at least 0. Ids of deleted rows are never reused."""
        recorded_id = self._snapshot(table).last_id
        if recorded_id is None and table.name not in self._last_ids:
            self._last_ids[table.name] = (
                self.read(table).selectExpr("greatest(max(id), 0)").first()[0]
            )
        return self._last_ids[table.name] if recorded_id is None else recorded_id

    def append(
        self,
        table: Table,
        df: DataFrame,
        known_unique: bool = False,
        staged: bool = False,
    ) -> WriteResult:
        """Append rows. ``known_unique`` skips the uniqueness check when the caller has already resolved conflicts.

        Set ``staged`` if ``df`` is backed by immutable files. It is then scanned again, so that only months spread
        across partitions are shuffled.
        """
        parts = self._fold_small_parts(table)
        by_date = staged and self.splits_by_month(table, df)
        if by_date:
            df = repartition_for_write(_with_month_partition(table, df), _MONTH)
        new_parts, result = self._write(table, df, by_date)
        if table.unique and not known_unique:
            new_keys = result.rows.select(*table.unique)
            existing_keys = prefilter_by_keys(
                self.read(table).select(*table.unique), new_keys, table.unique
            )
            self._check_unique(table, new_keys.unionByName(existing_keys.distinct()))
        if new_parts:
            self._set(table, parts | new_parts, result)
        return result

    def replace(
        self,
        table: Table,
        df: DataFrame,
        known_unique: bool = False,
        by_date: bool = False,
        **metrics: Column,
    ) -> WriteResult:
        """Overwrite the table with ``df``. ``metrics`` are aggregates to observe during the write.

        With ``by_date``, ``df`` is already range-partitioned by date and is written without a shuffle.
        """
        parts, result = self._write(table, df, by_date, **metrics)
        if table.unique and not known_unique:
            self._check_unique(table, result.rows)
        self._set(table, parts, result)
        return result

    def update(self, table: Table, old_df: DataFrame, new_df: DataFrame) -> None:
        """Delete the rows in ``old_df`` by id and insert ``new_df``, whose keys must not conflict with remaining rows.

        Only the months in ``old_df`` and the unpartitioned parts are rewritten. If the deleted ids can be broadcast,
        the remaining rows are shuffled only for months spread across partitions.
        """
        affected_parts = self._parts_for(table, old_df)
        existing_df = self.store.scan(table, affected_parts, internal=True)
        ids = old_df.select("id")
        new_df = _conform_to_schema(table, new_df)
        by_date = self.splits_by_month(table, existing_df) and fits_broadcast(
            ids := scratch.materialize(ids)
        )
        if by_date:
            existing_df = repartition_for_write(
                _with_month_partition(table, existing_df), _MONTH
            )
            ids = F.broadcast(ids)
            new_df = _with_month_partition(table, new_df).hint("rebalance", _MONTH)
        new_parts, result = self._write(
            table, existing_df.join(ids, "id", "left_anti").unionByName(new_df), by_date
        )
        unchanged_parts = {
            part: size
            for part, size in self._snapshot(table).parts.items()
            if part not in affected_parts
        }
        self._set(table, unchanged_parts | new_parts, result)

    def splits_by_month(self, table: Table, df: DataFrame) -> bool:
        """Return whether a write of ``df`` to the table would be partitioned by month, given its estimated size."""
        return bool(table.dated_by) and not self._is_small(estimate_input_bytes(df))

    def _snapshot(self, table: Table) -> Snapshot:
        return self._after.get(table.name) or _get_snapshot(self._before, table)

    def _set(self, table: Table, parts: Mapping[str, int], result: WriteResult) -> None:
        last_id = (
            max(self.last_id(table), result.measures["_last_id"] or 0)
            if "id" in table.columns
            else 0
        )
        self._after[table.name] = Snapshot(
            to_ddl(table.columns), parts, last_id, self.version(table) + 1
        )

    def _parts_for(self, table: Table, df: DataFrame) -> Mapping[str, int]:
        parts = self._snapshot(table).parts
        if not any(map(_parse_partition_month, parts)):
            return parts
        months = {
            "",
            *(
                str(month)
                for (month,) in df.select(_month_partition_value(table))
                .distinct()
                .collect()
            ),
        }
        return {
            part: size
            for part, size in parts.items()
            if _parse_partition_month(part) in months
        }

    def _is_small(self, size: int | None) -> bool:
        return size is not None and size < int(
            self.spark.conf.get(SMALL_PART_SETTING, str(DEFAULT_SMALL_PART_BYTES))
        )

    def _write(
        self, table: Table, df: DataFrame, by_date: bool = False, **metrics: Column
    ) -> tuple[dict[str, int], WriteResult]:
        part = f"{table.name}/{uuid.uuid4().hex}"
        folder = self.store.locate(part)
        self._folders.append(folder)
        metrics["_count"] = F.count("*")
        if "id" in table.columns:
            metrics["_last_id"] = F.max("id")
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        df = _conform_to_schema(table, df)
        partition_columns = [_MONTH] if self.splits_by_month(table, df) else []
        if partition_columns:
            df = df.withColumn(_MONTH, _month_partition_value(table))
            df = (df if by_date else df.hint("rebalance", _MONTH)).sortWithinPartitions(
                _MONTH, "id"
            )
        df = df.observe(observation, *metric_columns, *null_counts(table.not_null))
        df.write.partitionBy(partition_columns).parquet(
            folder, compression=_COMPRESSION
        )

        observed = observation.get
        for name in table.not_null:
            if observed[name]:
                raise ConstraintViolationError(
                    f"{table.name}.{name} must not be null, but is in {observed[name]} rows"
                )
        part_names = (
            [f"{part}/{name}" for name in filesystem.list_folders(folder)]
            if partition_columns
            else [part]
        )
        parts = {
            name: sum(filesystem.list_data_files(self.store.locate(name)).values())
            for name in part_names
            if observed["_count"]
        }
        if not parts:
            filesystem.remove_own_folder(folder)
        return parts, WriteResult(
            self.store.scan(table, parts, internal=True), observed["_count"], observed
        )

    def _check_unique(self, table: Table, df: DataFrame) -> None:
        duplicate_count = count_unique_violations(df, table.unique).first().violations
        if duplicate_count:
            key = ", ".join(table.unique)
            raise ConstraintViolationError(
                f"{table.name} must be unique on ({key}), but {duplicate_count} rows repeat a key"
            )

    def _fold_small_parts(self, table: Table) -> dict[str, int]:
        parts = dict(self._snapshot(table).parts)
        small_parts = [part for part, size in parts.items() if self._is_small(size)]
        counts_by_month = Counter(map(_parse_partition_month, small_parts))
        to_compact = {
            part: parts.pop(part)
            for part in small_parts
            if counts_by_month[_parse_partition_month(part)] >= SMALL_PARTS_LIMIT
        }
        if not to_compact:
            return parts
        return (
            parts
            | self._write(
                table,
                self.store.scan(table, to_compact, internal=True).hint("rebalance"),
            )[0]
        )


def _month_partition_value(table: Table) -> Column:
    return F.coalesce(month_key(table.dated_by), F.lit(0))


def _with_month_partition(table: Table, df: DataFrame) -> DataFrame:
    return _conform_to_schema(table, df).withColumn(
        _MONTH, _month_partition_value(table)
    )


def _parse_partition_month(part: str) -> str:
    """Return the month in a part's path, or an empty string for an unpartitioned or external part."""
    *folders, name = part.split("/")
    return name.partition(f"{_MONTH}=")[2] if len(folders) == 2 and folders[0] else ""


def _parse_snapshots(manifest: Mapping) -> dict[str, Snapshot]:
    return {name: Snapshot(**fields) for name, fields in manifest["tables"].items()}


def _get_snapshot(snapshots: Mapping[str, Snapshot], table: Table) -> Snapshot:
    if table.name not in snapshots:
        raise LookupError(f"the store has no table {table.name}")
    return snapshots[table.name]


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select the table's columns in order, cast to their declared types. Missing internal columns become null."""
    missing_columns = set(table.internal) - set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({'NULL' if name in missing_columns else name} AS {sql_type}) AS {name}"
            for name, sql_type in table.all_columns.items()
        )
    )
