"""Arrays and priority queues that spill to disk when they exceed a task's memory budget."""

import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat, takewhile
from typing import BinaryIO

import numpy as np

_UNBOUNDED = np.iinfo(np.int64).max
# Runs are merged once this many accumulate at the same merge level.
_FAN_IN = 16
_MAX_BLOCK_ITEMS = 16_384


@dataclass(frozen=True)
class Workspace:
    """Spill storage for arrays larger than ``buffer_bytes``. Task memory usage is a small multiple of that limit.

    Spill files are anonymous and deleted with their arrays, so a failed task leaves no files behind. ``folder`` must be
    a mounted path; if it is ``None``, an array that exceeds the buffer raises ``MemoryError``.
    """

    folder: str | None
    buffer_bytes: int = 8 << 20

    @property
    def block_items(self) -> int:
        """Number of items processed per block during a scan."""
        return min(max(self.buffer_bytes // 512, 4), _MAX_BLOCK_ITEMS)

    def blocks(self, size: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block_items, size))
            for start in range(0, size, self.block_items)
        )

    def zeros(self, size: int, dtype=np.int64) -> np.ndarray:
        if size * np.dtype(dtype).itemsize <= self.buffer_bytes:
            return np.zeros(size, dtype)
        with self.new_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def new_file(self) -> BinaryIO:
        if self.folder is None:
            raise MemoryError(
                "a shard outgrew its buffers; name a mounted spill_folder, or lower shard_bytes"
            )
        return tempfile.TemporaryFile(dir=self.folder)


class Spool:
    """Append-only array builder that can spill to disk. Set ``columns`` to build a 2-D array."""

    def __init__(
        self,
        workspace: Workspace,
        dtype=np.int64,
        columns: int | None = None,
        on_disk: bool = False,
    ):
        self._workspace, self._dtype = workspace, dtype
        self._shape = (-1, columns) if columns else (-1,)
        self._room = 0 if on_disk else workspace.buffer_bytes
        self._pending = bytearray()
        self._file: BinaryIO | None = None
        self.size = 0

    def append(self, block: np.ndarray) -> None:
        self._pending += block.astype(self._dtype, copy=False).tobytes()
        self.size += len(block)
        if len(self._pending) > self._room:
            self._file = self._file or self._workspace.new_file()
            self._file.write(self._pending)
            self._pending, self._room = bytearray(), 0

    def finish(self) -> np.ndarray:
        if self._file is None:
            return np.frombuffer(self._pending, self._dtype).reshape(self._shape)
        with self._file as file:
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r+")).reshape(self._shape)


class PriorityQueue:
    """Min-priority queue of integer rows, pushed and popped in batches. Column 0 is the key and must be unique.

    Rows up to a threshold key are held in a sorted in-memory front buffer. The rest accumulate in sorted runs, which
    spill to disk once they exceed the workspace's buffer. An empty front buffer is refilled from the heads of the
    runs, so disk access is sequential.
    """

    def __init__(self, workspace: Workspace, columns: int):
        self._workspace = workspace
        self._columns = columns
        self._front = np.empty((0, columns), np.int64)
        self._bound = -1
        self._unsorted: list[np.ndarray] = []
        self._n_unsorted = 0
        self._runs: list[_Run] = []

    def push(self, rows: np.ndarray) -> None:
        front_mask = rows[:, 0] <= self._bound
        if front_mask.any():
            self._front = merge_sorted([self._front, rows.compress(front_mask, axis=0)])
            rows = rows.compress(~front_mask, axis=0)
            if len(self._front) > 2 * (block_size := self._workspace.block_items):
                rows = np.concatenate([rows, self._front[block_size:]])
                self._front, self._bound = (
                    self._front[:block_size],
                    self._front[block_size - 1, 0],
                )
        self._unsorted.append(rows)
        self._n_unsorted += len(rows)
        if self._n_unsorted >= 4 * self._workspace.block_items:
            self._sort_into_run()

    def push_sorted(self, rows: np.ndarray) -> None:
        """Add a presorted array, in memory or on disk, as a separate run."""
        self._runs.append(_Run(rows, merges=-1, held_bytes=0))

    def peek(self, count: int) -> np.ndarray:
        """Return up to ``count`` of the smallest rows in key order, and at least one unless the queue is empty."""
        if not len(self._front):
            self._sort_into_run()
            self._runs = [run for run in self._runs if len(run.rows)]
            self._front, self._bound = self._take_heads(self._runs)
        return self._front[:count]

    def drop(self, count: int) -> None:
        """Remove the first ``count`` rows returned by ``peek``."""
        self._front = self._front[count:]

    def _sort_into_run(self) -> None:
        if self._n_unsorted:
            rows = np.concatenate(self._unsorted)
            self._add_run(
                [rows.take(rows[:, 0].argsort(), axis=0)], rows.nbytes, merges=0
            )
        self._unsorted, self._n_unsorted = [], 0

    def _add_run(self, blocks: Iterable[np.ndarray], n_bytes: int, merges: int) -> None:
        on_disk = (
            n_bytes + sum(run.held_bytes for run in self._runs)
            > self._workspace.buffer_bytes
        )
        spool = Spool(self._workspace, columns=self._columns, on_disk=on_disk)
        for rows in blocks:
            spool.append(rows)
        self._runs.append(_Run(spool.finish(), merges, 0 if on_disk else n_bytes))
        if (
            len(same_level_runs := [run for run in self._runs if run.merges == merges])
            >= _FAN_IN
        ):
            self._runs = [run for run in self._runs if run.merges != merges]
            merged_blocks = takewhile(
                len, (self._take_heads(same_level_runs)[0] for _ in repeat(None))
            )
            self._add_run(
                merged_blocks,
                sum(run.rows.nbytes for run in same_level_runs),
                merges + 1,
            )

    def _take_heads(self, runs: list["_Run"]) -> tuple[np.ndarray, int]:
        """Pop about one block of the smallest rows from ``runs`` and return it with its inclusive upper key bound."""
        if not (runs := [run for run in runs if len(run.rows)]):
            return self._front[:0], _UNBOUNDED
        block_size = self._workspace.block_items
        stride = max(block_size // (2 * len(runs)), 1)
        sample = np.sort(
            np.concatenate(
                [run.rows[stride - 1 : block_size : stride, 0] for run in runs]
            )
        )
        upper_bound = (
            sample[block_size // stride - 1]
            if len(sample) >= block_size // stride
            else _UNBOUNDED
        )
        heads = []
        for run in runs:
            count = run.rows[: block_size + stride, 0].searchsorted(
                upper_bound, "right"
            )
            heads.append(run.rows[:count])
            run.rows = run.rows[count:]
        rows = merge_sorted(heads)
        return rows, rows[-1, 0]


@dataclass
class _Run:
    """A sorted run's unread rows, merge level and memory footprint."""

    rows: np.ndarray
    merges: int
    held_bytes: int


def merge_sorted(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate 2-D arrays and stably sort the rows by the first column."""
    rows = np.concatenate(arrays)
    return rows.take(rows[:, 0].argsort(kind="stable"), axis=0)
