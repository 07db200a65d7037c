"""Suffix array and LCP array construction by induced sorting in external memory (Bingmann, Fischer and Osipov 2013).

A suffix is *L-type* if it is greater than the next suffix and *S-type* otherwise. An *LMS* (leftmost S-type) suffix,
or valley, is an S-type suffix that follows an L-type one. Once the LMS suffixes are sorted, a forward pass over a
priority queue sorts the L-type suffixes, each induced by its successor, and a backward pass does the same for the
S-type suffixes. The LMS suffixes are sorted by ranking the substrings between them and recursively sorting the
suffixes of the resulting reduced text, which is at most half as long. Longest common prefix (LCP) lengths are induced
along with the order (Fischer 2011).

All arrays and queues are stored in a ``Workspace`` and processed block by block. Queues and results are read and
written sequentially; symbols are looked up in the memory-mapped text rather than stored with each row.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tillhouse.llm.external_memory import PriorityQueue, Spool, Workspace, merge_sorted

# A queue key packs a symbol, a seed flag, and a sequence number that breaks ties on those two.
_STEP_BITS = 31
MAX_SYMBOLS = (1 << _STEP_BITS) - 2
_KEY, _POSITION, _COMMON = range(3)
# Maximum length of an induction chain followed within one popped block.
_MAX_CHAIN = 64


class SortedSuffixes(NamedTuple):
    """The start position of each suffix and its LCP length with the previous suffix in the sort order."""

    positions: np.ndarray
    common: np.ndarray


def sort_suffixes(
    text: np.ndarray, workspace: Workspace, max_common: int, alphabet_size: int = 256
) -> SortedSuffixes:
    """Build the suffix and LCP arrays for a text of integers below ``alphabet_size``, capping LCPs at ``max_common``."""
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"a text may have at most {MAX_SYMBOLS} symbols")
    if not len(text):
        return SortedSuffixes(workspace.zeros(0), workspace.zeros(0))
    level = _RecursionLevel(text, alphabet_size, workspace, max_common)
    return level.induce(level.sorted_valleys(), with_common=True)


class _RecursionLevel:
    """The text and its LMS positions at one level of the recursion."""

    def __init__(
        self,
        text: np.ndarray,
        alphabet_size: int,
        workspace: Workspace,
        max_common: int,
    ):
        self._text = text
        self._alphabet = alphabet_size
        self._space = workspace
        self._max_common = max_common
        # The end of the text is a sentinel that terminates the last LMS substring.
        self._stops = self._find_valleys()
        self._n_valleys = len(self._stops) - 1

    def sorted_valleys(self) -> SortedSuffixes:
        workspace, bounds = self._space, self._stops
        if self._n_valleys <= 1:
            return SortedSuffixes(bounds[:-1], workspace.zeros(self._n_valleys))
        ranks, n_ranks, order = self._name_substrings()
        if n_ranks < self._n_valleys:
            # Each rank in the reduced text represents at least two symbols.
            order, reduced_lcp = sort_suffixes(
                ranks, workspace, (self._max_common + 1) // 2, n_ranks
            )
        else:
            reduced_lcp = workspace.zeros(self._n_valleys)

        positions = workspace.zeros(self._n_valleys)
        lcp = workspace.zeros(self._n_valleys)
        positions[0] = bounds[order[0]]
        for block in workspace.blocks(self._n_valleys - 1):
            prev = order[block]
            curr = order[1:][block]
            n_shared = reduced_lcp[1:][block]
            positions[1:][block] = bounds[curr]
            base_lcp = np.minimum(
                bounds[curr + n_shared] - bounds[curr], self._max_common
            )
            extra_lcp = self._match(
                bounds[prev + n_shared],
                bounds[curr + n_shared],
                self._max_common - base_lcp,
            )
            lcp[1:][block] = base_lcp + extra_lcp
        return SortedSuffixes(positions, lcp)

    def induce(self, lms_suffixes: SortedSuffixes, with_common: bool) -> SortedSuffixes:
        """Induce the order of all suffixes from LMS suffixes sorted by at least their first symbol."""
        l_suffixes = self._sweep(lms_suffixes, backwards=False, with_common=with_common)
        return self._sweep(l_suffixes, backwards=True, with_common=with_common)

    def _find_valleys(self) -> np.ndarray:
        """Find the LMS positions: the start of each run of equal symbols between a decrease and an increase."""
        lms_positions = Spool(self._space)
        run_starts = np.empty(0, np.int64)
        is_decrease = np.empty(0, bool)
        for block in self._space.blocks(len(self._text) - 1):
            left = self._text[block]
            right = self._text[1:][block]
            changes = np.flatnonzero(left != right)
            run_starts = np.concatenate([run_starts[-1:], changes + block.start + 1])
            is_decrease = np.concatenate(
                [is_decrease[-1:], left[changes] > right[changes]]
            )
            lms_positions.append(run_starts[:-1][is_decrease[:-1] & ~is_decrease[1:]])
        lms_positions.append(np.array([len(self._text)]))
        return lms_positions.finish()

    def _name_substrings(self) -> tuple[np.ndarray, int, np.ndarray]:
        """Return each LMS substring's rank, the number of distinct ranks, and the LMS indices sorted by rank."""
        workspace, bounds = self._space, self._stops
        lms_id_by_position = workspace.zeros(len(self._text), np.int32)
        symbol_queue = PriorityQueue(workspace, columns=2)
        for block in workspace.blocks(self._n_valleys):
            lms_id_by_position[bounds[block]] = np.arange(block.start, block.stop) + 1
            symbols = self._text[bounds[block]].astype(np.int64)
            symbol_queue.push(
                np.column_stack([symbols << _STEP_BITS | bounds[block], bounds[block]])
            )
        seeds = Spool(workspace)
        while len(rows := symbol_queue.peek(workspace.block_items)):
            seeds.append(rows[:, _POSITION])
            symbol_queue.drop(len(rows))

        suffixes = self.induce(
            SortedSuffixes(seeds.finish(), workspace.zeros(self._n_valleys)),
            with_common=False,
        )
        order_spool = Spool(workspace)
        for block in workspace.blocks(len(self._text)):
            lms_ids = lms_id_by_position[suffixes.positions[block]]
            order_spool.append(lms_ids[lms_ids > 0] - 1)
        order = order_spool.finish()

        ranks = workspace.zeros(self._n_valleys, np.int32)
        last_rank = 0
        for block in workspace.blocks(self._n_valleys - 1):
            prev, curr = order[block], order[1:][block]
            length = bounds[curr + 1] - bounds[curr] + 1
            limit = np.where(length == bounds[prev + 1] - bounds[prev] + 1, length, 0)
            ranks[curr] = block_ranks = last_rank + np.cumsum(
                self._match(bounds[prev], bounds[curr], limit) < length
            )
            last_rank = int(block_ranks[-1])
        return ranks, last_rank + 1, order

    def _match(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP length for each pair of positions by direct comparison, up to ``limit``."""
        limit = np.minimum(limit, len(self._text) - np.maximum(left, right))
        lcp = np.zeros(len(left), np.int64)
        active, offset = np.flatnonzero(limit > 0), 0
        while len(active):
            active = active[
                self._text[left[active] + offset] == self._text[right[active] + offset]
            ]
            lcp[active] = offset = offset + 1
            active = active[limit[active] > offset]
        return lcp

    def _sweep(
        self, seeds: SortedSuffixes, backwards: bool, with_common: bool
    ) -> SortedSuffixes:
        """Run one induction pass and return the suffixes in reverse pop order.

        Each popped suffix pushes its predecessor if that sorts later in the pass. The backward pass reverses the
        alphabet so that both passes share the same logic. The forward pass outputs only the suffixes it induces.
        """
        workspace = self._space
        text_length = len(self._text)

        def get_buckets(positions: np.ndarray) -> np.ndarray:
            """Return bucket ids as twice the symbol. Seeds add one to sort after that symbol's induced suffixes."""
            symbols = self._text.take(positions).astype(np.int64)
            return 2 * (self._alphabet - 1 - symbols if backwards else symbols)

        queue = PriorityQueue(workspace, columns=3)
        seed_rows = Spool(workspace, columns=3)
        for block in workspace.blocks(len(seeds.positions)):
            keys = (get_buckets(seeds.positions[block]) + 1) << _STEP_BITS | np.arange(
                block.start, block.stop
            )
            seed_rows.append(
                np.column_stack([keys, seeds.positions[block], seeds.common[block]])
            )
        queue.push_sorted(seed_rows.finish())
        if not backwards:
            queue.push(
                np.array(
                    [[get_buckets(text_length - 1) << _STEP_BITS, text_length - 1, 0]]
                )
            )

        tracker = _LcpTracker(workspace.zeros(2 * self._alphabet, np.int32))
        out_positions = Spool(workspace, np.int32)
        out_lcp = Spool(workspace, np.int32)
        last_row = np.full((1, 3), -1)
        seq = 1
        batch_size = workspace.block_items
        while len(queued := queue.peek(batch_size)):
            rows = queued
            last_bucket = queued[-1, _KEY] >> _STEP_BITS
            inducers, induced = _induce_predecessors(rows, seq, get_buckets)
            if len(
                chain_heads := inducers[induced[:, _KEY] < last_bucket << _STEP_BITS]
            ):
                rows, last_bucket = _merge_induced_suffixes(
                    queued, queued[chain_heads], seq, get_buckets
                )
                inducers, induced = _induce_predecessors(rows, seq, get_buckets)
            queue.drop(np.count_nonzero(rows[:, _COMMON] >= 0))
            buckets = induced[:, _KEY] >> _STEP_BITS
            lcp = np.zeros(len(rows), np.int32)
            if with_common:
                lcp = self._common_with_previous(np.concatenate([last_row, rows]))
                induced[:, _COMMON] = np.minimum(
                    tracker.advance(lcp, seq, inducers, buckets) + 1, self._max_common
                )
            output_filter = (
                slice(None) if backwards else (rows[:, _KEY] >> _STEP_BITS & 1) == 0
            )
            out_positions.append(rows[:, _POSITION][output_filter])
            out_lcp.append(lcp[output_filter])
            queue.push(induced.compress(buckets >= last_bucket, axis=0))
            last_row = rows[-1:]
            seq = seq + len(rows)
            batch_size = min(2 * len(rows) + 256, workspace.block_items)

        out_lcp.append(np.zeros(1))
        return SortedSuffixes(out_positions.finish()[::-1], out_lcp.finish()[:0:-1])

    def _common_with_previous(self, rows: np.ndarray) -> np.ndarray:
        """Return the LCP with the previous row for every row but the first.

        A queued row already stores this value, unless it is the first in its bucket.
        """
        buckets = rows[:, _KEY] >> _STEP_BITS
        positions = rows[:, _POSITION]
        bucket_xor = buckets[1:] ^ buckets[:-1]
        lcp = np.where(bucket_xor == 0, rows[1:, _COMMON], 0)
        if len(unresolved := ((bucket_xor == 1) | (lcp < 0)).nonzero()[0]):
            lcp[unresolved] = self._match(
                positions[unresolved], positions[unresolved + 1], self._max_common
            )
        return lcp


def _induce_predecessors(
    rows: np.ndarray, start_seq: int, get_buckets: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the rows that induce their predecessor, and the queue rows for those predecessors.

    ``start_seq`` is the sequence number of the first row in pop order.
    """
    predecessors = rows[:, _POSITION] - 1
    buckets = get_buckets(predecessors)
    inducers = (
        (predecessors >= 0) & (buckets >= rows[:, _KEY] >> _STEP_BITS)
    ).nonzero()[0]
    induced = np.zeros((len(inducers), 3), np.int64)
    induced[:, _KEY], induced[:, _POSITION] = (
        buckets[inducers] << _STEP_BITS | (start_seq + inducers),
        predecessors[inducers],
    )
    return inducers, induced


def _merge_induced_suffixes(
    queued: np.ndarray, chain_heads: np.ndarray, start_seq: int, get_buckets: Callable
) -> tuple[np.ndarray, int]:
    """Merge a queued block with the suffixes that ``chain_heads`` induce into it, in sequential pop order.

    These suffixes never enter the queue, and store their negated depth in the induction chain instead of an LCP.
    Also return the block's last bucket, which may still receive rows. A chain that reaches ``_MAX_CHAIN`` truncates
    the block.
    """
    chains = chain_heads
    last_bucket = queued[-1, _KEY] >> _STEP_BITS
    for _ in range(_MAX_CHAIN):
        inducers, induced = _induce_predecessors(chains, start_seq, get_buckets)
        induced[:, _COMMON] = np.minimum(chains[inducers, _COMMON], 0) - 1
        induced = induced.compress(induced[:, _KEY] >> _STEP_BITS < last_bucket, axis=0)
        if len(chain_heads) + len(induced) == len(chains):
            return merge_sorted([queued, induced]), last_bucket
        chains = merge_sorted([chain_heads, induced])
    last_bucket = induced[induced[:, _COMMON] == -_MAX_CHAIN, _KEY].min() >> _STEP_BITS
    queued = queued[queued[:, _KEY] >> _STEP_BITS <= last_bucket]
    return (
        merge_sorted([queued, induced[induced[:, _KEY] >> _STEP_BITS < last_bucket]]),
        last_bucket,
    )


class _LcpTracker:
    """Tracks the LCP between a popped suffix and the last suffix that induced into the same bucket.

    This is a range minimum over the LCPs of the adjacent suffixes between them. Earlier pops are kept in a monotonic
    stack: only values smaller than all later ones are retained, so there is at most one entry per possible value.
    """

    def __init__(self, last_seq_by_bucket: np.ndarray):
        self._last_turns = last_seq_by_bucket
        self._turns = self._values = np.empty(0, np.int64)

    def advance(
        self, lcp: np.ndarray, start_seq: int, inducers: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        stack_size = len(self._values)
        seqs = np.concatenate([self._turns, np.arange(start_seq, start_seq + len(lcp))])
        values = np.concatenate([self._values, lcp])
        keep_mask = np.append(
            values[:-1] < np.minimum.accumulate(values[:0:-1])[::-1], True
        )
        self._turns, self._values = seqs[keep_mask], values[keep_mask]

        order = np.sort(buckets << _STEP_BITS | np.arange(len(buckets))) & (
            (1 << _STEP_BITS) - 1
        )
        buckets = buckets[order]
        inducers = inducers[order]
        prev_seqs = self._last_turns[buckets]
        same_bucket = (buckets[1:] == buckets[:-1]).nonzero()[0]
        prev_seqs[same_bucket + 1] = start_seq + inducers[same_bucket]
        np.maximum.at(
            self._last_turns, buckets, (start_seq + inducers).astype(np.int32)
        )
        min_lcp = np.empty(len(order), np.int64)
        min_lcp[order] = _range_minima(
            values, seqs.searchsorted(prev_seqs, "right"), stack_size + inducers + 1
        )
        return min_lcp


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range from two overlapping power-of-two ranges in a sparse table."""
    levels = np.frexp(ends - starts)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), np.int32)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])
