"""Plan a Hamming distance search using the general pigeonhole principle (Qin et al., "GPH", ICDE 2018).

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds sum to
``distance - m + 1``. Any two fingerprints within ``distance`` are then within the threshold of at least one partition.
Every such allocation gives exact results, so each fingerprint uses the one with the fewest estimated candidates.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import mix64
from tillhouse.llm.documents import map_batches

FINGERPRINT_BITS = 64
# Shuffling one more probe costs about as much as verifying this many candidates.
PROBE_COST = 50
# Wider partitions are split into several histogram fields, which are assumed to be independent.
_FIELD_BITS = 13
_PROBE_BATCH_SIZE = 1 << 18
_BIT_PAIRS = np.triu_indices(FINGERPRINT_BITS)
_PAIR_COUNTS_SCHEMA = pa.schema([("counts", pa.list_(pa.int64()))])


@dataclass(frozen=True)
class BitField:
    """A subset of a partition's bits.

    ``shares[d, v]`` is the fraction of fingerprints at Hamming distance d from value v on these bits.
    """

    bits: Sequence[int]
    shares: np.ndarray


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitions, each a sequence of fields, for a search over ``size`` fingerprints."""

    distance: int
    size: int
    partitions: Sequence[Sequence[BitField]]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the probe radius for each partition and fingerprint; -1 skips the partition."""
        costs = [
            _compute_threshold_costs(
                self._candidates(fields, fingerprints), len(_get_field_bits(fields))
            )
            for fields in self.partitions
        ]
        return allocate_thresholds(np.array(costs))[0]

    def home_cells(self, fingerprints: np.ndarray) -> Iterator[np.ndarray]:
        """For each partition, yield the bucket keys under which the fingerprints are indexed."""
        for partition, fields in enumerate(self.partitions):
            yield _compute_bucket_keys(
                partition, fingerprints & _build_bit_mask(_get_field_bits(fields))
            )

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of bucket keys and the fingerprints that must probe them to find all their neighbors."""
        for partition, (fields, thresholds) in enumerate(
            zip(self.partitions, self.thresholds(fingerprints), strict=True)
        ):
            bits = _get_field_bits(fields)
            for radius in range(thresholds.max(initial=-1) + 1):
                flip_masks = np.array(
                    [
                        _build_bit_mask(flipped_bits)
                        for flipped_bits in combinations(bits, radius)
                    ]
                )
                queries = fingerprints[thresholds >= radius]
                for batch in np.array_split(
                    queries, -(-len(queries) * len(flip_masks) // _PROBE_BATCH_SIZE)
                ):
                    yield _compute_bucket_keys(
                        partition,
                        ((batch & _build_bit_mask(bits))[:, None] ^ flip_masks).ravel(),
                    ), np.repeat(batch, len(flip_masks))

    def _candidates(
        self, fields: Sequence[BitField], fingerprints: np.ndarray
    ) -> np.ndarray:
        """Estimate the number of candidates within each radius of each fingerprint, for one partition."""
        counts = np.zeros((self.distance + 1, len(fingerprints)))
        counts[0] = self.size
        for field in fields:
            fractions = field.shares[:, _extract_bits(fingerprints, field.bits)]
            counts = np.array(
                [
                    (counts[: d + 1] * fractions[d::-1]).sum(0)
                    for d in range(self.distance + 1)
                ]
            )
        return counts.cumsum(0)


def plan_search(
    fingerprints: DataFrame, distance: int, n_partitions: int | None = None
) -> SearchPlan:
    """Build a search plan from statistics over distinct ``fingerprint`` values.

    The plan's size does not depend on the number of fingerprints. By default, a larger corpus uses fewer, wider
    partitions to keep the buckets small.
    """
    n_fingerprints = fingerprints.count()
    groups = group_bits(
        _compute_bit_correlations(fingerprints, n_fingerprints),
        n_partitions or choose_partition_count(n_fingerprints, distance),
    )
    layout = [
        [
            field_bits.tolist()
            for field_bits in np.array_split(bits, -(-len(bits) // _FIELD_BITS))
        ]
        for bits in groups
    ]
    fields = iter(
        _compute_field_statistics(
            fingerprints, [bits for partition in layout for bits in partition], distance
        )
    )
    return SearchPlan(
        distance,
        n_fingerprints,
        [[next(fields) for _ in partition] for partition in layout],
    )


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's minimum-cost valid thresholds and their cost, using dynamic programming over partitions.

    ``costs[p, u, q]`` is the cost of threshold ``u - 1`` in partition p for query q. For each query, the chosen values
    of u sum to the largest possible u.
    """
    n_partitions, n_options, n_queries = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        totals = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(n_options)
        ]
        choices.append(np.array([total.argmin(0) for total in totals]))
        min_costs = np.array([total.min(0) for total in totals])
    allocation = np.full((n_partitions, n_queries), n_options - 1)
    for partition in range(n_partitions - 1, 0, -1):
        allocation[partition] = choices[partition - 1][
            allocation[0], np.arange(n_queries)
        ]
        allocation[0] -= allocation[partition]
    return allocation - 1, min_costs[-1]


def choose_partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the partition count that minimizes search cost, assuming uniformly distributed fingerprints."""

    def estimate_cost(n_partitions: int) -> float:
        widths = [
            len(bits) for bits in np.array_split(range(FINGERPRINT_BITS), n_partitions)
        ]
        costs = [
            _compute_threshold_costs(
                _hamming_ball_sizes(width, distance)[:, None]
                * n_fingerprints
                / 2.0**width,
                width,
            )
            for width in widths
        ]
        return allocate_thresholds(np.array(costs))[1][0] + n_partitions * PROBE_COST

    return min(range(1, min(distance + 1, FINGERPRINT_BITS) + 1), key=estimate_cost)


def group_bits(correlations: np.ndarray, n_groups: int) -> list[list[int]]:
    """Split the bits into evenly sized groups, greedily adding the bit most correlated with the current group.

    This confines the skew from correlated bits to a few partitions, which a query in a hot bucket can then skip.
    """
    abs_correlations = np.abs(correlations) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for slots in np.array_split(range(FINGERPRINT_BITS), n_groups):
        group = [
            unassigned.pop(
                abs_correlations[np.ix_(unassigned, unassigned)].max(1).argmax()
            )
        ]
        while len(group) < len(slots):
            group.append(
                unassigned.pop(
                    abs_correlations[np.ix_(unassigned, group)].sum(1).argmax()
                )
            )
        groups.append(group)
    return groups


def _compute_threshold_costs(candidate_counts: np.ndarray, width: int) -> np.ndarray:
    """Convert candidate counts per radius to costs per threshold, starting with zero cost for threshold -1."""
    costs = (
        candidate_counts
        + PROBE_COST * _hamming_ball_sizes(width, len(candidate_counts) - 1)[:, None]
    )
    return np.vstack([np.zeros(candidate_counts.shape[1]), costs])


def _hamming_ball_sizes(width: int, distance: int) -> np.ndarray:
    return np.cumsum(
        [float(math.comb(width, radius)) for radius in range(distance + 1)]
    )


def _compute_bit_correlations(
    fingerprints: DataFrame, n_fingerprints: int
) -> np.ndarray:
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        pair_counts = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            bits = (
                (batch[0].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS)) & 1
            ).astype(float)
            pair_counts += bits.T @ bits
        yield [[pair_counts[_BIT_PAIRS].astype(np.int64)]]

    partial_counts = map_batches(
        fingerprints.select("fingerprint"), count_pairs, _PAIR_COUNTS_SCHEMA
    )
    pair_ids, totals = (
        partial_counts.select(F.posexplode("counts"))
        .groupBy("pos")
        .sum("col")
        .toArrow()
        .columns
    )
    rows, columns = (indices[pair_ids.to_numpy()] for indices in _BIT_PAIRS)
    joint_probs = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    joint_probs[rows, columns] = joint_probs[columns, rows] = totals.to_numpy() / max(
        n_fingerprints, 1
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-9
    return covariance / np.outer(stddev, stddev)


def _compute_field_statistics(
    fingerprints: DataFrame, layout: Sequence[Sequence[int]], distance: int
) -> Iterator[BitField]:
    masked_values = F.array(
        *(
            F.col("fingerprint").bitwiseAND(int(_build_bit_mask(bits)))
            for bits in layout
        )
    )
    histogram = (
        fingerprints.select(F.posexplode(masked_values))
        .groupBy("pos", "col")
        .count()
        .toArrow()
    )
    field_ids, values, counts = (column.to_numpy() for column in histogram.columns)
    for field_id, bits in enumerate(layout):
        in_field = field_ids == field_id
        fractions = np.zeros((distance + 1, 1 << len(bits)), np.float32)
        fractions[0, _extract_bits(values[in_field], bits)] = counts[in_field] / max(
            counts[in_field].sum(), 1
        )
        for position in range(len(bits)):
            fractions[1:] += fractions[
                :-1, np.arange(fractions.shape[1]) ^ (1 << position)
            ]
        yield BitField(bits, fractions)


def _get_field_bits(fields: Sequence[BitField]) -> list[int]:
    return [bit for field in fields for bit in field.bits]


def _build_bit_mask(bits: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(
        ((fingerprints >> bit) & 1) << position for position, bit in enumerate(bits)
    )


def _compute_bucket_keys(partition: int, values: np.ndarray) -> np.ndarray:
    """Hash each (partition, value) pair to a bucket key. Collisions only add extra candidates."""
    return (mix64(values) + np.uint64(partition)).view(np.int64)
