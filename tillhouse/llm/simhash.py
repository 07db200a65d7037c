"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar 2002)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
    sum_segments,
)
from tillhouse.llm.documents import (
    KEY_COLUMNS,
    build_key_columns,
    map_batches,
    join_results,
)
from tillhouse.llm.pigeonhole import FINGERPRINT_BITS, plan_search
from tillhouse.llm.words import Words, compute_text_features
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.sizing import get_shuffle_partitions
from tillhouse.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Buckets (``cell``) with more fingerprints or probes than this are split into tiles, verified by separate tasks.
TILE_SIDE = 2048

_ROWS_PER_TASK = 1 << 20
_CANDIDATE_BATCH_SIZE = 1 << 18
_FINGERPRINT_TYPE = pa.struct([("fingerprint", pa.int64())])
_BUCKET_ENTRY_SCHEMA = pa.schema(
    [("cell", pa.int64()), ("fingerprint", pa.int64()), ("is_probe", pa.bool_())]
)
_EDGE_SCHEMA = pa.schema([("node", pa.int64()), ("neighbour", pa.int64())])


def fingerprint(spark: SparkSession, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text`` as a bigint. A bit is set if over half of the shingles' XXH64 hashes set it.

    A shingle is ``shingle_words`` ASCII-lowercased words joined by spaces; repeated shingles count each time. A shorter
    text forms a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(words: Words) -> dict:
        normalised, bounds = words.normalised()
        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        shingle_starts = concat_ranges(words.word_bounds[:-1], shingle_counts)
        shingle_ends = np.minimum(
            shingle_starts + shingle_words,
            np.repeat(words.word_bounds[1:], shingle_counts),
        )
        byte_ranges = zip(
            bounds[shingle_starts].tolist(),
            (bounds[shingle_ends] - 1).tolist(),
            strict=True,
        )
        hashes = np.array(
            [
                xxh64_intdigest(normalised[start:end], SEED)
                for start, end in byte_ranges
            ],
            np.uint64,
        )
        hashes = hashes.view(np.int64)
        hash_bounds = lengths_to_offsets(shingle_counts)
        fingerprints = np.zeros(words.n_texts, np.int64)
        for bit in range(FINGERPRINT_BITS):
            fingerprints |= (
                2 * sum_segments((hashes >> bit) & 1, hash_bounds) > shingle_counts
            ).astype(np.int64) << bit
        return {"fingerprint": fingerprints}

    return compute_text_features(
        spark, compute_fingerprints, _FINGERPRINT_TYPE
    ).fingerprint


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``; the search is exact.
    Null and blank texts have fingerprint 0 and are matched normally. Rows with a null id are grouped but never supply
    the ``component_id``, so it is null if all ids in a group are. Duplicate rows are kept; other columns are ignored.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("rows"), F.min("doc_id").alias("smallest")
    )
    joined = lookup_join(
        members,
        materialize(group_stats.filter("rows > 1")),
        ["group"],
        "left",
        KEY_COLUMNS,
    )
    return joined.selectExpr(
        "doc_id", "fingerprint", "coalesce(smallest, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with the input columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by row content.
    """
    key_counts = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("group", *KEY_COLUMNS)
        .agg(F.count("*").alias("rows"))
    )
    canonical_keys = materialize(
        top_n_per_group(key_counts, ["group"], KEY_COLUMNS, keep=1).select(
            *KEY_COLUMNS, "rows"
        )
    )

    def get_matching_docs(keys: DataFrame) -> DataFrame:
        return join_results(docs, keys.select(*KEY_COLUMNS), lambda _: {}, "inner")

    unique_docs = get_matching_docs(canonical_keys.filter("rows = 1"))
    duplicate_keys = canonical_keys.filter("rows > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_docs = get_matching_docs(duplicate_keys).select(
        *build_key_columns(), F.struct("*").alias("row")
    )
    return unique_docs.union(
        top_n_per_group(
            duplicate_docs, KEY_COLUMNS, [F.xxhash64(F.to_json("row"))], keep=1
        ).select("row.*")
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key, id, fingerprint and ``group``, a representative fingerprint of its connected component."""
    fingerprints = fingerprint(docs.sparkSession, shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(*build_key_columns(), "doc_id", fingerprints)
    )
    edges = build_hamming_edges(
        materialize(fingerprints.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).selectExpr(
        "node AS fingerprint", "component"
    )
    members = lookup_join(
        fingerprints, components, ["fingerprint"], "left", KEY_COLUMNS
    )
    return members.withColumn("group", F.coalesce("component", "fingerprint"))


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Build (``node``, ``neighbour``) edges with the same connected components as all pairs within ``max_distance``.

    Each distinct fingerprint is indexed in one bucket per bit partition and probes the buckets selected by its own
    thresholds. Tasks verify candidate pairs in bounded batches and emit only a spanning forest, so dense clusters of
    near duplicates produce few edges.
    """
    spark = fingerprints.sparkSession
    plan = spark.sparkContext.broadcast(
        plan_search(fingerprints, max_distance, n_partitions)
    )

    def generate_bucket_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            yield from (
                [buckets, values, np.zeros(len(buckets), bool)]
                for buckets in plan.value.home_cells(values)
            )
            yield from (
                [buckets, probes, np.ones(len(buckets), bool)]
                for buckets, probes in plan.value.probes(values)
            )

    tiles, n_rows = _assign_tiles(
        materialize(
            map_batches(fingerprints, generate_bucket_entries, _BUCKET_ENTRY_SCHEMA)
        ),
        tile_side,
    )
    n_tasks = max(get_shuffle_partitions(spark), n_rows // _ROWS_PER_TASK)
    repartitioned = tiles.repartition(n_tasks, "tile")
    return materialize(
        map_batches(
            repartitioned,
            lambda batches: _verify_candidates(batches, max_distance),
            _EDGE_SCHEMA,
        )
    )


def _assign_tiles(bucket_entries: DataFrame, tile_side: int) -> tuple[DataFrame, int]:
    """Return the bucket entries with their ``tile`` assigned, and an upper bound on the resulting row count.

    Skewed buckets are split into a grid of tiles. Each probe is replicated across one row and each indexed fingerprint
    across one column, so every pair is compared in exactly one tile.
    """
    grids = materialize(
        bucket_entries.groupBy("cell")
        .agg(
            F.expr(f"int(ceil(count_if(is_probe) / {tile_side})) AS height"),
            F.expr(f"int(ceil(count_if(NOT is_probe) / {tile_side})) AS width"),
        )
        .filter("height > 1 OR width > 1")
    )
    max_replicated_rows = (
        grids.selectExpr(f"sum({2 * tile_side}L * height * width)").first()[0] or 0
    )
    tiles = (
        lookup_join(bucket_entries, grids, ["cell"], "left", ["fingerprint"])
        .fillna(1, ["height", "width"])
        .filter("height > 0 AND width > 0")
        .withColumn(
            "own", F.expr("pmod(hash(fingerprint), if(is_probe, height, width))")
        )
        .withColumn(
            "other", F.expr("explode(sequence(0, if(is_probe, width, height) - 1))")
        )
        .withColumn(
            "tile",
            F.expr(
                "if(is_probe, xxhash64(cell, own, other), xxhash64(cell, other, own))"
            ),
        )
    )
    return (
        tiles.select("tile", "fingerprint", "is_probe"),
        bucket_entries.count() + max_replicated_rows,
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[list]:
    """Compare each probe with the indexed fingerprints in its tile, and emit edges from matches to their local roots."""
    if not (batches := list(batches)):
        return
    tiles, values, is_probe = (
        column.to_numpy()
        for column in pa.Table.from_batches(batches).sort_by("tile").columns
    )
    fingerprints, nodes = np.unique(values, return_inverse=True)
    probe_nodes = nodes[is_probe]
    indexed_nodes = nodes[~is_probe]
    indexed_tiles = tiles[~is_probe]
    starts = np.searchsorted(indexed_tiles, tiles[is_probe])
    counts = np.searchsorted(indexed_tiles, tiles[is_probe], "right") - starts
    roots = np.arange(len(fingerprints))
    for chunk in slice_by_weight(counts, _CANDIDATE_BATCH_SIZE):
        left = np.repeat(probe_nodes[chunk], counts[chunk])
        right = indexed_nodes[concat_ranges(starts[chunk], counts[chunk])]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = _union_components(roots, left[is_match], right[is_match])
    non_root_nodes = np.flatnonzero(roots != np.arange(len(roots)))
    yield [fingerprints[non_root_nodes], fingerprints[roots[non_root_nodes]]]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the union-find trees joined by each edge. Paths must be fully compressed on input, and are on output."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
