"""Exact substring deduplication (Lee et al. 2022) using per-shard suffix arrays."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.llm.anchors import MIN_ANCHOR_BYTES, ORIGIN_COLUMNS, AnchorScheme
from tillhouse.llm.arrays import (
    lengths_to_offsets,
    ranges_to_mask,
    find_runs,
    slice_texts,
)
from tillhouse.llm.documents import (
    KEY_COLUMNS,
    build_key_columns,
    map_batches,
    text_bytes,
    join_results,
)
from tillhouse.llm.external_memory import Spool, Workspace
from tillhouse.llm.induced_sorting import sort_suffixes
from tillhouse.llm.spans import merge_spans, spans_or_empty, total_length, remove_spans
from tillhouse.operators.joins import lookup_join
from tillhouse.session import settings
from tillhouse.sources import filesystem

MIN_BYTES = 100
SHARD_BYTES = 2 << 20
BUFFER_BYTES = 32 << 20
# An anchor with more distinct segments than this would skew the shards, so they are re-split with longer anchors.
HOT_SEGMENT_THRESHOLD = 2000

_MAX_WINDOW = 1 << 15
_MIN_SHARD_BYTES = 64 << 10
# Every step is materialized, so its shuffle files can be deleted to free executor disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_REPEAT_SCHEMA = pa.schema([(name, pa.int64()) for name in (*ORIGIN_COLUMNS, "end")])


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    buffer_bytes: int = BUFFER_BYTES,
    crowded_segments: int = HOT_SEGMENT_THRESHOLD,
    spill_folder: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id (nulls last), then by start offset. Matches may overlap but never cross
    documents, and are computed on the original input. Adds ``removed_spans`` (maximal runs, as offsets into the UTF-8
    text), their total length ``n_removed``, and ``kept_bytes``, in which a removal may have split a multi-byte
    character. Null text is treated as empty. Rows with the same id and text count as one document. Existing columns
    with the same name as an output column are overwritten.

    Texts are split into segments such that equal substrings fall in segments with the same anchor (see ``anchors``).
    Segments are deduplicated, keeping the first occurrence, and the distinct segments of each anchor go to one shard of
    about ``shard_bytes``, where a suffix array finds their shared substrings. A shard may be far larger than task
    memory: arrays and queues exceeding ``buffer_bytes`` spill to anonymous files in ``spill_folder``, which must be
    mounted on the executors. It defaults to a location in the shared scratch folder, if that folder is mounted.
    """
    if not MIN_ANCHOR_BYTES <= min_bytes <= _MAX_WINDOW:
        raise ValueError(
            f"min_bytes must be between {MIN_ANCHOR_BYTES} and {_MAX_WINDOW}"
        )
    spark = docs.sparkSession
    texts = docs.select(
        *build_key_columns(),
        F.lit(0).cast("bigint").alias("start"),
        text_bytes().alias("content"),
    )
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        duplicate_spans, candidates, total_bytes = _partition_segments(
            texts, min_bytes, crowded_segments
        )

    n_shards = max(
        total_bytes // shard_bytes + 1,
        min(spark.sparkContext.defaultParallelism, total_bytes // _MIN_SHARD_BYTES),
    )
    shards = (
        candidates.repartition(n_shards, "anchor")
        .distinct()
        .sortWithinPartitions(*ORIGIN_COLUMNS)
        .select(*ORIGIN_COLUMNS, "content")
    )
    workspace = Workspace(spill_folder or _mounted_scratch_folder(spark), buffer_bytes)
    repeats = map_batches(
        shards,
        lambda batches: find_repeats_in_shard(batches, min_bytes, workspace),
        _REPEAT_SCHEMA,
    )
    return join_results(
        docs,
        merge_spans(repeats.unionByName(duplicate_spans), KEY_COLUMNS),
        lambda result: {
            "kept_bytes": remove_spans(spark, text_bytes(), result.spans, pa.binary()),
            "n_removed": total_length(result.spans),
            "removed_spans": spans_or_empty(result.spans),
        },
    )


def _partition_segments(
    texts: DataFrame, window: int, hot_threshold: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the spans of duplicate segments, the distinct segments that share an anchor, and their size in bytes.

    The longest anchor covers the whole window, so all its segments are equal and no hot anchors remain at the end.
    """
    duplicate_dfs = []
    candidate_dfs = []
    total_bytes = 0
    for anchor_bytes in sorted(
        {
            max(length, MIN_ANCHOR_BYTES)
            for length in (window // 2, 7 * window // 8, window)
        }
    ):
        duplicate_spans, segments = AnchorScheme(
            window, anchor_bytes
        ).copies_and_rivals(texts)
        duplicate_dfs.append(duplicate_spans)
        segments = scratch.materialize(segments)
        total_bytes += segments.agg(F.sum(F.length("content"))).first()[0] or 0
        hot_anchors = scratch.materialize(
            segments.groupBy("anchor").count().filter(F.col("count") > hot_threshold)
        )
        if anchor_bytes == window or hot_anchors.isEmpty():
            candidate_dfs.append(segments)
            break
        candidate_dfs.append(
            lookup_join(segments, hot_anchors, ["anchor"], "left_anti", ORIGIN_COLUMNS)
        )
        texts = scratch.materialize(
            lookup_join(segments, hot_anchors, ["anchor"], "left_semi", ORIGIN_COLUMNS)
        )
    return (
        reduce(DataFrame.union, duplicate_dfs),
        reduce(DataFrame.unionByName, candidate_dfs),
        total_bytes,
    )


def _mounted_scratch_folder(spark: SparkSession) -> str | None:
    folder = scratch.new_scratch_folder(spark, "spill")
    fs, path = filesystem.resolve(folder)
    if not isinstance(fs, LocalFileSystem):
        return None
    filesystem.make_folder(folder)
    return path


def find_repeats_in_shard(
    batches: Iterator[pa.RecordBatch], window: int, workspace: Workspace
) -> Iterator[list]:
    """Yield the spans of windows that repeat an earlier one, given sorted segments (``ORIGIN_COLUMNS``, ``content``).

    Segments are concatenated in order, so shard order matches corpus order. Equal windows are adjacent in the suffix
    array; suffixes whose first ``window`` bytes cross a segment boundary are skipped.
    """
    text = Spool(workspace, np.uint8)
    is_window = Spool(workspace, bool)
    index = Spool(workspace, columns=5)
    for batch in batches:
        for chunk in slice_texts(batch["content"], 16 * workspace.block_items):
            contents = batch["content"][chunk].to_pylist()
            bounds = lengths_to_offsets([len(content) for content in contents])
            origins = [batch[name][chunk].to_numpy() for name in ORIGIN_COLUMNS]
            index.append(
                np.column_stack(
                    [*origins, text.size + bounds[:-1], text.size + bounds[1:]]
                )
            )
            is_window.append(
                ranges_to_mask(bounds[-1], bounds[:-1], bounds[1:] - window + 1)
            )
            text.append(np.frombuffer(b"".join(contents), np.uint8))
    # The position just past the end of the text is the "no window" sentinel used below.
    is_window.append(np.zeros(1, bool))
    text = text.finish()
    is_repeat = is_window.finish()
    index = index.finish()

    suffix_array, lcp = sort_suffixes(text, workspace, max_common=window)
    earliest = np.array([len(text)])
    for block in workspace.blocks(len(text)):
        windows = np.concatenate(
            [
                earliest[-1:],
                np.where(
                    is_repeat[suffix_array[block]], suffix_array[block], len(text)
                ),
            ]
        )
        earliest = np.minimum.reduceat(
            windows, np.flatnonzero(np.append(True, lcp[block] < window))
        )
        is_repeat[earliest[:-1]] = False
    is_repeat[earliest[-1]] = False

    for block in workspace.blocks(len(index)):
        doc_keys, variants, doc_offsets, segment_starts, segment_ends = index[block].T
        run_starts, run_ends = (
            segment_starts[0] + offsets
            for offsets in find_runs(is_repeat[segment_starts[0] : segment_ends[-1]])
        )
        segment_indices = np.searchsorted(segment_starts, run_starts, "right") - 1
        shift = doc_offsets[segment_indices] - segment_starts[segment_indices]
        yield [
            doc_keys[segment_indices],
            variants[segment_indices],
            run_starts + shift,
            run_ends + shift + window - 1,
        ]
