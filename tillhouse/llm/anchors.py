"""Text segmentation that lets segments be sorted in separate shards without missing a duplicate.

A window is a substring of the minimum duplicate length. Its *anchor* is the shorter substring within it whose prefix
has the lowest hash (winnowing: Schleimer, Wilkerson and Aiken 2003). This depends only on the window's content, so
equal windows have equal anchors. A *segment* is a run of consecutive windows with the same anchor occurrence, so it can
only share windows with segments that have the same anchor. If those are all identical, no sorting is needed: the first
is kept and the rest are *duplicates* (``_COPY``). If they differ, they are match *candidates* (``_RIVAL``), and a
suffix array is needed to find their common substrings.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    mix64,
    slice_by_weight,
    slice_texts,
)
from tillhouse.llm.documents import KEY_COLUMNS, map_batches
from tillhouse.llm.spans import merge_spans
from tillhouse.operators.sizing import estimate_input_bytes, get_shuffle_partitions
from tillhouse.scratch import materialize

MIN_ANCHOR_BYTES = 8
ORIGIN_COLUMNS = (*KEY_COLUMNS, "start")

_SCAN_BYTES = 32 << 10
_SEGMENTS_PER_CHUNK = 200_000
_SEGMENTS_PER_BUCKET = 500_000

# Segment status: unique, candidate or duplicate. Higher values take precedence.
_ALONE, _RIVAL, _COPY = range(3)
_LOCATION_FIELDS = [
    ("place", "i8"),
    ("variant", "i8"),
    ("piece", "u4"),
    ("first", "u4"),
]
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("digest", "u8"),
        *_LOCATION_FIELDS,
        ("windows", "u2"),
        ("fate", "u1"),
    ]
)
_PACKED_OCCURRENCES_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("sightings", pa.binary())]
)
_WINDOW_RANGES_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*KEY_COLUMNS, "piece", "start", "end", "fate")]
)
_CANDIDATES_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in (*ORIGIN_COLUMNS, "anchor")),
        ("content", pa.binary()),
    ]
)


@dataclass(frozen=True)
class AnchorScheme:
    """A winnowing scheme with windows of ``window`` bytes and anchors of ``gram`` bytes."""

    window: int
    gram: int

    def copies_and_rivals(self, pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the duplicate spans (``ORIGIN_COLUMNS``, ``end``) and the candidate segments found in ``pieces``.

        ``pieces`` has the columns (``ORIGIN_COLUMNS``, ``content``). Segments are compared by anchor and content
        hashes, so text is only extracted for candidates.
        """
        input_bytes = (
            estimate_input_bytes(pieces)
            or pieces.agg(F.sum(F.length("content"))).first()[0]
            or 0
        )
        n_buckets = max(
            get_shuffle_partitions(pieces.sparkSession),
            input_bytes // self._bytes_with(_SEGMENTS_PER_BUCKET),
        )
        pieces = pieces.select(*KEY_COLUMNS, F.col("start").alias("piece"), "content")
        # Sort deterministically so that a retried task sends each occurrence to the same bucket.
        sorted_pieces = pieces.sortWithinPartitions(*KEY_COLUMNS, "piece")
        occurrences = map_batches(
            sorted_pieces,
            lambda batches: self._sight(batches, n_buckets),
            _PACKED_OCCURRENCES_SCHEMA,
        )
        windows = map_batches(
            occurrences.repartitionById(n_buckets, "bucket"),
            _find_shared_windows,
            _WINDOW_RANGES_SCHEMA,
        )
        merged_spans = materialize(
            merge_spans(windows, [*KEY_COLUMNS, "piece", "fate"])
        )

        duplicate_windows = merged_spans.filter(F.col("fate") == _COPY).selectExpr(
            *KEY_COLUMNS, "piece", "inline(spans)"
        )
        duplicates = duplicate_windows.selectExpr(
            *KEY_COLUMNS,
            "piece + start AS start",
            f"piece + end + {self.window - 1} AS end",
        )
        candidate_pieces = pieces.join(
            merged_spans.filter(F.col("fate") == _RIVAL), [*KEY_COLUMNS, "piece"]
        )
        return duplicates, map_batches(
            candidate_pieces.select(*KEY_COLUMNS, "piece", "spans", "content"),
            self._cut,
            _CANDIDATES_SCHEMA,
        )

    def segments(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's text index, first window offset, window count and anchor hash."""
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        n_windows = max(int(text_offsets[-1]) - self.window + 1, 0)
        byte_ngrams = np.ndarray(
            text_offsets[-1], "<u8", b"".join([*texts, bytes(8)]), strides=(1,)
        )
        starts, anchors, previous = [np.empty(0, np.int64)], [np.empty(0, np.int64)], -1
        for start in range(0, n_windows, _SCAN_BYTES):
            stop = min(start + _SCAN_BYTES, n_windows) + self.window - self.gram
            minimizers = start + _find_minimizers(
                byte_ngrams[start:stop], self.window - self.gram + 1
            )
            changes = np.flatnonzero(np.diff(minimizers, prepend=previous))
            starts.append(start + changes)
            anchors.append(minimizers[changes])
            previous = minimizers[-1]
        starts, anchors = np.concatenate(starts), np.concatenate(anchors)

        # The texts were concatenated for the scan, so clip each run to the windows inside its anchor's text.
        text_indices = np.searchsorted(text_offsets, anchors, "right") - 1
        stops = np.minimum(
            np.append(starts, n_windows)[1:],
            text_offsets[text_indices + 1] - self.window + 1,
        )
        starts = np.maximum(starts, text_offsets[text_indices])
        text_indices, anchors, starts, stops = (
            values[starts < stops] for values in (text_indices, anchors, starts, stops)
        )
        hashes = np.zeros(len(anchors), np.uint64)
        for offset in (*range(0, self.gram - 8, 8), self.gram - 8):
            hashes = mix64(hashes ^ byte_ngrams[anchors + offset])
        return text_indices, starts - text_offsets[text_indices], stops - starts, hashes

    def _bytes_with(self, n_segments: int) -> int:
        """Estimate how many bytes of text produce ``n_segments`` segments."""
        return n_segments * (self.window - self.gram + 2) // 2

    def _contents(
        self,
        texts: list[bytes],
        text_indices: np.ndarray,
        starts: np.ndarray,
        window_counts: np.ndarray,
    ) -> Iterator:
        spans = zip(
            text_indices.tolist(),
            starts.tolist(),
            (starts + window_counts + self.window - 1).tolist(),
            strict=True,
        )
        return (texts[text_index][start:end] for text_index, start, end in spans)

    def _sight(
        self, batches: Iterator[pa.RecordBatch], n_buckets: int
    ) -> Iterator[list]:
        """Emit one occurrence record per segment, packed into buckets by anchor hash.

        Only one representative per anchor and chunk goes to the anchor's bucket. The others are already classified and
        are spread across buckets, so that frequent anchors do not cause skew.
        """
        for batch in batches:
            for chunk in slice_texts(
                batch["content"], self._bytes_with(_SEGMENTS_PER_CHUNK)
            ):
                texts = batch["content"][chunk].to_pylist()
                text_indices, starts, window_counts, anchors = self.segments(texts)
                occurrences = np.zeros(len(anchors), _OCCURRENCE_DTYPE)
                occurrences["anchor"], occurrences["first"], occurrences["windows"] = (
                    anchors,
                    starts,
                    window_counts,
                )
                digests = map(
                    xxh3_64_intdigest,
                    self._contents(texts, text_indices, starts, window_counts),
                )
                occurrences["digest"] = np.fromiter(digests, np.uint64)
                for name in (*KEY_COLUMNS, "piece"):
                    occurrences[name] = batch[name][chunk].to_numpy()[text_indices]
                location_hashes = mix64(
                    occurrences["variant"] + occurrences["piece"] + starts
                )
                buckets = np.where(
                    _classify_occurrences(occurrences), anchors, location_hashes
                ) % np.uint64(n_buckets)
                bucket_ids, sizes = np.unique(buckets, return_counts=True)
                packed = occurrences.take(np.argsort(buckets, kind="stable"))
                yield [
                    bucket_ids.astype(np.int32),
                    to_binary_array(
                        packed, lengths_to_offsets(sizes) * _OCCURRENCE_DTYPE.itemsize
                    ),
                ]

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            text_by_origin = {
                (place, variant, piece + span["start"]): content[
                    span["start"] : span["end"] + self.window - 1
                ]
                for place, variant, piece, spans, content in zip(
                    *(column.to_pylist() for column in batch.columns)
                )
                for span in spans
            }
            origins, texts = np.array(list(text_by_origin)), list(
                text_by_origin.values()
            )
            for chunk in slice_by_weight(
                [len(text) for text in texts], self._bytes_with(_SEGMENTS_PER_CHUNK)
            ):
                text_indices, starts, window_counts, anchors = self.segments(
                    texts[chunk]
                )
                places, variants, span_offsets = origins[chunk][text_indices].T
                contents = list(
                    self._contents(texts[chunk], text_indices, starts, window_counts)
                )
                yield [
                    places,
                    variants,
                    span_offsets + starts,
                    anchors.view(np.int64),
                    contents,
                ]


def _find_minimizers(byte_ngrams: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the lowest hash in each sliding window of ``window_size`` values, leftmost on ties."""
    sort_keys = (byte_ngrams * GOLDEN_GAMMA).view(np.int64) & -(1 << 32) | np.arange(
        len(byte_ngrams)
    )
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        width = width + step
    return sort_keys & ((1 << 32) - 1)


def _classify_occurrences(occurrences: np.ndarray) -> np.ndarray:
    """Flag duplicates and candidates in place, and return a mask selecting one representative per anchor."""
    _, anchor_ids, counts = np.unique(
        occurrences["anchor"], return_inverse=True, return_counts=True
    )
    is_representative = counts[anchor_ids] == 1
    order = np.flatnonzero(~is_representative)
    location_fields = [name for name, _ in _LOCATION_FIELDS]
    order = order[
        np.lexsort(
            [
                occurrences[name][order]
                for name in reversed(["anchor", "digest", *location_fields])
            ]
        )
    ]
    matches = occurrences.take(order)

    is_new_anchor = np.diff(anchor_ids[order], prepend=-1) != 0
    is_new_segment = is_new_anchor | (
        matches["digest"] != np.roll(matches["digest"], 1)
    )
    group_ids = np.cumsum(is_new_anchor) - 1
    has_candidates = (
        np.bincount(
            group_ids, is_new_segment & ~is_new_anchor | (matches["fate"] == _RIVAL)
        )[group_ids]
        > 0
    )
    first_indices = np.flatnonzero(is_new_segment)[np.cumsum(is_new_segment) - 1]
    is_duplicate = np.any(
        [matches[name] != matches[name][first_indices] for name in location_fields],
        axis=0,
    )
    occurrences["fate"][order] = np.maximum(
        matches["fate"],
        np.select([is_duplicate, has_candidates], [_COPY, _RIVAL], _ALONE),
    )
    is_representative[order[is_new_anchor]] = True
    return is_representative


def _find_shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield the window ranges of the duplicate and candidate occurrences in one bucket."""
    packed = bytearray().join(
        part for batch in batches for part in batch["sightings"].to_pylist()
    )
    occurrences = np.frombuffer(packed, _OCCURRENCE_DTYPE)
    _classify_occurrences(occurrences)
    shared = occurrences[occurrences["fate"] != _ALONE]
    place, variant, piece, start, window_count, status = (
        shared[name].astype(np.int64) for name in _OCCURRENCE_DTYPE.names[2:]
    )
    yield [place, variant, piece, start, start + window_count, status]
