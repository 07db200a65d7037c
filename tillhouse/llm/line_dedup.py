"""Deduplicate passages by hashing lines or paragraphs, plus word n-grams to catch duplicates within a line."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import mix64, slice_texts
from tillhouse.llm.documents import (
    KEY_COLUMNS,
    build_key_columns,
    map_batches,
    rank_nulls_last,
    join_results,
)
from tillhouse.llm.spans import merge_spans, spans_or_empty, total_length, remove_spans
from tillhouse.llm.words import Words

# Each pattern matches a block and its trailing line breaks.
_BLOCK_PATTERNS = {
    "line": re.compile(r"([^\n]+)\n?"),
    "paragraph": re.compile(r"(\S[^\n]*+(?:\n[^\S\n]*+\S[^\n]*+)*+)\s*"),
}
_CHUNK_BYTES = 16 << 20
_OCCURRENCES_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("rank", *KEY_COLUMNS, "start", "end")),
        ("digest", pa.binary()),
    ]
)


@dataclass(frozen=True)
class UnitSplitter:
    """Splits a text into the units compared during deduplication.

    ``block`` is ``line`` or ``paragraph``. Blocks are compared after NFKC normalization, case folding and whitespace
    collapsing. Every non-blank block is a unit, regardless of length.

    Block matching misses passages copied into the middle of a line, so n-grams of ``run_words`` words (0 to disable)
    are also units, with A-Z lowercased. They are sampled by winnowing: in each window of ``run_spacing`` consecutive
    n-grams, the one with the lowest prefix hash is selected. Any shared passage of ``run_words + run_spacing - 1``
    words is therefore detected and removed, except for fewer than ``run_spacing`` words at each end.
    """

    block: str = "line"
    run_words: int = 20
    run_spacing: int = 16

    def __post_init__(self):
        if self.block not in _BLOCK_PATTERNS or self.run_spacing < 1:
            raise ValueError(
                f"block must be one of {sorted(_BLOCK_PATTERNS)}, and run_spacing at least 1"
            )

    def of(self, text: str) -> Iterator[tuple[int, int, bytes]]:
        """Yield each unit's start, end and normalized bytes. N-grams end in a space, so they never match a block."""
        for match in _BLOCK_PATTERNS[self.block].finditer(text):
            normalized = " ".join(
                unicodedata.normalize("NFKC", match[1]).casefold().split()
            )
            if normalized:
                yield *match.span(), normalized.encode()
        if self.run_words:
            yield from self._runs(Words([text.encode()]))

    def _runs(self, words: Words) -> Iterator[tuple[int, int, bytes]]:
        normalized, bounds = words.normalised()
        if len(bounds) - self.run_words < self.run_spacing:
            return
        prefixes = np.ndarray(
            len(normalized), "<u8", normalized + bytes(8), strides=(1,)
        )
        hash_windows = sliding_window_view(
            mix64(prefixes[bounds[: -self.run_words]]), self.run_spacing
        )
        start_idx = np.unique(
            hash_windows.argmin(axis=1) + np.arange(len(hash_windows))
        )
        end_idx = start_idx + self.run_words
        starts, ends = (
            words.char_offsets(offsets, 0).tolist()
            for offsets in (words.starts[start_idx], words.ends[end_idx - 1])
        )
        for start, end, left, right in zip(
            starts,
            ends,
            bounds[start_idx].tolist(),
            bounds[end_idx].tolist(),
            strict=True,
        ):
            yield start, end, normalized[left:right]


def deduplicate_units(
    docs: DataFrame, splitter: UnitSplitter = UnitSplitter(), rank: str = "doc_id"
) -> DataFrame:
    """Keep the first occurrence of each unit in the corpus and remove its duplicates from ``text``.

    Occurrences are ordered by the integer column ``rank`` (nulls last), then by id and offset, so duplicates within a
    document are also removed. ``removed_spans`` lists the removed ranges as code-point offsets into the original text,
    and ``n_removed`` is their total length. No rows are dropped: null text stays null, and a fully duplicated document
    keeps only its blank lines. Rows with the same id and text count as one document. Existing columns with the same
    name as an output column are overwritten.

    Units are shuffled as 128-bit digests rather than text. Each task deduplicates map-side first, so a line that
    appears in every document reaches its reducer only once per 16 MB of corpus.
    """
    text = F.make_valid_utf8("text")
    texts = docs.filter(F.col("text").isNotNull()).select(
        rank_nulls_last(rank).alias("rank"), *build_key_columns(), text
    )
    # Sort for determinism: a retried task must flag the same duplicates and send each occurrence to the same reducer.
    texts = texts.sortWithinPartitions("rank", *KEY_COLUMNS)
    occurrences = map_batches(
        texts, lambda batches: _occurrences(batches, splitter), _OCCURRENCES_SCHEMA
    )

    is_local_duplicate = F.col("digest").isNull()
    location = F.struct(*KEY_COLUMNS, "start")
    window = Window.partitionBy(
        "digest", F.when(is_local_duplicate, F.xxhash64(location))
    ).orderBy("rank", *KEY_COLUMNS, "start")
    first_location = F.first(location).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    duplicates = occurrences.withColumn(
        "repeat", is_local_duplicate | (location != first_location)
    ).filter("repeat")
    return join_results(
        docs,
        merge_spans(duplicates, KEY_COLUMNS),
        lambda result: {
            "text": remove_spans(docs.sparkSession, text, result.spans, pa.string()),
            "n_removed": total_length(result.spans),
            "removed_spans": spans_or_empty(result.spans),
        },
    )


def _occurrences(
    batches: Iterator[pa.RecordBatch], splitter: UnitSplitter
) -> Iterator[list]:
    """Yield batches of unit occurrences and their digests. A null digest marks a duplicate within the same chunk."""
    for batch in batches:
        for chunk in slice_texts(batch.columns[-1], _CHUNK_BYTES):
            rows, seen_digests, seen_docs = [], set(), set()
            for rank, doc_key, variant, text in zip(
                *(column[chunk].to_pylist() for column in batch.columns)
            ):
                if (doc_key, variant) in seen_docs:
                    continue
                seen_docs.add((doc_key, variant))
                for start, end, normalized in splitter.of(text):
                    digest = xxhash.xxh3_128_digest(normalized)
                    rows.append(
                        (
                            rank,
                            doc_key,
                            variant,
                            start,
                            end,
                            None if digest in seen_digests else digest,
                        )
                    )
                    seen_digests.add(digest)
            if rows:
                yield [
                    [row[column] for row in rows]
                    for column in range(len(_OCCURRENCES_SCHEMA))
                ]
