"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import ranges_to_mask
from tillhouse.llm.documents import (
    KEY_COLUMNS,
    build_key_columns,
    with_struct_fields,
    join_results,
)
from tillhouse.llm.spans import SPANS_TYPE
from tillhouse.llm.words import ASCII_NON_ALPHANUMERIC, Words, compute_text_features
from tillhouse.scratch import materialize

WINDOW_WORDS = 10
# With 10-grams, the automaton uses about 300 bytes per byte of benchmark text in each Python worker.
AUTOMATON_TEXT_BYTES = 2 << 20

OVERLAP_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("contaminated", pa.bool_()),
        ("item_ids", pa.list_(pa.string())),
        ("hit_spans", SPANS_TYPE),
    ]
)


class BenchmarkAutomaton:
    """Aho-Corasick automaton that matches every word n-gram in the benchmark texts.

    Each pattern is a normalised n-gram with spaces around every word, so only whole words match. UTF-8 bytes are
    decoded as Latin-1 so that match positions equal byte offsets.
    """

    def __init__(
        self,
        items: Iterable[tuple[str | None, bytes]],
        window_words: int = WINDOW_WORDS,
    ):
        item_ids_by_pattern = defaultdict(set)
        for item_id, text in items:
            padded_text, offsets = _join_with_spaces(
                Words([text], ASCII_NON_ALPHANUMERIC)
            )
            if length := min(window_words, len(offsets) - 1):
                for start, end in zip(offsets.tolist(), offsets[length:].tolist()):
                    item_ids_by_pattern[padded_text[start : end + 1]].add(item_id)

        # Group n-grams by length and source items; the automaton stores only the group id.
        group_ids: dict[tuple[int, frozenset], int] = {}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern, item_ids in item_ids_by_pattern.items():
            group_key = (pattern.count(" ") - 1, frozenset(item_ids - {None}))
            self._automaton.add_word(
                pattern, group_ids.setdefault(group_key, len(group_ids))
            )
        self._automaton.make_automaton()
        self._lengths = np.array([length for length, _ in group_ids], np.int64)
        self._item_ids = [item_ids for _, item_ids in group_ids]

    def scan(self, words: Words, prior_results: Sequence[dict | None] = ()) -> dict:
        """Compute the ``OVERLAP_TYPE`` fields for all texts in one pass, merging in ``prior_results``."""
        first, last, group_ids = self._occurrences(words)
        item_ids = [set() for _ in range(words.n_texts)]
        for text_idx, group_id in set(
            zip(words.text_of[first].tolist(), group_ids.tolist(), strict=True)
        ):
            item_ids[text_idx] |= self._item_ids[group_id]
        hit_mask = ranges_to_mask(len(words.starts), first, last + 1)
        for text_idx, result in enumerate(prior_results):
            if result:
                item_ids[text_idx].update(result["item_ids"])
                word_slice = slice(*words.word_bounds[text_idx : text_idx + 2])
                spans = [(span["start"], span["end"]) for span in result["hit_spans"]]
                starts, ends = np.searchsorted(
                    words.char_offsets(words.starts[word_slice], text_idx), spans
                ).T
                hit_mask[word_slice] |= ranges_to_mask(
                    words.counts[text_idx], starts, ends
                )
        n_hit = words.total(hit_mask)
        return {
            "n_words": words.counts,
            "n_hit": n_hit,
            "contaminated": n_hit > 0,
            "item_ids": [sorted(ids) for ids in item_ids],
            "hit_spans": _get_original_spans(words, np.flatnonzero(hit_mask)),
        }

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, last word index and group id of each match within a single text."""
        padded_text, offsets = _join_with_spaces(words)
        matches = self._automaton.iter(padded_text) if self._item_ids else ()
        ends, group_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        last = np.searchsorted(offsets, ends) - 1
        first = last - self._lengths[group_ids] + 1
        in_same_text = words.text_of[first] == words.text_of[last]
        return first[in_same_text], last[in_same_text], group_ids[in_same_text]


def _join_with_spaces(words: Words) -> tuple[str, np.ndarray]:
    """Return the normalised words with a space around each, and the offsets of those spaces."""
    normalised, offsets = words.normalised()
    return " " + normalised.decode("latin-1"), offsets


def _get_original_spans(words: Words, hits: np.ndarray) -> list[list[tuple[int, int]]]:
    """Return each text's runs of matched words as code-point offsets into the original text."""
    spans = [[] for _ in range(words.n_texts)]
    # Adding the text index to each word index leaves a gap between texts, so runs never cross a text boundary.
    shifted = hits + words.text_of[hits]
    first = hits[np.diff(shifted, prepend=-2) != 1]
    last = hits[np.diff(shifted, append=-2) != 1]
    text_idxs = words.text_of[first]
    starts = words.char_offsets(words.starts[first], text_idxs)
    ends = words.char_offsets(words.ends[last], text_idxs)
    for text_idx, start, end in zip(
        text_idxs.tolist(), starts.tolist(), ends.tolist(), strict=True
    ):
        spans[text_idx].append((start, end))
    return spans


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add columns describing each document's n-gram overlap with a benchmark.

    ``benchmark`` must have an ``item_id`` column and the text columns in ``fields``, such as question and answer.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased for comparison. An n-gram is
    ``window_words`` consecutive words of one field, or the whole field if it is shorter. The added columns are
    ``n_words``, ``n_hit`` (words covered by a matching n-gram), ``contaminated``, ``item_ids`` (matched ids as sorted
    strings) and ``hit_spans`` (runs of matched words as code-point offsets into the original text).

    Null texts and fields are treated as empty. Benchmark rows with the same id form one item; rows with a null id
    still match but are omitted from ``item_ids``. An empty benchmark matches nothing. Each row is evaluated on its own
    text, regardless of its id. Existing columns with the same name as an output column are overwritten.

    The automaton is broadcast, and the texts are scanned once without a shuffle. A benchmark larger than
    ``automaton_text_bytes`` is sharded, giving the same result at the cost of one scan per shard and a single shuffle.
    """
    texts = F.explode(
        F.array_compact(F.array(*(F.col(name).cast("binary") for name in fields)))
    )
    items = (
        benchmark.select(F.col("item_id").cast("string"), texts.alias("text"))
        .filter("length(text) > 0")
        .distinct()
    )
    n_shards = (
        items.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // automaton_text_bytes + 1

    def compute_overlap(shard: int, *prior_results: Column) -> Column:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).collect()
        automaton = docs.sparkSession.sparkContext.broadcast(
            BenchmarkAutomaton(shard_items, window_words)
        )

        def scan(*inputs) -> dict:
            return automaton.value.scan(*inputs)

        return compute_text_features(
            docs.sparkSession, scan, OVERLAP_TYPE, ASCII_NON_ALPHANUMERIC, prior_results
        )

    def build_result_columns(prior_results: Column) -> dict[str, Column]:
        overlap = compute_overlap(0, prior_results)
        return {name: overlap[name] for name in OVERLAP_TYPE.names}

    if n_shards == 1:
        return with_struct_fields(docs, compute_overlap(0), OVERLAP_TYPE)
    shard_results = (
        materialize(
            docs.select(*build_key_columns(), compute_overlap(shard).alias("found"))
        )
        for shard in range(1, n_shards)
    )
    agg_exprs = (
        F.flatten(F.collect_set(f"found.{name}")).alias(name)
        for name in ("item_ids", "hit_spans")
    )
    hits = (
        reduce(DataFrame.union, shard_results)
        .filter("found.contaminated")
        .groupBy(*KEY_COLUMNS)
        .agg(*agg_exprs)
    )
    return join_results(docs, hits, build_result_columns)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` with the given ``options``, preserving the input columns."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        find_contamination(packed, benchmark, **options)
        .filter("NOT contaminated")
        .select("row.*")
    )
