"""Repetition-based quality filters that measure how much of a text consists of duplicate lines and word n-grams."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import GOLDEN_GAMMA, to_binary_array, ranges_to_mask, mix64
from tillhouse.llm.words import Words, compute_text_features

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
TOP_GRAM_LENGTHS = range(2, 5)
DUPLICATE_GRAM_LENGTHS = range(5, 11)

# Maximum allowed ratios, from Rae et al., "Scaling Language Models" (2021).
RATIO_THRESHOLDS = {
    "dup_line_share": 0.30,
    "dup_line_char_share": 0.20,
    "top_2gram_char_share": 0.20,
    "top_3gram_char_share": 0.18,
    "top_4gram_char_share": 0.16,
    "dup_5gram_char_share": 0.15,
    "dup_6gram_char_share": 0.14,
    "dup_7gram_char_share": 0.13,
    "dup_8gram_char_share": 0.12,
    "dup_9gram_char_share": 0.11,
    "dup_10gram_char_share": 0.10,
    "symbols_per_word": 0.10,
}
COUNT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRICS_TYPE = pa.struct(
    [
        *((name, pa.int64()) for name in COUNT_METRICS),
        *((name, pa.float64()) for name in RATIO_THRESHOLDS),
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The base rules reject texts that are too short or have too many words in repeated 8-grams.

    A text that passes the base rules is kept unless a ratio exceeds its threshold in ``share_limits``.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    share_limits: Mapping[str, float] = field(default_factory=RATIO_THRESHOLDS.copy)

    def base_failures(self, metrics: Column) -> dict[str, Column]:
        return {
            "n_words": metrics.n_words < self.min_words,
            "n_repeat_words": 100 * metrics.n_repeat_words
            > self.max_repeat_percent * metrics.n_words,
        }

    def failures(self, metrics: Column) -> dict[str, Column]:
        return self.base_failures(metrics) | {
            name: metrics[name] > limit for name, limit in self.share_limits.items()
        }


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``METRICS_TYPE`` columns, ``base_failed``, ``kept`` and the first ``failed_rule``, without a shuffle.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts words in 8-word windows that occur at least twice, including the first occurrence.
    ``dup_*_char_share`` is the fraction of word characters in the second and later occurrences of a line or n-gram,
    each counted once. ``top_*`` is the fraction for the repeated n-gram whose occurrences total the most characters.

    Null or blank texts get 0 for every metric and fail the minimum length rule. Rows are evaluated independently,
    regardless of id. Existing columns with the same name as an output column are overwritten.
    """
    metrics = compute_text_features(docs.sparkSession, measure, METRICS_TYPE)
    failed_rule = _first_matching_name(rules.failures(metrics))
    result_columns = {
        "base_failed": _first_matching_name(rules.base_failures(metrics)).isNotNull(),
        "kept": failed_rule.isNull(),
        "failed_rule": failed_rule,
    }
    return docs.withColumns(
        {name: metrics[name] for name in METRICS_TYPE.names} | result_columns
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with the input columns unchanged."""
    return docs.filter(
        _first_matching_name(
            rules.failures(
                compute_text_features(docs.sparkSession, measure, METRICS_TYPE)
            )
        ).isNull()
    )


def _first_matching_name(conditions: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def measure(words: Words) -> dict[str, np.ndarray]:
    """Compute the ``METRICS_TYPE`` fields for each text, plus ``n_lines``, the number of non-blank lines."""
    char_counts = words.total(words.lengths)
    symbol_counts = words.count_bytes(SYMBOLS)
    line_counts, dup_line_counts, dup_line_mask = _find_duplicate_lines(words)

    def compute_char_ratio(word_mask: np.ndarray) -> np.ndarray:
        return words.total(words.lengths * word_mask) / np.maximum(char_counts, 1)

    metrics = {
        "n_words": words.counts,
        "word_chars": char_counts,
        "n_symbols": symbol_counts,
        "n_lines": line_counts,
        "n_dup_lines": dup_line_counts,
        "dup_line_share": dup_line_counts / np.maximum(line_counts, 1),
        "dup_line_char_share": compute_char_ratio(dup_line_mask),
        "symbols_per_word": symbol_counts / np.maximum(words.counts, 1),
    }
    for ngrams in _find_repeated_ngrams(words, DUPLICATE_GRAM_LENGTHS[-1]):
        if ngrams.length in TOP_GRAM_LENGTHS:
            ngram_chars = sum(
                words.lengths[ngrams.starts + offset] for offset in range(ngrams.length)
            )
            max_chars = np.zeros(words.n_texts, np.int64)
            np.maximum.at(
                max_chars,
                words.text_of[ngrams.starts],
                ngram_chars * ngrams.occurrences,
            )
            metrics[f"top_{ngrams.length}gram_char_share"] = np.minimum(
                max_chars / np.maximum(char_counts, 1), 1
            )
        if ngrams.length in DUPLICATE_GRAM_LENGTHS:
            dup_ngram_mask = _mark_covered_words(
                words, ngrams.starts[~ngrams.is_first], ngrams.length
            )
            metrics[f"dup_{ngrams.length}gram_char_share"] = compute_char_ratio(
                dup_ngram_mask
            )
        if ngrams.length == WINDOW_WORDS:
            metrics["n_repeat_words"] = words.total(
                _mark_covered_words(words, ngrams.starts, ngrams.length)
            )
    return metrics


class _NGrams(NamedTuple):
    """All occurrences of the n-grams of a given length that appear more than once in the same text."""

    length: int
    starts: np.ndarray
    occurrences: np.ndarray
    is_first: np.ndarray


def _find_repeated_ngrams(words: Words, max_length: int) -> Iterator[_NGrams]:
    """Yield the repeated n-grams of each length, extending a polynomial rolling hash only for repeated prefixes.

    Word hashes include the text index, so n-grams from all texts can be sorted together.
    """
    word_hashes = mix64(words.codes * words.n_texts + words.text_of)
    text_ends = words.word_bounds[1:][words.text_of]
    starts = np.arange(len(word_hashes))
    hashes = word_hashes
    for length in range(2, max_length + 1):
        in_bounds = starts + length <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + (length - 1)]
        _, group_ids, group_sizes = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_repeated = group_sizes[group_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        group_ids = group_ids[is_repeated]
        yield _NGrams(
            length, starts, group_sizes[group_ids], _is_first_occurrence(group_ids)
        )


def _find_duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-blank and duplicate line counts per text, and a mask of the words in duplicate lines."""
    line_breaks = np.flatnonzero(words.data == ord("\n"))
    line_codes = (
        to_binary_array(words.data, line_breaks)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    word_bounds = np.searchsorted(words.starts, line_breaks)
    nonblank_lines = np.flatnonzero(np.diff(word_bounds))
    text_ids = words.text_of[word_bounds[nonblank_lines]]
    is_dup = ~_is_first_occurrence(
        line_codes[nonblank_lines] * words.n_texts + text_ids
    )
    word_mask = ranges_to_mask(
        len(words.starts),
        word_bounds[nonblank_lines[is_dup]],
        word_bounds[nonblank_lines[is_dup] + 1],
    )
    return (
        np.bincount(text_ids, minlength=words.n_texts),
        np.bincount(text_ids[is_dup], minlength=words.n_texts),
        word_mask,
    )


def _is_first_occurrence(values: np.ndarray) -> np.ndarray:
    is_first = np.zeros(len(values), bool)
    is_first[np.unique(values, return_index=True)[1]] = True
    return is_first


def _mark_covered_words(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    word_mask = np.zeros(len(words.starts), bool)
    for offset in range(length):
        word_mask[starts + offset] = True
    return word_mask
