"""Vectorized word splitting for batches of texts, with words stored as offsets into one byte buffer."""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tillhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    find_runs,
    sum_segments,
    slice_texts,
)
from tillhouse.llm.documents import arrow_column, text_bytes

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_CHUNK_BYTES = 256 << 10


class Words:
    """The words in a batch of UTF-8 texts, where a word is a maximal run of bytes not in the ASCII ``separators``.

    The texts are concatenated in ``data``, with a newline before each and after the last. Word indices are global
    across the batch.
    """

    def __init__(self, texts: list[bytes], separators: bytes = WHITE_SPACE):
        self.n_texts = len(texts)
        self.text_bounds = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self._buffer = b"\n".join([b"", *texts, b""])
        self._separators = separators
        self.data = np.frombuffer(self._buffer, np.uint8)
        self._inside = ~self.is_any_of(separators)
        self.starts, self.ends = find_runs(self._inside)
        self.word_bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.word_bounds)

    def is_any_of(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes of ``data`` that are in ``byte_values``."""
        table = np.zeros(256, np.uint8)
        table[list(byte_values)] = 1
        return np.frombuffer(self._buffer.translate(table.tobytes()), bool)

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_values``, which must not include a newline."""
        return sum_segments(self.is_any_of(byte_values), self.text_bounds)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return sum_segments(word_values, self.word_bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(self.n_texts), self.counts)

    @cached_property
    def codes(self) -> np.ndarray:
        """The dictionary code of each word. Two words share a code if and only if they are equal."""
        words = to_binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode().indices.to_numpy().astype(np.int64)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of code points in each word."""
        word_indices = np.searchsorted(self.starts, self._continuations, "right") - 1
        return (
            self.ends
            - self.starts
            - np.bincount(word_indices, minlength=len(self.starts))
        )

    def char_offsets(self, byte_offsets: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the texts indexed by ``texts``."""
        text_starts = self.text_bounds[texts]
        n_continuations = np.searchsorted(
            self._continuations, byte_offsets
        ) - np.searchsorted(self._continuations, text_starts)
        return byte_offsets - text_starts - n_continuations

    def normalised(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each ASCII-lowercased and followed by one space, and their offsets in it."""
        separators_to_spaces = bytes.maketrans(
            self._separators, b" " * len(self._separators)
        )
        lowercased = np.frombuffer(
            self._buffer.translate(separators_to_spaces.lower()), np.uint8
        )
        keep_mask = self._inside[1:] | self._inside[:-1]
        return lowercased[1:][keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero((self.data & 0xC0) == 0x80)


def compute_text_features(
    spark: SparkSession,
    feature_fn: Callable[..., Mapping],
    return_type: pa.StructType,
    separators: bytes = WHITE_SPACE,
    extra_columns: Sequence[Column] = (),
) -> Column:
    """Build a struct column of features computed from the words of ``text``.

    ``feature_fn`` receives the ``Words`` of a chunk of texts, plus a list of values for each of ``extra_columns``, and
    returns a mapping from field name to values.
    """

    def process_batch(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results = [pa.array([], return_type)]
        for chunk in slice_texts(texts, _CHUNK_BYTES):
            values = feature_fn(
                Words(texts[chunk].to_pylist(), separators),
                *(array[chunk].to_pylist() for array in extra_arrays)
            )
            fields = [pa.array(values[field.name], field.type) for field in return_type]
            results.append(pa.StructArray.from_arrays(fields, fields=list(return_type)))
        return pa.concat_arrays(results)

    return arrow_column(spark, process_batch, return_type, text_bytes(), *extra_columns)
