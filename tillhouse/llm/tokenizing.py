"""Encode texts as token ids with the ``tokenizers`` library, caching the ids of each distinct word."""

from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges, slice_by_weight

# Each cached word takes about 35 bytes.
MAX_REMEMBERED_WORDS = 2_000_000

_WORDS_PER_CALL = 64
_GATHERED_IDS = 1 << 16
_MARKER = "~"
_PROBE = " It's  A word,\tMixedCase.\r\n\nx1 2,345!? (é) é. ́ΑΣ;\xa0语言: a-b... "


class Sequences(NamedTuple):
    """Variable-length token id sequences, stored as a flat array with offsets."""

    ids: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "Sequences":
        lengths = np.diff(self.bounds).astype(np.int32)[indices]
        bounds = lengths_to_offsets(lengths)
        ids = np.empty(bounds[-1], self.ids.dtype)
        for chunk in slice_by_weight(lengths, _GATHERED_IDS):
            ids[bounds[chunk.start] : bounds[chunk.stop]] = self.ids[
                concat_ranges(self.bounds[indices[chunk]], lengths[chunk])
            ]
        return Sequences(ids, bounds)

    def followed_by(self, other: "Sequences") -> "Sequences":
        bounds = np.concatenate([self.bounds, other.bounds[1:] + len(self.ids)])
        return Sequences(np.concatenate([self.ids, other.ids]), bounds)


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, truncation or padding.

    Some tokenizers drop whitespace, lowercase the input and split off punctuation. For these, a text can be encoded
    word by word, and since words repeat, caching them is several times faster. A probe string detects whether the
    tokenizer behaves this way; if not, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self._id_type = np.min_scalar_type(self.n_ids)
        self._marker = self._ask([_MARKER]).ids
        self._known_words, self._known = pa.array([], pa.large_string()), self._ask([])
        self.is_wordwise = len(self._marker) == 1 and np.array_equal(
            self._by_pieces(pa.array([_PROBE]), self._encode_words).ids,
            self._ask([_PROBE]).ids,
        )

    def encode(self, texts: pa.Array) -> Sequences:
        """Return the token ids of each text. Texts must not be null."""
        return (
            self._by_pieces(texts, self._encode_words)
            if self.is_wordwise
            else self._ask(texts.to_pylist())
        )

    def _by_pieces(self, texts: pa.Array, encode_distinct) -> Sequences:
        """Split texts on whitespace, encode the distinct pieces, and reassemble the ids of each text."""
        pieces = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        dict_encoded = pieces.flatten().dictionary_encode()
        ids, bounds = encode_distinct(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return Sequences(ids, bounds[pieces.offsets.to_numpy()])

    def _encode_words(self, words: pa.Array) -> Sequences:
        """Split off punctuation before encoding, so ``Word,`` and ``word.`` do not get their own cache entries."""
        return self._by_pieces(
            pc.replace_substring_regex(words, r"([A-Za-z])([.,;:!?])", r"\1 \2"),
            self._recall,
        )

    def _recall(self, words: pa.Array) -> Sequences:
        dict_encoded = pc.if_else(
            pc.utf8_is_alpha(words), pc.ascii_lower(words), words
        ).dictionary_encode()
        matches = (
            pc.index_in(self._known_words, dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        new_words = dict_encoded.dictionary.take(cache_misses)
        updated_cache = self._known.followed_by(self._ask_words(new_words.to_pylist()))
        if len(self._known_words) < MAX_REMEMBERED_WORDS:
            self._known_words, self._known = (
                pa.concat_arrays([self._known_words, new_words]),
                updated_cache,
            )
        return updated_cache.take(cache_indices[dict_encoded.indices.to_numpy()])

    def _ask_words(self, words: list[str]) -> Sequences:
        """Encode words in marker-delimited batches, falling back to one call per word if a word contains the marker."""
        batches = list(batched(words, _WORDS_PER_CALL))
        encoded = self._ask(
            ["".join([f"{word} {_MARKER} " for word in batch]) for batch in batches]
        )
        ids = [encoded.ids[:0]]
        lengths = [np.empty(0, np.int64)]
        for batch, token_ids in zip(
            batches, np.split(encoded.ids, encoded.bounds[1:-1])
        ):
            is_marker = token_ids == self._marker
            bounds = np.flatnonzero(np.concatenate([[True], is_marker]))
            if len(bounds) == len(batch) + 1:
                token_ids = token_ids[~is_marker]
                bounds = bounds - np.arange(len(bounds))
            else:
                token_ids, bounds = self._ask(list(batch))
            ids.append(token_ids)
            lengths.append(bounds[1:] - bounds[:-1])
        return Sequences(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )

    def _ask(self, texts: list[str]) -> Sequences:
        # Encode one text per call to free the library's large Encoding objects early and avoid using its thread pool.
        token_ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return Sequences(
            np.fromiter(chain.from_iterable(token_ids), self._id_type),
            lengths_to_offsets(list(map(len, token_ids))),
        )
