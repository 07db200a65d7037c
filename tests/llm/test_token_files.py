import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import make_documents_df, generate_text, read_rows
from tillhouse.llm import rans, tokenizing
from tillhouse.llm.queries import TOKENIZER_NAME, build_token_index
from tillhouse.llm.token_files import read_tokens, write_tokens
from tillhouse.llm.tokenizing import TextEncoder

FRAGMENTS = [
    *"aZ1 \n.,!~'",
    "'s",
    "'LL",
    "É",
    "İ",
    "Σ",
    "́",
    "\xa0",
    "\x1c",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_NAME))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TextEncoder(tokenizer.to_str())


def encode_with_tokenizer(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def make_skewed_ids(size):
    ids = np.random.default_rng(size).zipf(1.3, size) % 70_000
    return ids, rans.FrequencyTable.from_counts(np.bincount(ids, minlength=1))


@pytest.mark.parametrize("size", [0, 1, 7, 1024, 1025, 100_003])
def test_frames_round_trip_and_support_random_access(size):
    ids, freq_table = make_skewed_ids(size)
    frame = rans.encode(ids, freq_table, checkpoint_steps=16)
    assert np.array_equal(rans.decode(frame, freq_table), ids)
    for start, stop in [(0, 1), (size // 3, size // 2), (size - size // 9, size)]:
        assert np.array_equal(
            rans.decode(frame, freq_table, start, stop), ids[start:stop]
        )


def test_frame_size_is_close_to_entropy_bound():
    ids, freq_table = make_skewed_ids(400_000)
    entropy_bytes = -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    assert entropy_bytes < len(rans.encode(ids, freq_table)) < 1.05 * entropy_bytes
    single_symbol_table = rans.FrequencyTable.from_counts(np.array([0, 9]))
    assert (
        rans.decode(
            rans.encode(np.ones(5000, int), single_symbol_table), single_symbol_table
        ).tolist()
        == [1] * 5000
    )


def test_rejects_corrupt_frames_and_mismatched_frequency_table():
    ids, freq_table = make_skewed_ids(300)
    frame = rans.encode(ids, freq_table)
    # Deliberately corrupt the frame: flip one bit in each byte in turn, then try a truncated copy.
    for corrupt_frame in [
        frame[:i] + bytes([frame[i] ^ 1]) + frame[i + 1 :] for i in range(len(frame))
    ] + [frame[:3]]:
        with pytest.raises(rans.CorruptFrameError):
            rans.decode(corrupt_frame, freq_table)
    with pytest.raises(rans.CorruptFrameError):
        rans.decode(frame, make_skewed_ids(301)[1])
    with pytest.raises(ValueError, match="no slot"):
        rans.encode(np.array([0]), freq_table)


@settings(deadline=None, database=None, max_examples=500)
@given(texts=st.lists(TEXTS, max_size=5))
def test_cached_word_encoding_matches_full_text_tokenization(tokenizer, encoder, texts):
    assert encoder.is_wordwise
    assert encode_texts(encoder, texts) == [
        encode_with_tokenizer(tokenizer, text) for text in texts
    ]


def test_word_cache_overflow_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 1)
    for text in (generate_text(1, 300), generate_text(2, 300)):
        assert encode_texts(encoder, [text]) == [encode_with_tokenizer(tokenizer, text)]


def test_whitespace_preserving_tokenizer_falls_back_to_full_text_encoding(
    tokenizer_dir,
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    assert encode_texts(TextEncoder(tokenizer.to_str()), ["A  b,\n"]) == [
        encode_with_tokenizer(tokenizer, "A  b,\n")
    ]


def test_token_index_matches_tokenizer_output(spark, corpus_dir, tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(corpus_dir, "documents", "doc_id", "text")):
        ids = np.array([*encode_with_tokenizer(tokenizer, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    result_df = build_token_index(spark, corpus_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert sorted(result_df.collect()) == expected


def test_token_files_support_duplicate_rows_null_ids_and_range_reads(
    spark, tmp_path, tokenizer_dir, tokenizer
):
    rows = [(i // 2, generate_text(i // 2, 400)) for i in range(20)] + [(None, "last")]
    output_dir = str(tmp_path / "tokens")
    docs_df = make_documents_df(spark, rows[::-1], clashing=True)
    write_tokens(
        docs_df,
        output_dir,
        tokenizer_dir / TOKENIZER_NAME,
        end_id=70_000,
        block_ids=8000,
    )
    written_rows = read_tokens(spark, output_dir).orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in written_rows
    ]
    assert actual == [
        (doc_id, [*encode_with_tokenizer(tokenizer, text), 70_000])
        for doc_id, text in rows
    ]
    assert (
        read_tokens(spark, output_dir, (2, 5)).orderBy("start").collect()
        == written_rows[4:12]
    )
