import hashlib
import heapq
import random
import tracemalloc
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_documents_df, generate_text, read_rows
from tests.support import assert_same_rows
from tillhouse.llm.anchors import AnchorScheme
from tillhouse.llm.arrays import find_runs
from tillhouse.llm.external_memory import PriorityQueue, Workspace
from tillhouse.llm.induced_sorting import sort_suffixes
from tillhouse.llm.queries import find_repeated_substrings
from tillhouse.llm.suffix_dedup import remove_repeated_substrings


@pytest.fixture(scope="module")
def cramped(tmp_path_factory) -> Workspace:
    """Return a low-memory workspace that spills every array and queue to disk, even for short texts."""
    return Workspace(str(tmp_path_factory.mktemp("spill")), buffer_bytes=128)


def compute_reference_removals(
    rows: list[tuple], window_size: int
) -> dict[int, tuple[bytes, np.ndarray]]:
    seen, removals = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removed_mask[start : start + window_size] = True
            seen.add(data[start : start + window_size])
        removals[doc_id] = (
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            removed_mask,
        )
    return removals


def assert_suffixes_sorted(text: bytes, workspace: Workspace, max_lcp: int) -> None:
    suffix_array, lcp_array = sort_suffixes(
        np.frombuffer(text, np.uint8), workspace, max_lcp
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    prefixes = [b"", *(text[start : start + max_lcp] for start in suffix_array)]
    assert lcp_array.tolist() == [
        len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


def test_priority_queue_matches_heapq_order(cramped):
    rng = random.Random(0)
    keys = rng.sample(range(10**6), 6000)
    heap = []
    queue = PriorityQueue(cramped, columns=2)
    while keys or heap:
        batch, keys = keys[: (batch_size := rng.randrange(40))], keys[batch_size:]
        queue.push(np.array([(key, -key) for key in batch], np.int64).reshape(-1, 2))
        for key in batch:
            heapq.heappush(heap, [key, -key])
        rows = queue.peek(rng.randint(1, 9)).tolist()
        assert bool(rows) == bool(heap) and rows == [heapq.heappop(heap) for _ in rows]
        queue.drop(len(rows))


@settings(deadline=None, database=None, max_examples=150)
@given(
    parts=st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abaab", b"bbba"]), max_size=40
    ),
    cap=st.booleans(),
)
def test_suffix_and_lcp_arrays_match_naive_sort(cramped, parts, cap):
    for workspace in (cramped, Workspace(None)):
        assert_suffixes_sorted(b"".join(parts), workspace, 5 if cap else 1000)


def test_suffix_sort_handles_deep_recursion(cramped):
    previous_word, fibonacci_word = b"a", b"ab"
    while len(fibonacci_word) < 900:
        previous_word, fibonacci_word = fibonacci_word, fibonacci_word + previous_word
    long_runs = b"".join(bytes([run % 4]) * (60 + run) for run in range(0, 30, 3))
    for text in (
        fibonacci_word,
        long_runs,
        b"a" * 300,
        b"abc" * 200,
        generate_text(1, 40).encode() * 4,
    ):
        assert_suffixes_sorted(text, cramped, 100)
        assert_suffixes_sorted(text, Workspace(None), 100)


def test_external_sort_limits_peak_memory_for_large_shard(tmp_path):
    text = np.frombuffer(generate_text(1, 30_000).encode() * 2, np.uint8)
    with pytest.raises(MemoryError):
        sort_suffixes(text, Workspace(None, 256 << 10), 100)
    tracemalloc.start()
    try:
        spilled_result = sort_suffixes(text, Workspace(str(tmp_path), 256 << 10), 100)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < spilled_result.positions.nbytes + spilled_result.common.nbytes
    assert np.array_equal(
        spilled_result, sort_suffixes(text, Workspace(None, 64 << 20), 100)
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("gram", [8, 13, 20])
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(gram):
    rng = random.Random(gram)
    texts = [
        bytes(rng.choices(b"ab", [9, 1], k=rng.choice([0, 19, 20, 21, 900])))
        for _ in range(400)
    ]
    anchors, windows = {}, []
    for text_index, segment_start, n_windows, anchor in zip(
        *AnchorScheme(20, gram).segments(texts), strict=True
    ):
        for start in range(segment_start, segment_start + n_windows):
            assert (
                anchors.setdefault(texts[text_index][start : start + 20], anchor)
                == anchor
            )
            windows.append((text_index, start))
    assert windows == [
        (text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(len(text) - 19)
    ]


def test_repeated_substring_query_matches_sliding_window_reference(spark, corpus_dir):
    removals = compute_reference_removals(
        read_rows(corpus_dir, "documents", "doc_id", "text"), 100
    )
    expected = [
        (
            doc_id,
            len(mask),
            mask.sum(),
            len(find_runs(mask)[0]),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (kept_bytes, mask) in removals.items()
    ]
    result_df = find_repeated_substrings(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 4 + ["string"]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "options",
    [{"shard_bytes": 20_000, "buffer_bytes": 32_000}, {"crowded_segments": 3}],
)
def test_results_are_independent_of_sharding_spilling_and_skew_handling(spark, options):
    rng = random.Random(3)
    phrases = [generate_text(seed, rng.randint(1, 8)) for seed in range(12)] + [
        "é" * 40
    ]
    rows = [
        (doc_id, " ".join(rng.choices(phrases, k=rng.randrange(9))))
        for doc_id in rng.sample(range(999), 150)
    ]
    expected = compute_reference_removals(rows, 45)
    for row in remove_repeated_substrings(
        make_documents_df(spark, rows), min_bytes=45, **options
    ).collect():
        kept_bytes, mask = expected.pop(row.doc_id)
        assert (row.kept_bytes, row.removed_spans) == (
            kept_bytes,
            list(zip(*find_runs(mask))),
        )
    assert not expected


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = generate_text(1, 40)
    rows = [
        (7, text),
        (None, text),
        (None, None),
        (8, f"<{text}>"),
        (8, "short"),
        (7, text),
    ]
    deduplicated_df = remove_repeated_substrings(
        make_documents_df(spark, rows, clashing=True)
    )
    expected = [(7, text), (None, ""), (None, ""), (8, "<>"), (8, "short"), (7, text)]
    assert_same_rows(
        deduplicated_df.selectExpr("doc_id", "string(kept_bytes)"), expected
    )
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []
