from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpora import make_documents_df, generate_text, read_rows, split_words
from tillhouse.llm.mixing import compute_capped_targets, plan_mix, schedule_blocks
from tillhouse.llm.queries import compute_source_mix


def compute_reference_targets(sizes: dict) -> dict:
    weights = {
        name: (3, 1, 2)[i % 3]
        for i, name in enumerate(sorted(sizes, key=lambda n: (n is None, n)))
    }
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            newly_capped := {
                name: 2 * sizes[name]
                for name in targets
                if targets[name] > 2 * sizes[name]
            }
        ):
            return targets | capped_targets
        capped_targets |= newly_capped
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }


def test_each_source_meets_target_word_count(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents", "doc_id", "text", "source")
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    targets = compute_reference_targets(sizes)
    result = compute_source_mix(spark, corpus_dir)
    assert [dtype for _, dtype in result.dtypes[:5]] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for doc_id, text, source in docs:
        row = rows_by_id[doc_id]
        assert row[1:4] == (
            len(split_words(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_redistributes_excess_above_cap():
    assert compute_capped_targets(Fraction(120), [3, 1, 2, 0], [10, 100, 50, 99]) == [
        10,
        60,
        50,
        0,
    ]
    assert compute_capped_targets(Fraction(120), [1, 1], [10, 20]) == [10, 20]


def test_every_schedule_prefix_preserves_source_proportions(spark):
    block_counts = [5000, 1, 0, 1700, 3299]
    slots = schedule_blocks(spark, block_counts).orderBy("slot").toPandas()
    assert slots.slot.tolist() == list(range(10_000))
    for source_no, count in enumerate(block_counts):
        source_mask = slots.source_no == source_no
        assert slots.block[source_mask].tolist() == list(range(count))
        assert (
            np.abs(source_mask.cumsum() - (slots.slot + 1) * count / 10_000).max() < 6
        )


def test_blocks_are_full_and_order_is_independent_of_partitioning(spark):
    rows = [(i, generate_text(i, 5 + i), "ab"[i % 2]) for i in range(40)] + [
        (None, "x y", "a"),
        (0, "z", "a"),
        (7, None, "a"),
    ]
    docs = make_documents_df(spark, rows + rows[:4], clashing=True)
    mix = plan_mix(docs, {"a": 9, "b": 1}, volume=1.25, block_words=16)
    words_per_slot = Counter()
    for segment in mix.pieces.orderBy("slot", "offset").collect():
        assert (
            segment.offset == words_per_slot[segment.slot]
            and segment.start + segment.words <= segment.size
        )
        words_per_slot[segment.slot] += segment.words
    assert (
        len(words_per_slot) == mix.n_slots
        and sum(n_words != 16 for n_words in words_per_slot.values()) <= 2
    )

    mixed_rows = mix.arrange(docs).collect()
    assert set(mixed_rows) <= set(docs.collect())
    doc_counts = Counter(row[:3] for row in mixed_rows)
    assert all(doc_counts[row] == 2 for row in rows if row[1] and row[2] == "a")
    assert {doc_counts[row] for row in rows if row[2] == "b"} == {0, 1}
    repartitioned_df = docs.repartition(3)
    assert (
        plan_mix(repartitioned_df, {"a": 9, "b": 1}, volume=1.25, block_words=16)
        .arrange(repartitioned_df)
        .collect()
        == mixed_rows
    )


def test_preserves_extra_columns_of_any_name_and_type(spark):
    docs = make_documents_df(spark, [(1, "x y", "a"), (2, "z", "a")]).selectExpr(
        "map('k', doc_id) AS `meta.tags`",
        "*",
        "array(doc_id) AS `odd`` name`",
        "struct(text) AS OTHERS",
    )
    mixed_df = plan_mix(docs, {"a": 1}).arrange(docs)
    assert mixed_df.dtypes == docs.dtypes
    assert sorted(mixed_df.collect(), key=lambda row: row.doc_id) == docs.collect()


def test_accepts_empty_corpus_and_rejects_too_many_sources(spark):
    assert plan_mix(make_documents_df(spark, []), {}).usage().collect() == []
    with pytest.raises(ValueError, match="more than 1 sources"):
        plan_mix(
            make_documents_df(spark, [(1, "x", "a"), (2, "x", "b")]), {}, max_sources=1
        )
