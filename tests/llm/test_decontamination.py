import duckdb
import pytest

from tests.llm.corpora import make_documents_df
from tests.support import assert_same_rows
from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.llm.queries import measure_benchmark_contamination
from tillhouse.llm.queries_sql import BENCHMARK_CONTAMINATION_SQL


@pytest.fixture
def quiz(spark):
    # Synthetic benchmark items.
    items = [
        (10, "Où est the old mill?", "by the river"),
        (9, "THE old mill", None),
        (None, "", "forty-two"),
    ]
    return spark.createDataFrame(
        items + items[:1], "item_id bigint, question string, answer string"
    )


@pytest.mark.parametrize("room", [1000, 12], ids=["one automaton", "in parts"])
def test_matches_whole_words_within_one_document_and_reports_original_offsets(
    spark, quiz, room
):
    cases = {
        "😀 — Où  est\nThe OLD, mill. Not by the river!": (
            ["10", "9"],
            ["Où  est\nThe OLD, mill", "by the river"],
        ),
        "Forty two": ([], ["Forty two"]),
        "é the old mill; by the river, forty two": (
            ["10", "9"],
            ["the old mill; by the river, forty two"],
        ),
        "forty two by the": ([], ["forty two"]),
        "river, bathe old mills": ([], []),
        None: ([], []),
    }
    docs = make_documents_df(
        spark, [(None, text) for text in cases] * 2, clashing=True
    ).coalesce(1)
    options = {
        "fields": ["question", "answer"],
        "window_words": 3,
        "automaton_text_bytes": room,
    }
    rows = find_contamination(docs, quiz, **options).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        assert (
            row.item_ids,
            [row.text[start:end] for start, end in row.hit_spans],
        ) == cases[row.text]
        assert row.contaminated == bool(row.hit_spans)
    assert_same_rows(
        drop_contaminated(docs, quiz, **options),
        [r for r in docs.collect() if not cases[r.text][1]],
    )


def test_handles_empty_corpus_and_empty_benchmark(spark, quiz):
    benchmark = quiz.withColumnRenamed("question", "text")
    assert find_contamination(make_documents_df(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "the old mill")]), benchmark.limit(0)
        ).count()
        == 1
    )
