from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import make_documents_df, generate_text, write_corpus
from tillhouse.llm.token_files import read_tokens
from tillhouse.scratch import materialize
from tillhouse.session import settings


def test_each_stage_removes_only_expected_rows(spark, tmp_path, tokenizer_dir):
    question = generate_text(99, 15)
    clean = [
        (i, generate_text(i, 2000 if i == 0 else 200), "ab"[i % 2]) for i in range(20)
    ] + [(None, generate_text(20, 90), None)]
    low_quality = [(30, None, "a"), (31, "too short", "a"), (32, "buy now " * 99, "b")]
    duplicates = [clean[1], (40, clean[2][1], "b"), (41, clean[0][1] + " more", "a")]
    contaminated = [
        (
            50,
            f"{generate_text(50, 70)} {question.capitalize()}? {generate_text(51, 30)}",
            "b",
        )
    ]
    corpus_dir = write_corpus(tmp_path, [], [question])

    docs = make_documents_df(
        spark, clean + low_quality + duplicates + contaminated, clashing=True
    )
    input_dtypes, outputs = docs.dtypes, []
    with settings(
        spark, {corpus_pipeline.TOKEN_FOLDER_SETTING: f"{corpus_dir}/tokens"}
    ):
        for _, stage in corpus_pipeline.STAGES:
            assert docs.dtypes == input_dtypes
            docs = materialize(stage(spark, docs, corpus_dir))
            outputs.append(Counter(row[:3] for row in docs.collect()))
    assert outputs[:3] == [
        Counter(clean + duplicates + contaminated),
        Counter(clean + contaminated),
        Counter(clean),
    ]
    assert set(outputs[3]) <= set(clean) and set(outputs[3].values()) == {1, 2}
    assert Counter(row[0] for row in outputs[4].elements()) == Counter(
        row[0] for row in outputs[3].elements()
    )
    assert read_tokens(spark, f"{corpus_dir}/tokens").count() == outputs[3].total()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(tmp_path, [(doc_id, "made up") for doc_id in range(4)])
    calls = []

    def run_with_filters(**conditions: str) -> list[int]:
        def make_stage(name: str):
            return name, lambda _spark, docs, _sf_dir: calls.append(
                name
            ) or materialize(docs).filter(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [make_stage(name) for name in conditions]
        )
        with settings(
            spark, {corpus_pipeline.STAGE_FOLDER_SETTING: f"{corpus_dir}/kept stages"}
        ):
            return sorted(
                row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
            )

    with pytest.raises(Exception, match="power cut"):
        run_with_filters(
            first="doc_id > 0", second="assert_true(doc_id < 3, 'power cut') IS NULL"
        )
    assert run_with_filters(first="doc_id > 0", second="doc_id < 3") == [1, 2]
    assert run_with_filters(first="doc_id > 0", second="doc_id < 3") == [1, 2]
    assert calls == ["first", "second", "second"]


def test_empty_corpus_returns_empty_result(spark, tmp_path, tokenizer_dir):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.collect() == []
    )
