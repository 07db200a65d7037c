import random
from collections import Counter

import pytest

from tests.llm.corpora import make_documents_df, generate_text, read_rows, split_words
from tests.support import assert_same_rows
from tillhouse.llm.queries import evaluate_quality_rules
from tillhouse.llm.repetition import (
    COUNT_METRICS,
    METRICS_TYPE,
    drop_low_quality,
    evaluate_quality,
    measure,
)
from tillhouse.llm.words import Words


def compute_reference_metrics(text: str | None) -> dict:
    words = split_words(text)
    n_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    dup_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    metrics = {
        "n_words": len(words),
        "word_chars": n_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": len(dup_lines),
        "dup_line_share": len(dup_lines) / (len(lines) or 1),
        "dup_line_char_share": sum(
            len(word) for line in dup_lines for word in split_words(line)
        )
        / (n_chars or 1),
        "symbols_per_word": n_symbols / (len(words) or 1),
    }
    for n in range(2, 11):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts, first_index = Counter(ngrams), {
            gram: i for i, gram in reversed(list(enumerate(ngrams)))
        }
        top_ngram_chars = max(
            (count * len("".join(gram)) for gram, count in counts.items() if count > 1),
            default=0,
        )
        dup_positions = {
            i + offset
            for i, gram in enumerate(ngrams)
            if first_index[gram] < i
            for offset in range(n)
        }
        if n < 5:
            metrics[f"top_{n}gram_char_share"] = min(
                top_ngram_chars / (n_chars or 1), 1
            )
        else:
            metrics[f"dup_{n}gram_char_share"] = sum(
                len(words[i]) for i in dup_positions
            ) / (n_chars or 1)
        if n == 8:
            metrics["n_repeat_words"] = len(
                {
                    i + j
                    for i, gram in enumerate(ngrams)
                    if counts[gram] > 1
                    for j in range(n)
                }
            )
    return metrics


def test_batched_metrics_match_per_text_reference():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "a ", "é ", "a\n", "#", "\t"], k=rng.randrange(90)))
        for _ in range(300)
    ]
    metrics = measure(Words([text.encode() for text in texts]))
    for i, text in enumerate(texts):
        assert {name: metrics[name][i] for name in METRICS_TYPE.names} == pytest.approx(
            compute_reference_metrics(text)
        )


def test_quality_query_matches_reference_metrics(spark, corpus_dir):
    result_df = evaluate_quality_rules(spark, corpus_dir)
    flag_dtypes = [("base_failed", "boolean"), ("kept", "boolean")]
    assert (
        result_df.dtypes[:8]
        == [(name, "bigint") for name in ("doc_id", *COUNT_METRICS)] + flag_dtypes
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        row = rows_by_id[doc_id]
        assert {name: row[name] for name in METRICS_TYPE.names} == pytest.approx(
            compute_reference_metrics(text)
        )
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_quality_rules_handle_null_ids_duplicate_ids_and_column_collisions(spark):
    cases = [
        (None, generate_text(1, 20), None),
        (1, generate_text(2, 80), None),
        (1, generate_text(2, 80), None),
        (1, generate_text(1, 19), "n_words"),
        (2, None, "n_words"),
        (
            3,
            f"{generate_text(3, 8)} {generate_text(4, 37)} {generate_text(3, 8)}",
            "n_repeat_words",
        ),
        (4, f"{generate_text(5, 90)}\nok\nok\nok", "dup_line_share"),
        (
            5,
            " ".join(
                f"{generate_text(seed, 30)} {generate_text(6, 7)}"
                for seed in range(10, 30)
            ),
            "dup_5gram_char_share",
        ),
        (6, generate_text(7, 50).replace(" ", " | ", 10), "symbols_per_word"),
    ]
    docs_df = make_documents_df(spark, [case[:2] for case in cases], clashing=True)
    evaluated_df = evaluate_quality(docs_df).select(
        "doc_id", "text", "failed_rule", "kept"
    )
    assert_same_rows(evaluated_df, [(*case, case[2] is None) for case in cases])
    assert_same_rows(drop_low_quality(docs_df), docs_df.take(3))
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
