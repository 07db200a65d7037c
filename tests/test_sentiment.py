"""Check both sentiment rule sets on synthetic comments against valence sums hand-computed from the test lexicon."""

import math
import time
from decimal import Decimal

import pytest

from tillhouse.scratch import materialize
from tillhouse.text.full_rules import score_texts_fully
from tillhouse.text.language import detect_languages
from tillhouse.text.sentiment import (
    PASSTHROUGH_COLUMN,
    attach_scores,
    label,
    score_texts,
)

SHARED_RULE_CASES = {
    "": 0,
    "wings!": 0,
    "great": 3,
    "very good": 2.293,
    "slightly bad": -2.5 + 0.293,
    "very very very good": 2 + 0.293 * (1 + 0.95 + 0.9),
    "very a b c good": 2,
    "not good": 2 * -0.74,
    "isn\N{RIGHT SINGLE QUOTATION MARK}t very good": 2.293 * -0.74,
    "no good": 2 * -0.74,
    "GOOD wings": 2.733,
    "GOOD WINGS": 2,
    "bad!!!!!!": -2.5 - 4 * 0.292,
    "good, BUT bad": 2 * 0.5 - 2.5 * 1.5,
}
GENERAL_RULE_CASES = {
    "not not good": 2 * -0.74,
    "good??": 2,
    ":)": 0,
    "good/bad": -0.5,
    "MEH very meh!": 0,
}
FULL_RULE_CASES = {
    "not not good": 2 * 0.74 * 0.74,
    "good?": 2,
    "absolutely good": 2.293,
    "rarely good": 2 * -0.74,
    "good??": 2 + 2 * 0.18,
    "bad????": -2.5 - 0.96,
    "VERY good": 2 + 0.293 + 0.733,
    ":)": 2,
    "cold wings :-(": -2,
    "wings\N{ANGRY FACE}\N{ANGRY FACE}": -4,
    "hella uber good": 2 + 0.293 * 1.95,
    "neednt be bad": -2.5 * -0.74,
    "beating every rival": 0,
    "\N{HEAVY BLACK HEART}\N{VARIATION SELECTOR-16}": 2,
    "\N{ANGRY FACE}": -2,
    "good/bad": 0,
    '"good"...': 2,
    "these wings are the bomb": 3,
    "it was the kiss of death": -1.5 * 2,
    "wings to die for, good": -2.5 + 3,
    "it was kind of good": 2 - 0.293,
    "never so good": 2.293 * 1.25,
    "without doubt good": 2,
    "the least good": 2 * -0.74,
    "at least good": 2,
    "no sauce or good": 2 * -0.74,
}
# Synthetic valences for the emoticons, emoji names and idioms above.
EXTRA_LEXICON_WEIGHTS = {
    ":)": 2,
    ":-(": -2,
    "heart": 2,
    "angry": -2,
    "bomb": -2.5,
    "kiss": 1.5,
    "death": -2.5,
    "die": -2.5,
}


def make_texts_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")


@pytest.mark.parametrize(
    ("rules", "cases"),
    [(score_texts, GENERAL_RULE_CASES), (score_texts_fully, FULL_RULE_CASES)],
)
def test_scores(spark, scorer, rules, cases):
    valence_sums = SHARED_RULE_CASES | cases
    df = make_texts_df(spark, valence_sums)
    extra_terms = [
        (term, "word", Decimal(weight))
        for term, weight in EXTRA_LEXICON_WEIGHTS.items()
    ]
    lexicon_df = materialize(
        scorer.lexicon.union(spark.createDataFrame(extra_terms, scorer.lexicon.schema))
    )
    scores = {
        row.text: float(row.sentiment_score)
        for row in attach_scores(df, rules(df, lexicon_df)).collect()
    }
    passthrough_df = rules(
        df.selectExpr("*", f"struct(text) AS {PASSTHROUGH_COLUMN}"), lexicon_df
    )
    assert {
        row[PASSTHROUGH_COLUMN].text: float(row.sentiment_score)
        for row in passthrough_df.collect()
    } == scores
    assert scores == {
        text: round(total / math.sqrt(total * total + 15), 4)
        for text, total in valence_sums.items()
    }


def test_label_boundaries(spark):
    scores_df = spark.sql(
        "SELECT explode(array(0.05, 0.0499, -0.0499, -0.05, NULL)) AS score"
    )
    labels = [row[0] for row in scores_df.select(label("score")).collect()]
    assert labels == ["positive", "neutral", "neutral", "negative", None]


def test_long_comment_is_fully_processed_without_quadratic_cost(spark, scorer):
    df = make_texts_df(
        spark, ["good bad bad great é " * 40_000 + "très " * 60_000 + "bad"]
    )
    start_time = time.monotonic()
    for score_fn in (score_texts, score_texts_fully):
        assert float(score_fn(df, scorer.lexicon).first().sentiment_score) == -0.5423
    assert detect_languages(df, scorer.profiles).first().lang == "fr"
    assert time.monotonic() - start_time < 120
