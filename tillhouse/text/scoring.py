"""Comment scoring pipeline: detect the language, translate to English, and score the sentiment."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.scratch import materialize
from tillhouse.text.sentiment import score_texts
from tillhouse.text.translation import translate_to_english

# A function that takes (id, text) rows and a lexicon, such as ``score_texts``.
ScoringFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Scorer:
    """The model tables and sentiment rule set used by the scoring pipeline.

    Methods take a DataFrame with a unique ``id`` and a ``comment``, and skip rows whose comment is null.
    """

    profiles: DataFrame
    replies: DataFrame
    lexicon: DataFrame
    rules: ScoringFunction = score_texts

    def english_texts(self, df: DataFrame, *keep: str) -> DataFrame:
        """Return ``id``, the ``keep`` columns and the ``text`` to score, translated to English where possible."""
        return translate_to_english(
            extract_comment_texts(df, *keep), self.profiles, self.replies
        )

    def scores(self, df: DataFrame) -> DataFrame:
        """Translate and score comments for ``attach_scores``. The translated text is not returned."""
        return self.rules(self.english_texts(df), self.lexicon)

    def scores_as_written(self, df: DataFrame) -> DataFrame:
        """Score comments for ``attach_scores`` without translating them."""
        return self.rules(extract_comment_texts(df), self.lexicon)

    def for_batch(self, batch: DataFrame) -> "Scorer":
        """Return a scorer with replies prefiltered to the batch's comments, so its cost scales with the batch size."""
        source_texts = extract_comment_texts(batch).selectExpr("text AS source_text")
        replies = prefilter_by_keys(self.replies, source_texts, ["source_text"])
        return replace(self, replies=materialize(replies))


def extract_comment_texts(df: DataFrame, *keep: str) -> DataFrame:
    """Return ``id``, the ``keep`` columns and the trimmed comment as ``text``, skipping null comments."""
    return df.filter("comment IS NOT NULL").selectExpr(
        "id", *keep, "trim(comment) AS text"
    )
