"""Language detection using character trigram profiles, based on Cavnar and Trenkle (1994)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.words import mark_word_boundaries
from tillhouse.operators.joins import dictionary_join
from tillhouse.operators.sizing import repartition_if_small

ENGLISH = "en"
PROFILE_COLUMNS = {"gram": "string", "lang": "string", "weight": "int"}

_MAX_LANGUAGES = 1000


def detect_languages(
    texts: DataFrame,
    profiles: DataFrame,
    key_col: str = "id",
    text_col: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the best-matching ``lang`` and its total trigram weight, ``lang_weight``, for each unique ``key_col``.

    Ties go to the lowest language code. Both are null if no trigram matches a profile. ``keep`` columns are preserved.

    The profiles are pivoted to one column per language, so each trigram is looked up once and a text's trigrams
    are aggregated into a single row within the task that read the text.
    """
    language_rows = profiles.select("lang").distinct().take(_MAX_LANGUAGES + 1)
    if len(language_rows) > _MAX_LANGUAGES:
        raise ValueError(f"the profiles name more than {_MAX_LANGUAGES} languages")
    languages = sorted(row.lang for row in language_rows) or [ENGLISH]
    weight_cols = [f"weight_{index}" for index in range(len(languages))]
    # Exclude trigrams with a word boundary in the middle, since they could only match across two words.
    intraword_profiles = profiles.filter(
        "length(gram) = 3 AND substr(gram, 2, 1) <> '_'"
    )
    weights = intraword_profiles.groupBy(F.encode("gram", "UTF-32").alias("gram")).agg(
        *(
            F.max(F.when(F.col("lang") == language, F.col("weight"))).alias(weight_col)
            for language, weight_col in zip(languages, weight_cols, strict=True)
        )
    )
    # UTF-32 is fixed-width (four bytes per character), so a trigram can be sliced without scanning the preceding text.
    trigrams = (
        repartition_if_small(texts.select(key_col, *keep, text_col), key_col)
        .selectExpr(
            key_col,
            *keep,
            f"encode({mark_word_boundaries(text_col)}, 'UTF-32') AS characters",
        )
        .selectExpr(
            "*",
            "explode(sequence(1, greatest(length(characters) - 11, 1), 4)) AS start",
        )
        .selectExpr(key_col, *keep, "substr(characters, start, 12) AS gram")
    )
    language_totals = (
        dictionary_join(trigrams, weights, "gram", "left", spread_by=key_col)
        .groupBy(key_col, *keep)
        .agg(
            F.expr(
                f"array({', '.join(f'sum({weight_col})' for weight_col in weight_cols)}) AS totals"
            )
        )
    )
    best_index = F.expr("CAST(array_position(totals, array_max(totals)) AS int) - 1")
    lang = F.get(F.lit(languages), best_index)
    return language_totals.select(
        key_col, *keep, lang.alias("lang"), F.array_max("totals").alias("lang_weight")
    )
