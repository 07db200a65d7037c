"""Sentiment scoring using a valence lexicon and the five general VADER rules (Hutto and Gilbert, ICWSM 2014).

A lexicon ``word`` has its weight as its base valence. All caps in mixed-case text amplifies it, a ``booster`` in the
preceding three tokens adjusts it, a ``negator`` in that window inverts and dampens it, and "but" shifts the weight to
the following clause. Exclamation marks amplify the sum, which is then normalised to the range -1 to 1. All arithmetic
before normalisation is decimal, so a score never depends on Spark's summation order.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import alias_expressions
from tillhouse.functions.words import occurrences, tokens
from tillhouse.operators.joins import dictionary_join
from tillhouse.operators.sizing import repartition_if_small

LEXICON_COLUMNS = {"term": "string", "kind": "string", "weight": "decimal(4,3)"}

# A struct column with this name is passed through on each text's first token row, avoiding a join back to the input.
PASSTHROUGH_COLUMN = "carried"

# Published VADER constants.
ALL_CAPS_INCREMENT = 0.733
BOOSTER_DISTANCE_WEIGHTS = (1, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT_FACTOR = 0.5
AFTER_BUT_FACTOR = 1.5
EXCLAMATION_INCREMENT = 0.292
MAX_EXCLAMATIONS = 4
NORMALISATION_ALPHA = 15
LABEL_THRESHOLD = 0.05


def score_words(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per lexicon word in each (``id``, ``text``), with its ``term`` and rule-adjusted ``value``.

    ``exclamations`` is the number of exclamation marks in the text. Input columns other than ``text`` are preserved.
    """
    lag_cols = {
        f"earlier_{distance}": distance
        for distance in range(1, len(BOOSTER_DISTANCE_WEIGHTS) + 1)
    }
    words = (
        repartition_if_small(texts, "id")
        .withColumn("tokens", tokens("text"))
        .selectExpr(
            "* EXCEPT (text)",
            r"text RLIKE r'\p{Ll}' AS mixed_case",
            f"{first_but_index_sql('tokens')} AS but_place",
            f"{occurrences('text', '!')} AS exclamations",
        )
        .transform(one_row_per_token)
        .selectExpr(
            "* EXCEPT (tokens)",
            "lower(token) AS term",
            *(
                f"lower(get(tokens, place - {distance})) AS {lag_col}"
                for lag_col, distance in lag_cols.items()
            ),
        )
    )
    words = join_valences(words, lexicon)
    modifiers = lexicon.filter("kind IN ('booster', 'negator')").select(
        "term", "kind", "weight"
    )
    for lag_col in lag_cols:
        lookup = modifiers.toDF(lag_col, f"{lag_col}_kind", f"{lag_col}_weight")
        words = dictionary_join(words, lookup, lag_col, "left", spread_by="id")

    all_caps_sql = (
        rf"if(mixed_case AND NOT token RLIKE r'\p{{Ll}}', {ALL_CAPS_INCREMENT}, 0.0)"
    )
    boost_sql = " + ".join(
        f"if({lag_col}_kind = 'booster', {lag_col}_weight * {distance_weight}, 0.0)"
        for lag_col, distance_weight in zip(
            lag_cols, BOOSTER_DISTANCE_WEIGHTS, strict=True
        )
    )
    negation_sql = f"if('negator' IN ({', '.join(f'{lag_col}_kind' for lag_col in lag_cols)}), {NEGATION_FACTOR}, 1.0)"
    valence_sql = f"(weight + {_sign('weight')} * ({all_caps_sql} + {boost_sql})) * {negation_sql} * {contrast_factor_sql()}"
    other_cols = texts.drop("text").columns
    return words.selectExpr(
        *other_cols,
        "term",
        f"CAST({valence_sql} AS decimal(18,8)) AS value",
        "exclamations",
    )


def one_row_per_token(texts: DataFrame) -> DataFrame:
    """Explode ``tokens`` into ``token`` and its index, ``place``; both are null for a text with no tokens."""
    words = texts.selectExpr("*", "posexplode_outer(tokens) AS (place, token)")
    return (
        words.withColumn(
            PASSTHROUGH_COLUMN, F.expr(f"if(place > 0, NULL, {PASSTHROUGH_COLUMN})")
        )
        if PASSTHROUGH_COLUMN in texts.columns
        else words
    )


def join_valences(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the valence of each ``term`` as ``weight``, keeping only rows with a valence or a passthrough value."""
    valences = lexicon.filter("kind = 'word'").select("term", "weight")
    if PASSTHROUGH_COLUMN not in words.columns:
        return dictionary_join(words, valences, "term", "inner", spread_by="id")
    joined = dictionary_join(words, valences, "term", "left", spread_by="id")
    return joined.filter(f"weight IS NOT NULL OR {PASSTHROUGH_COLUMN} IS NOT NULL")


def aggregate_text_scores(
    texts: DataFrame, words: DataFrame, raw_score_sql: str, **aggregations: str
) -> DataFrame:
    """Apply ``aggregations`` to each text's words, then compute ``sentiment_score`` from ``raw_score_sql``.

    Groups by all columns of ``texts`` except the text and passthrough columns, so rows already partitioned by any
    grouping column are not shuffled.
    """
    group_cols = texts.drop("text", PASSTHROUGH_COLUMN).columns
    passthrough_agg = (
        {PASSTHROUGH_COLUMN: f"any_value({PASSTHROUGH_COLUMN}, true)"}
        if PASSTHROUGH_COLUMN in texts.columns
        else {}
    )
    aggregated = words.groupBy(*group_cols).agg(
        *alias_expressions(passthrough_agg, aggregations)
    )
    return aggregated.select(
        *group_cols,
        *passthrough_agg,
        compute_compound_score(f"coalesce({raw_score_sql}, 0)").alias(
            "sentiment_score"
        ),
    )


def first_but_index_sql(tokens_col: str) -> str:
    """Return SQL for the zero-based index of the first "but" (case-insensitive) in a token array; null if absent."""
    positions = (
        f"nullif(array_position({tokens_col}, '{''.join(variant)}'), 0)"
        for variant in product("bB", "uU", "tT")
    )
    return f"least({', '.join(positions)}) - 1"


def contrast_factor_sql() -> str:
    """Return SQL for the multiplier of the token at index ``place``, given the first "but" at ``but_place``."""
    return f"""
        CASE WHEN place < but_place THEN {BEFORE_BUT_FACTOR}
             WHEN place > but_place THEN {AFTER_BUT_FACTOR} ELSE 1.0 END"""


def compute_compound_score(raw_score_sql: str) -> Column:
    """Normalise a sum of valences to the range -1 to 1, rounded to four decimal places."""
    score_sql = f"CAST({raw_score_sql} AS double)"
    return F.expr(
        f"CAST({score_sql} / sqrt({score_sql} * {score_sql} + {NORMALISATION_ALPHA}) AS decimal(5,4))"
    )


def label(score_col: str) -> Column:
    """Classify a score as ``positive``, ``negative`` or ``neutral``; return null for a null score."""
    return F.expr(f"""
        CASE WHEN {score_col} >= {LABEL_THRESHOLD} THEN 'positive'
             WHEN {score_col} <= -{LABEL_THRESHOLD} THEN 'negative'
             WHEN {score_col} IS NOT NULL THEN 'neutral' END""")


def score_texts(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``sentiment_score``. Rows must have a unique ``id``.

    Texts without a lexicon word are dropped (see ``attach_scores``), unless the input has a ``PASSTHROUGH_COLUMN``.
    """
    raw_score_sql = f"total + {_sign('total')} * marks * {EXCLAMATION_INCREMENT}"
    exclamation_count = f"least(max(exclamations), {MAX_EXCLAMATIONS})"
    return aggregate_text_scores(
        texts,
        score_words(texts, lexicon),
        raw_score_sql,
        total="sum(value)",
        marks=exclamation_count,
    )


def attach_scores(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join ``sentiment_score`` on ``id``, defaulting to 0 for unscored rows, and add ``sentiment_label``."""
    score = F.expr("CAST(coalesce(sentiment_score, 0) AS decimal(5,4))")
    scored = df.join(scores, "id", "left").withColumn("sentiment_score", score)
    return scored.withColumn("sentiment_label", label("sentiment_score"))


def _sign(value_sql: str) -> str:
    """Return SQL for the sign as a decimal; the built-in ``sign`` would promote the arithmetic to floating point."""
    return f"CASE WHEN {value_sql} > 0 THEN 1BD WHEN {value_sql} < 0 THEN -1BD ELSE 0BD END"
