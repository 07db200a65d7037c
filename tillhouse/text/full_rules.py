"""The full VADER rule set (Hutto and Gilbert), for consistency with historical data scored by VADER.

In addition to the five general rules, it handles emoticons, emoji, question marks, idioms and two-word dampeners,
applies each negator separately, and has special cases for "no", "least", "never so" and "without doubt".
Text is tokenized on whitespace, not on every non-letter. Use it as ``Scorer(..., rules=score_texts_fully)``. All
valences, including those of emoticons, come from the lexicon, which must match the one used for the historical scores.
"""

import json
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.words import occurrences
from tillhouse.operators.joins import dictionary_join
from tillhouse.operators.sizing import repartition_if_small
from tillhouse.scratch import materialize
from tillhouse.text.sentiment import (
    BOOSTER_DISTANCE_WEIGHTS,
    ALL_CAPS_INCREMENT,
    EXCLAMATION_INCREMENT,
    MAX_EXCLAMATIONS,
    NEGATION_FACTOR,
    contrast_factor_sql,
    first_but_index_sql,
    one_row_per_token,
    join_valences,
    aggregate_text_scores,
)

# Additional published VADER constants.
QUESTION_INCREMENT = 0.18
MAX_QUESTION_INCREMENT = 0.96
EMPHASIS_FACTOR = 1.25
BOOSTER_INCREMENT = 0.293

# An idiom's valence overrides that of a sentiment word that starts, ends or closely follows it.
IDIOMS = {
    "bad ass": 1.5,
    "beating heart": 3.1,
    "broken heart": -2.9,
    "bus stop": 0.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}
DAMPENING_PHRASES = ("just enough", "kind of", "sort of")

# VADER's degree modifiers and negators, which supplement those in the caller's lexicon. Any word that ends in
# "n't" is also treated as a negator.
INTENSIFIERS = """
    absolutely amazingly awfully completely considerable considerably decidedly deeply effing enormous enormously
    entirely especially exceptional exceptionally extreme extremely fabulously flippin flipping frackin fracking frickin
    fricking friggin frigging fuckin fucking fuggin fugging fully greatly hella highly hugely incredible incredibly
    intensely major majorly more most particularly purely quite really remarkably so substantially thoroughly total
    totally tremendous tremendously uber unbelievably unusually utter utterly very
""".split()
DAMPENERS = """
    almost barely hardly kind-of kinda kindof less little marginal marginally occasional occasionally partly scarce
    scarcely slight slightly somewhat sort-of sorta sortof
""".split()
NEGATORS = """
    aint arent cannot cant couldnt darent despite didnt doesnt dont hadnt hasnt havent isnt mightnt mustnt neednt
    neither never none nope nor not nothing nowhere oughtnt rarely seldom shant shouldnt uh-uh uhuh wasnt werent without
    wont wouldnt
""".split()

# Unicode blocks for symbols, dingbats and pictographs.
_EMOJI_BLOCKS = (range(0x2600, 0x27C0), range(0x1F300, 0x1FB00))
_EMOJI_RANGES = "".join(
    rf"\x{{{block[0]:X}}}-\x{{{block[-1]:X}}}" for block in _EMOJI_BLOCKS
)
_EMOJI_PATTERN = f"[{_EMOJI_RANGES}]"

# Strip a token's surrounding ASCII punctuation, unless fewer than three characters would remain (a possible emoticon).
_PUNCTUATION = r"!-/:-@\[-`{-~"
_TOKEN_CORE_PATTERN = rf"[^\s{_PUNCTUATION}]\S+[^\s{_PUNCTUATION}]"
_TOKEN_PATTERN = rf"(?U)(?:[{_PUNCTUATION}]++(?={_TOKEN_CORE_PATTERN}))?({_TOKEN_CORE_PATTERN}|\S++)\S*+"


def score_texts_fully(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score texts like ``score_texts``, using the full VADER rule set."""
    words = _join_lexicon(_tokenize_with_context(texts), _with_modifiers(lexicon))
    for rule_sql in (
        _apply_no_negation(),
        _apply_all_caps_emphasis(),
        *map(_apply_modifier, (1, 2, 3)),
        _apply_idioms(),
        _apply_least_negation(),
    ):
        words = words.withColumn("value", F.expr(rule_sql))
    valence_sql = f"CAST(value * {contrast_factor_sql()} AS decimal(18,12))"
    raw_score_sql = "total + sign(total) * emphasis"
    return aggregate_text_scores(
        texts,
        words,
        raw_score_sql,
        total=f"sum(if(is_rated, {valence_sql}, NULL))",
        emphasis="max(emphasis)",
    )


def _with_modifiers(lexicon: DataFrame) -> DataFrame:
    modifiers = {
        **dict.fromkeys(INTENSIFIERS, ("booster", BOOSTER_INCREMENT)),
        **dict.fromkeys(DAMPENERS, ("booster", -BOOSTER_INCREMENT)),
        **dict.fromkeys(NEGATORS, ("negator", 0.0)),
    }
    rows = [
        {"term": term, "kind": kind, "weight": weight}
        for term, (kind, weight) in modifiers.items()
    ]
    default_entries = lexicon.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows)
    ).coalesce(1)
    custom_entries = lexicon.selectExpr("term", "kind", "double(weight) AS weight")
    return materialize(
        custom_entries.unionByName(
            default_entries.join(custom_entries, "term", "left_anti")
        )
    )


def _replace_emoji_with_names(text_col: str) -> Column:
    """Replace each emoji with its Unicode name so that it is scored as ordinary words."""
    emoji = (chr(code_point) for block in _EMOJI_BLOCKS for code_point in block)
    emoji_names = {char: unicodedata.name(char, char).lower() for char in emoji}
    name_map = F.from_json(F.lit(json.dumps(emoji_names)), "map<string,string>")
    # Strip the U+FE0F variation selector, which only requests colour rendering of the preceding emoji.
    cleaned_sql = rf"regexp_replace({text_col}, r'\x{{FE0F}}', '')"
    segments = F.expr(
        f"regexp_extract_all({cleaned_sql}, r'{_EMOJI_PATTERN}|[^{_EMOJI_RANGES}]++', 0)"
    )
    replaced = F.transform(
        segments,
        lambda segment: F.coalesce(
            F.when(segment.rlike(_EMOJI_PATTERN), F.try_element_at(name_map, segment)),
            segment,
        ),
    )
    return F.when(
        F.col(text_col).rlike(_EMOJI_PATTERN), F.array_join(replaced, " ")
    ).otherwise(F.col(text_col))


def _is_all_caps(token_col: str) -> str:
    return rf"({token_col} RLIKE r'\p{{Lu}}' AND NOT {token_col} RLIKE r'\p{{Ll}}')"


def _tokenize_with_context(texts: DataFrame) -> DataFrame:
    """Return one row per token, with the three preceding tokens, the next two, and text-level features."""
    question_count = occurrences("text", "?")
    emphasis_sql = f"""
        least({occurrences("text", "!")}, {MAX_EXCLAMATIONS}) * {EXCLAMATION_INCREMENT}D
        + CASE WHEN {question_count} > 3 THEN {MAX_QUESTION_INCREMENT}D
               WHEN {question_count} > 1 THEN {question_count} * {QUESTION_INCREMENT}D ELSE 0 END"""
    all_caps_count = f"size(filter(tokens, each -> {_is_all_caps('each')}))"
    return (
        repartition_if_small(texts, "id")
        .withColumn("text", _replace_emoji_with_names("text"))
        .withColumn("tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN)))
        .selectExpr(
            "* EXCEPT (text)",
            f"{all_caps_count} BETWEEN 1 AND size(tokens) - 1 AS some_shouted",
            f"{first_but_index_sql('tokens')} AS but_place",
            f"{emphasis_sql} AS emphasis",
        )
        .transform(one_row_per_token)
        .selectExpr(
            "* EXCEPT (tokens)",
            "lower(token) AS term",
            *(f"get(tokens, place - {n}) AS token_{n}" for n in (1, 2, 3)),
            *(f"lower(get(tokens, place - {n})) AS term_{n}" for n in (1, 2, 3)),
            *(f"lower(get(tokens, place + {n})) AS next_{n}" for n in (1, 2)),
        )
    )


def _join_lexicon(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return sentiment words with their valence as the initial ``value``, plus their neighbours' lexicon entries."""
    joined = join_valences(words, lexicon).withColumnRenamed("weight", "value")
    for neighbour_col in ("term_1", "term_2", "term_3", "next_1"):
        lookup = lexicon.toDF(
            neighbour_col, f"{neighbour_col}_kind", f"{neighbour_col}_weight"
        )
        joined = dictionary_join(joined, lookup, neighbour_col, "left", spread_by="id")
    return joined.withColumn(
        "is_rated",
        F.expr("value IS NOT NULL AND NOT (term = 'kind' AND next_1 <=> 'of')"),
    )


def _apply_no_negation() -> str:
    return f"""
        value * CASE WHEN 'no' IN (term_1, term_2) OR (term_3 = 'no' AND term_1 IN ('or', 'nor')) THEN {NEGATION_FACTOR}
                     WHEN term = 'no' AND next_1_kind = 'word' THEN 0 ELSE 1 END"""


def _all_caps_adjustment(token_col: str) -> str:
    return f"if(some_shouted AND {_is_all_caps(token_col)}, if(value > 0, 1, -1) * {ALL_CAPS_INCREMENT}, 0)"


def _apply_all_caps_emphasis() -> str:
    return f"value + {_all_caps_adjustment('token')}"


def _can_modify(distance: int) -> str:
    """Return SQL testing whether an earlier token can be a modifier: it must exist and have no valence of its own."""
    return f"term_{distance} IS NOT NULL AND NOT term_{distance}_kind <=> 'word'"


def _apply_modifier(distance: int) -> str:
    """Return SQL applying the token ``distance`` positions earlier, first as a booster and then as a negator."""
    term_col = f"term_{distance}"
    increment_sql = f"if(value < 0, -1, 1) * {term_col}_weight + {_all_caps_adjustment(f'token_{distance}')}"
    boost_sql = f"if({term_col}_kind = 'booster', ({increment_sql}) * {BOOSTER_DISTANCE_WEIGHTS[distance - 1]}, 0)"
    is_emphatic, is_without_doubt = {
        1: ("false", "false"),
        2: (
            "term_2 = 'never' AND term_1 IN ('so', 'this')",
            "term_2 = 'without' AND term_1 = 'doubt'",
        ),
        3: (
            "(term_3 = 'never' AND term_2 IN ('so', 'this')) OR term_1 IN ('so', 'this')",
            "term_3 = 'without' AND 'doubt' IN (term_1, term_2)",
        ),
    }[distance]
    is_negated = rf"({term_col}_kind = 'negator' AND {term_col} <> 'no') OR {term_col} RLIKE r'n[\x27\x{{2019}}]t'"
    factor_sql = f"""
        CASE WHEN {is_emphatic} THEN {EMPHASIS_FACTOR} WHEN {is_without_doubt} THEN 1
             WHEN {is_negated} THEN {NEGATION_FACTOR} ELSE 1 END"""
    return f"if({_can_modify(distance)}, (value + {boost_sql}) * {factor_sql}, value)"


def _apply_idioms() -> str:
    def concat_terms(term_cols: str) -> str:
        return " || ' ' || ".join(term_cols.split())

    idiom_map_sql = (
        "map("
        + ", ".join(f"'{idiom}', {valence}D" for idiom, valence in IDIOMS.items())
        + ")"
    )
    ngrams_by_precedence = (
        "term next_1 next_2",
        "term next_1",
        "term_1 term",
        "term_2 term_1 term",
        "term_2 term_1",
        "term_3 term_2 term_1",
        "term_3 term_2",
    )
    ngrams_sql = ", ".join(map(concat_terms, ngrams_by_precedence))
    valence_sql = f"get(array_compact(transform(array({ngrams_sql}), each -> try_element_at({idiom_map_sql}, each))), 0)"
    bigrams = map(concat_terms, ("term_3 term_2", "term_2 term_1"))
    dampening_sql = " + ".join(
        f"if({bigram} IN {DAMPENING_PHRASES}, {-BOOSTER_INCREMENT}, 0)"
        for bigram in bigrams
    )
    return (
        f"if({_can_modify(3)}, coalesce({valence_sql}, value) + {dampening_sql}, value)"
    )


def _apply_least_negation() -> str:
    is_negated = f"term_1 = 'least' AND {_can_modify(1)} AND coalesce(term_2, '') NOT IN ('at', 'very')"
    return f"value * if({is_negated}, {NEGATION_FACTOR}, 1)"
