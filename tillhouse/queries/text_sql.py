"""DuckDB SQL equivalents of the language detection, translation and sentiment queries."""

_COMMENTS = "SELECT id, trim(comment, ' ') AS text FROM bronze_feedback WHERE comment IS NOT NULL"
_USABLE = "SELECT * FROM bronze_feedback WHERE username IS NOT NULL AND comment <> ''"


def exact_mean_sql(total: str, count: str, precision: int, places: int) -> str:
    """Build SQL for a mean rounded half away from zero. Uses integer math, as DuckDB divides decimals as floats."""
    unscaled_abs = f"(CAST(abs({total}) * 1000000 AS HUGEINT) * {2 * 10**places} + {count} * 1000000) // ({count} * 2000000)"
    unscaled_mean = f"CAST(sign({total}) * ({unscaled_abs}) AS DECIMAL(28,0))"
    return f"CAST({unscaled_mean} * {10**-places:.{places}f} AS DECIMAL({precision},{places}))"


def lower_sql(text: str) -> str:
    """Build SQL for full Unicode lowercasing. DuckDB's per-character mapping mishandles final sigma and dotted I."""
    final_sigma = rf"regexp_replace({text}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def _detect_language_sql(texts: str) -> str:
    return rf"""
    WITH texts AS ({texts}),
    words AS (SELECT id, '_' || unnest(regexp_extract_all({lower_sql("text")}, '\p{{L}}+')) || '_' AS word FROM texts),
    grams AS (SELECT id, substr(word, unnest(range(1, length(word) - 1)), 3) AS gram FROM words),
    best AS (
        SELECT id, lang, CAST(sum(weight) AS BIGINT) AS lang_weight
        FROM grams JOIN language_profiles USING (gram) GROUP BY id, lang
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY lang_weight DESC, lang) = 1)
    SELECT id, text, lang, lang_weight FROM texts LEFT JOIN best USING (id)"""


def _translations_sql(texts: str) -> str:
    return f"""
    SELECT id, text, lang,
           CASE WHEN lang IS NULL THEN 'undetected' WHEN lang = 'en' THEN 'english'
                WHEN reply IS NULL THEN 'untranslated' ELSE 'translated' END AS outcome,
           if(outcome = 'translated', reply, text) AS english_text
    FROM ({_detect_language_sql(texts)})
    LEFT JOIN (SELECT source_text AS text, arg_max(english_text, reply_id) AS reply
               FROM translation_replies WHERE english_text <> '' GROUP BY source_text) USING (text)"""


def _english_text_sql(texts: str) -> str:
    return f"SELECT id, english_text AS text FROM ({_translations_sql(texts)})"


def _word_scores_sql(texts: str) -> str:
    return rf"""
    WITH lists AS (
        SELECT id, regexp_matches(text, '\p{{Ll}}') AS mixed,
               regexp_extract_all(replace(text, chr(8217), chr(39)), '[\p{{L}}\x27]+') AS tokens FROM ({texts})),
    placed AS (SELECT id, mixed, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM lists),
    seen AS (
        SELECT *, if(kind = 'booster', weight, 0) AS step,
               lag(step, 1, 0) OVER earlier + lag(step, 2, 0) OVER earlier * 0.95
                   + lag(step, 3, 0) OVER earlier * 0.9 AS boost,
               bool_or(kind = 'negator') OVER (earlier ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS negated,
               min(place) FILTER (lower(token) = 'but') OVER (PARTITION BY id) AS but
        FROM placed LEFT JOIN sentiment_lexicon ON term = lower(token)
        WINDOW earlier AS (PARTITION BY id ORDER BY place))
    SELECT id, term,
           CAST(weight + sign(weight) * (boost + if(mixed AND NOT regexp_matches(token, '\p{{Ll}}'), 0.733, 0))
                AS DECIMAL(10,5))
               * if(negated, -0.74, 1.00)
               * CASE WHEN place < but THEN 0.5 WHEN place > but THEN 1.5 ELSE 1.0 END AS value
    FROM seen WHERE kind = 'word'"""


def _scores_sql(texts: str) -> str:
    return f"""
    WITH scored_texts AS MATERIALIZED ({texts}),
    sums AS (
        SELECT id, least(4, length(text) - length(replace(text, '!', ''))) AS marks,
               CAST(coalesce(total + sign(total) * 0.292 * marks, 0) AS DOUBLE) AS s
        FROM scored_texts
        LEFT JOIN (SELECT id, sum(value) AS total FROM ({_word_scores_sql("FROM scored_texts")}) GROUP BY id) USING (id))
    SELECT id, CAST(round(s / sqrt(s * s + 15), 4) AS DECIMAL(5,4)) AS sentiment_score,
           CASE WHEN sentiment_score >= 0.05 THEN 'positive' WHEN sentiment_score <= -0.05 THEN 'negative'
                ELSE 'neutral' END AS sentiment_label
    FROM sums"""


CHOSEN_PRODUCTS_SQL = "SELECT DISTINCT ON (campaign_id) campaign_id, product FROM bronze_campaign_product ORDER BY id"

DETECT_LANGUAGE_SQL = (
    f"SELECT id, lang, lang_weight FROM ({_detect_language_sql(_COMMENTS)})"
)

TRANSLATE_COMMENTS_SQL = (
    f"SELECT id, lang, outcome, english_text FROM ({_translations_sql(_COMMENTS)})"
)

SENTIMENT_SCORE_SQL = _scores_sql(_COMMENTS)

TRANSLATED_SCORE_SQL = _scores_sql(_english_text_sql(_COMMENTS))

TRANSLATION_BACKLOG_SQL = f"""
SELECT text AS source_text, lang, count(*) AS feedback_rows, CAST(length(text) AS INTEGER) AS text_length,
       (SELECT count(*) FROM translation_replies replies WHERE replies.source_text = text) AS failed_replies
FROM ({_translations_sql(_COMMENTS)}) WHERE outcome = 'untranslated' GROUP BY text, lang
"""

_BOTH_WORDINGS = "SELECT text AS id, text FROM outcomes UNION SELECT english_text, english_text FROM outcomes"
_MEAN_SHIFT = exact_mean_sql(
    "sum(translated.sentiment_score - written.sentiment_score)", "count(*)", 9, 8
)

TRANSLATION_EFFECT_SQL = f"""
WITH outcomes AS MATERIALIZED ({_translations_sql(f"SELECT id, trim(comment, ' ') AS text FROM ({_USABLE})")}),
scores AS MATERIALIZED ({_scores_sql(_BOTH_WORDINGS)})
SELECT coalesce(lang, 'unknown') AS lang, written.sentiment_label AS label_untranslated,
       translated.sentiment_label AS label_translated, count(*) AS feedback_count, {_MEAN_SHIFT} AS avg_score_shift
FROM outcomes JOIN scores written ON written.id = text JOIN scores translated ON translated.id = english_text
GROUP BY 1, 2, 3
"""

STRONGEST_SENTIMENT_TERMS_SQL = f"""
WITH terms AS (
    SELECT product, term, count(*) AS occurrences, CAST(sum(value) AS DECIMAL(28,8)) AS contribution
    FROM ({_word_scores_sql(_english_text_sql(_COMMENTS))}) JOIN ({_USABLE}) USING (id)
    JOIN ({CHOSEN_PRODUCTS_SQL}) USING (campaign_id)
    WHERE product IS NOT NULL GROUP BY product, term HAVING contribution <> 0)
SELECT product, if(contribution > 0, 'positive', 'negative') AS direction,
       row_number() OVER (PARTITION BY product, direction ORDER BY abs(contribution) DESC, term) AS row_no,
       term, occurrences, contribution
FROM terms QUALIFY row_no <= 5
"""

_LABELLED = "SELECT sample_id AS id, trim(comment, ' ') AS text FROM labelled_comments WHERE comment <> ''"

SENTIMENT_RULE_ACCURACY_SQL = f"""
SELECT *, comment_count / sum(comment_count) OVER (PARTITION BY lang, human_label) AS label_share
FROM (SELECT coalesce(lang, 'unknown') AS lang, human_label, sentiment_label, count(*) AS comment_count
      FROM labelled_comments JOIN ({_scores_sql(_english_text_sql(_LABELLED))}) ON id = sample_id
      WHERE human_label IS NOT NULL GROUP BY 1, 2, 3)
"""
