"""DuckDB SQL equivalents of the machine learning queries whose results can be reproduced exactly."""

from tillhouse.queries.text_sql import lower_sql

LEARN_LEXICON_TERMS_SQL = rf"""
WITH examples AS (
    SELECT * FROM labelled_comments
    WHERE NOT is_holdout AND comment IS NOT NULL AND human_label IN ('positive', 'negative')),
tokens AS (
    SELECT *, unnest(regexp_extract_all(replace(comment, chr(8217), chr(39)), '[\pL\x27]+')) AS token
    FROM examples),
terms AS (SELECT DISTINCT sample_id, human_label, {lower_sql("token")} AS term FROM tokens)
SELECT term, count(*) FILTER (human_label = 'positive') AS positive_rows,
       count(*) FILTER (human_label = 'negative') AS negative_rows,
       ln((positive_rows + 1) * (SELECT count(*) + 2 FROM examples WHERE human_label = 'negative')
          / ((negative_rows + 1) * (SELECT count(*) + 2 FROM examples WHERE human_label = 'positive'))) AS polarity
FROM terms ANTI JOIN sentiment_lexicon USING (term) GROUP BY term HAVING count(*) >= 5
"""
