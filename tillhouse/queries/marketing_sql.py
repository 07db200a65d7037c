"""DuckDB SQL equivalents of the marketing dashboard queries."""

from tillhouse.queries.layers_sql import (
    GOLD_FEEDBACK_BY_CAMPAIGN_SQL,
    MEAN_SCORE_SQL,
    SILVER_FEEDBACK_SQL,
    SILVER_SALES_SQL,
)
from tillhouse.queries.text_sql import exact_mean_sql

_BOTH = f"sales AS MATERIALIZED ({SILVER_SALES_SQL}), feedback AS MATERIALIZED ({SILVER_FEEDBACK_SQL})"
_PAIRS = """
    SELECT DISTINCT campaign_id, product FROM bronze_campaign_product
    WHERE campaign_id IS NOT NULL AND product IS NOT NULL"""


def _label_counts_sql(*labels: str) -> str:
    return ", ".join(
        f"count(*) FILTER (sentiment_label = '{label}') AS {label}_count"
        for label in labels
    )


RANK_CAMPAIGNS_SQL = f"""
SELECT row_number() OVER (ORDER BY feedback_count DESC, campaign_id) AS row_no, * FROM ({GOLD_FEEDBACK_BY_CAMPAIGN_SQL})
"""

SENTIMENT_BY_PRODUCT_SQL = f"""
SELECT product, count(*) AS feedback_count, {MEAN_SCORE_SQL} AS avg_sentiment_score,
       {_label_counts_sql("positive", "neutral", "negative")}
FROM ({SILVER_FEEDBACK_SQL}) GROUP BY product
"""

CAMPAIGN_SENTIMENT_TREND_SQL = f"""
SELECT campaign_id, week_start, count(*) AS feedback_count, {_label_counts_sql("positive", "negative")},
       {MEAN_SCORE_SQL} AS avg_sentiment_score, CAST(sum(count(*)) OVER so_far AS BIGINT) AS running_count,
       {exact_mean_sql("sum(sum(sentiment_score)) OVER so_far", "running_count", 9, 8)} AS running_avg_score
FROM (SELECT *, CAST(date_trunc('week', feedback_date) AS DATE) AS week_start FROM ({SILVER_FEEDBACK_SQL}))
WHERE campaign_id IS NOT NULL AND feedback_date IS NOT NULL
GROUP BY campaign_id, week_start WINDOW so_far AS (PARTITION BY campaign_id ORDER BY week_start)
"""

CAMPAIGN_WORST_COMMENTS_SQL = f"""
SELECT campaign_id, row_number() OVER (PARTITION BY campaign_id ORDER BY sentiment_score, source_id) AS row_no,
       source_id, username, feedback_date, comment, sentiment_score
FROM ({SILVER_FEEDBACK_SQL}) WHERE campaign_id IS NOT NULL AND sentiment_label = 'negative' QUALIFY row_no <= 3
"""

SENTIMENT_BY_ALL_PRODUCTS_SQL = f"""
WITH pairs AS (SELECT *, count(*) OVER (PARTITION BY campaign_id) AS products FROM ({_PAIRS}))
SELECT pairs.product, count(*) AS feedback_count, count(DISTINCT campaign_id) AS campaign_count,
       {MEAN_SCORE_SQL} AS avg_sentiment_score, sum(1 / products) AS shared_count
FROM ({SILVER_FEEDBACK_SQL}) JOIN pairs USING (campaign_id) GROUP BY pairs.product
"""

PRODUCT_MONTH_SCORECARD_SQL = f"""
WITH {_BOTH},
sold AS (
    SELECT product, year(sale_date) AS year, month(sale_date) AS month, sum(total_amount_calc) AS revenue,
           count(*) AS transactions
    FROM sales GROUP BY 1, 2, 3),
rated AS (
    SELECT trim(product, ' ') AS product, year(feedback_date) AS year, month(feedback_date) AS month,
           count(*) AS comments, {_label_counts_sql("negative")}, {MEAN_SCORE_SQL} AS avg_sentiment_score
    FROM feedback WHERE product IS NOT NULL AND feedback_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT product, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS total_revenue, coalesce(transactions, 0) AS num_transactions,
       coalesce(comments, 0) AS feedback_count, coalesce(negative_count, 0) AS negative_count, avg_sentiment_score
FROM sold FULL JOIN rated USING (product, year, month)
"""

SENTIMENT_BY_MARKET_SQL = f"""
WITH {_BOTH},
placed AS (
    SELECT DISTINCT ON (feedback.source_id) country, sentiment_score, sentiment_label
    FROM feedback LEFT JOIN sales ON sales.username = feedback.username AND sale_date <= feedback_date
    ORDER BY sale_date DESC, sales.source_id DESC)
SELECT country, count(*) AS feedback_count, {_label_counts_sql("negative")}, {MEAN_SCORE_SQL} AS avg_sentiment_score
FROM placed GROUP BY country
"""

CAMPAIGN_CONVERSION_SQL = f"""
WITH {_BOTH},
followed AS (
    SELECT *, EXISTS (
        FROM sales WHERE sales.username = feedback.username AND sales.product = trim(feedback.product, ' ')
                     AND sale_date BETWEEN feedback_date + 1 AND feedback_date + 7) AS converted
    FROM feedback WHERE campaign_id IS NOT NULL AND product IS NOT NULL AND feedback_date IS NOT NULL)
SELECT campaign_id, sentiment_label, count(*) AS feedback_count, count(*) FILTER (converted) AS converted_count,
       converted_count / feedback_count AS conversion_rate
FROM followed GROUP BY campaign_id, sentiment_label
"""

CAMPAIGN_SALES_LIFT_SQL = f"""
WITH promotions AS (
    SELECT DISTINCT campaign_id, trim(product, ' ') AS product, start_date FROM ({_PAIRS})
    JOIN (SELECT campaign_id, min(feedback_date) AS start_date FROM bronze_feedback GROUP BY 1) USING (campaign_id)
    WHERE start_date IS NOT NULL)
SELECT campaign_id, promotions.product, start_date,
       CAST(coalesce(sum(total_amount_calc) FILTER (sale_date < start_date), 0) AS DECIMAL(28,2)) AS revenue_before,
       CAST(coalesce(sum(total_amount_calc) FILTER (sale_date >= start_date), 0) AS DECIMAL(28,2)) AS revenue_after,
       (revenue_after - revenue_before) / nullif(revenue_before, 0) AS lift
FROM promotions LEFT JOIN ({SILVER_SALES_SQL}) sales
  ON sales.product = promotions.product AND sale_date BETWEEN start_date - 28 AND start_date + 27
GROUP BY 1, 2, 3
"""

CAMPAIGN_OVERLAP_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS ({_PAIRS}),
links AS (SELECT DISTINCT one.product, other.product AS linked FROM pairs one JOIN pairs other USING (campaign_id)),
reach(product, linked) AS (
    FROM links UNION SELECT reach.product, links.linked FROM reach JOIN links ON links.product = reach.linked),
sizes AS (
    SELECT reach.product, min(campaign_id) AS group_id, count(DISTINCT campaign_id) AS group_campaigns,
           count(DISTINCT linked) AS group_products
    FROM reach JOIN pairs ON pairs.product = linked GROUP BY reach.product)
SELECT DISTINCT campaign_id, group_id, group_campaigns, group_products FROM pairs JOIN sizes USING (product)
"""
