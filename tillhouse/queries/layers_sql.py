"""DuckDB SQL equivalents of the silver and gold table builds."""

from tillhouse.queries.text_sql import (
    CHOSEN_PRODUCTS_SQL,
    TRANSLATED_SCORE_SQL,
    exact_mean_sql,
)

SALE_KEY_SQL = "username, sale_date, country, product, quantity, unit_price"
VALID_SALE_SQL = """
    username IS NOT NULL AND sale_date IS NOT NULL AND country IS NOT NULL AND product IS NOT NULL
    AND quantity > 0 AND unit_price > 0"""

MEAN_SCORE_SQL = exact_mean_sql("sum(sentiment_score)", "count(*)", 9, 8)
SALES_MEASURES_SQL = f"""
    CAST(sum(total_amount_calc) AS DECIMAL(28,2)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_quantity,
    {exact_mean_sql("sum(unit_price)", "count(*)", 28, 2)} AS avg_unit_price, count(*) AS num_transactions"""

SILVER_SALES_SQL = f"""
SELECT id AS source_id, trim(username, ' ') AS username, sale_date, trim(country, ' ') AS country,
       trim(product, ' ') AS product, quantity, unit_price, total_amount AS total_amount_raw,
       CAST(round(amount, 2) AS DECIMAL(28,2)) AS total_amount_calc,
       CAST(round(abs(total_amount - amount), 2) AS DECIMAL(28,2)) AS amount_discrepancy
FROM (SELECT *, quantity * CAST(unit_price AS DECIMAL(28,6)) AS amount FROM bronze_sales WHERE {VALID_SALE_SQL}
      QUALIFY row_number() OVER (PARTITION BY {SALE_KEY_SQL} ORDER BY id) = 1)
"""

SILVER_FEEDBACK_SQL = f"""
SELECT id AS source_id, trim(username, ' ') AS username, feedback_date, campaign_id, product,
       trim(comment, ' ') AS comment, sentiment_score, sentiment_label
FROM bronze_feedback LEFT JOIN ({CHOSEN_PRODUCTS_SQL}) USING (campaign_id) JOIN ({TRANSLATED_SCORE_SQL}) USING (id)
WHERE username IS NOT NULL AND comment <> ''
"""

GOLD_SALES_BY_MONTH_SQL = f"""
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, country, product,
       {SALES_MEASURES_SQL}
FROM ({SILVER_SALES_SQL}) GROUP BY 1, 2, 3, 4
"""

GOLD_SALES_BY_PRODUCT_SQL = (
    f"SELECT product, {SALES_MEASURES_SQL} FROM ({SILVER_SALES_SQL}) GROUP BY product"
)

GOLD_FEEDBACK_BY_CAMPAIGN_SQL = f"""
SELECT campaign_id, product, count(*) AS feedback_count, {MEAN_SCORE_SQL} AS avg_sentiment_score
FROM ({SILVER_FEEDBACK_SQL}) WHERE campaign_id IS NOT NULL GROUP BY campaign_id, product
"""
