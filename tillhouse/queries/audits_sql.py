"""DuckDB SQL equivalents of the data quality audits and run log reports."""

from tillhouse.queries.layers_sql import SALE_KEY_SQL, SILVER_SALES_SQL, VALID_SALE_SQL
from tillhouse.queries.pages_sql import page_sql
from tillhouse.queries.text_sql import CHOSEN_PRODUCTS_SQL

_SALE_KEY = SALE_KEY_SQL.replace(" ", "")
_NOT_NULL_RULES = {"bronze_sales": _SALE_KEY, "bronze_feedback": "username,campaign_id"}
_UNIQUE_RULES = {
    "bronze_sales": _SALE_KEY,
    "bronze_feedback": "username,campaign_id,feedback_date",
    "bronze_campaign_product": "campaign_id,product",
}
_RULE_COUNTS = " UNION ALL ".join(
    [
        f"SELECT '{table}', 'not_null', '{column}', count(*) - count({column}) FROM {table}"
        for table, columns in _NOT_NULL_RULES.items()
        for column in columns.split(",")
    ]
    + [
        f"""SELECT '{table}', 'unique', '{key}', count(*) - count(DISTINCT ({key})) FROM {table}
            WHERE {key.replace(",", " IS NOT NULL AND ")} IS NOT NULL"""
        for table, key in _UNIQUE_RULES.items()
    ]
)

CHECK_CONSTRAINTS_SQL = f"""
SELECT *, violations = 0 AS passed FROM ({_RULE_COUNTS}) rules(table_name, rule_kind, column_names, violations)
"""

QUARANTINE_SALES_SQL = f"""
SELECT id,
       CASE WHEN username IS NULL THEN 'null_username' WHEN sale_date IS NULL THEN 'null_sale_date'
            WHEN country IS NULL THEN 'null_country' WHEN product IS NULL THEN 'null_product'
            WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity' WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_unit_price'
            ELSE 'duplicate' END AS reason,
       if(reason = 'duplicate', first_id, NULL) AS kept_id,
       if(reason = 'duplicate', total_amount IS DISTINCT FROM first_total, NULL) AS total_differs
FROM (SELECT *, first_value(id) OVER copies AS first_id, first_value(total_amount) OVER copies AS first_total
      FROM bronze_sales WINDOW copies AS (PARTITION BY {SALE_KEY_SQL} ORDER BY id))
WHERE id NOT IN (SELECT source_id FROM ({SILVER_SALES_SQL}))
"""

RECONCILE_SALES_LAYERS_SQL = f"""
WITH fates AS (
    SELECT coalesce(strftime(sale_date, '%Y-%m'), 'unknown') AS sale_month,
           coalesce(total_amount, 0) AS stated, revenue,
           CASE WHEN revenue IS NOT NULL THEN 'kept' WHEN {VALID_SALE_SQL} THEN 'duplicate' ELSE 'invalid' END AS fate
    FROM bronze_sales
    LEFT JOIN (SELECT source_id AS id, total_amount_calc AS revenue FROM ({SILVER_SALES_SQL})) USING (id))
SELECT sale_month, count(*) AS bronze_rows, count(*) FILTER (fate = 'invalid') AS invalid_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows, count(*) FILTER (fate = 'kept') AS silver_rows,
       CAST(sum(stated) AS DECIMAL(32,6)) AS stated_amount,
       CAST(sum(if(fate = 'invalid', stated, 0)) AS DECIMAL(32,6)) AS invalid_amount,
       CAST(sum(if(fate = 'duplicate', stated, 0)) AS DECIMAL(32,6)) AS duplicate_amount,
       CAST(coalesce(sum(revenue - stated), 0) AS DECIMAL(32,6)) AS recompute_adjustment,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS gold_revenue
FROM fates GROUP BY sale_month
"""

AMOUNT_DISCREPANCY_REPORT_SQL = f"""
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, country,
       count(*) AS num_transactions, count(*) - count(total_amount_raw) AS missing_totals,
       count(*) FILTER (amount_discrepancy > 0) AS flagged,
       count(*) FILTER (total_amount_raw > total_amount_calc) AS overstated,
       count(*) FILTER (total_amount_raw < total_amount_calc) AS understated,
       CAST(coalesce(sum(amount_discrepancy), 0) AS DECIMAL(28,2)) AS total_discrepancy,
       max(amount_discrepancy) FILTER (amount_discrepancy > 0) AS max_discrepancy,
       first(source_id ORDER BY amount_discrepancy DESC, source_id) FILTER (amount_discrepancy > 0) AS worst_source_id
FROM ({SILVER_SALES_SQL}) GROUP BY 1, 2, 3
"""

PRICE_OUTLIERS_SQL = f"""
WITH sales AS ({SILVER_SALES_SQL}),
medians AS (
    SELECT product, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price FROM sales GROUP BY 1)
SELECT source_id, product, unit_price, median_price, if(unit_price > median_price, 'high', 'low') AS direction,
       total_amount_calc
FROM sales JOIN medians USING (product)
WHERE unit_price > 10 * CAST(median_price AS DECIMAL(28,6)) OR 10 * CAST(unit_price AS DECIMAL(28,6)) < median_price
"""

SPELLING_VARIANTS_SQL = rf"""
WITH sales AS ({SILVER_SALES_SQL}),
spellings AS (
    SELECT column_name, spelling, count(*) AS num_transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue,
           trim(regexp_replace(lower(spelling), '[ \t\r\n\x{{A0}}]+', ' ', 'g'), ' ') AS plain
    FROM (SELECT 'country', country, total_amount_calc FROM sales
          UNION ALL SELECT 'product', product, total_amount_calc FROM sales) both_columns(column_name, spelling, amount)
    GROUP BY column_name, spelling)
SELECT column_name, spelling,
       first_value(spelling) OVER (PARTITION BY column_name, plain ORDER BY num_transactions DESC, spelling)
           AS usual_spelling,
       num_transactions, total_revenue
FROM spellings QUALIFY spelling <> usual_spelling
"""

CAMPAIGN_MAPPING_AUDIT_SQL = f"""
WITH campaigns AS (SELECT campaign_id FROM bronze_campaign_product UNION SELECT campaign_id FROM bronze_feedback),
counted AS (
    SELECT campaign_id,
           (SELECT count(DISTINCT product) FROM bronze_campaign_product m WHERE m.campaign_id = c.campaign_id)
               AS product_count,
           (SELECT count(*) FROM bronze_feedback f
            WHERE f.campaign_id = c.campaign_id AND username IS NOT NULL AND comment <> '') AS feedback_count
    FROM campaigns c WHERE campaign_id IS NOT NULL)
SELECT campaign_id, product_count, product AS chosen_product, feedback_count,
       CASE WHEN chosen.campaign_id IS NULL THEN 'unmapped' WHEN product IS NULL THEN 'no_product'
            WHEN product_count > 1 THEN 'ambiguous' ELSE 'single' END AS finding
FROM counted LEFT JOIN ({CHOSEN_PRODUCTS_SQL}) chosen USING (campaign_id)
"""

RECENT_RUNS_SQL = page_sql(
    "FROM ingestion_log", "ingested_at DESC NULLS FIRST, id DESC", limit=20
)

LOAD_HEALTH_BY_MONTH_SQL = """
SELECT CAST(year(ingested_at) AS INTEGER) AS year, CAST(month(ingested_at) AS INTEGER) AS month, table_name,
       count(*) AS entries, count(*) FILTER (status = 'FAILED') AS failures,
       CAST(coalesce(sum(rows_inserted) FILTER (status = 'SUCCESS'), 0) AS BIGINT) AS rows_inserted,
       CAST(coalesce(sum(rows_updated) FILTER (status = 'SUCCESS'), 0) AS BIGINT) AS rows_updated,
       CAST(coalesce(sum(rows_skipped) FILTER (status = 'SUCCESS'), 0) AS BIGINT) AS rows_skipped,
       CAST(sum(duration_seconds) AS DECIMAL(22,2)) AS total_seconds,
       list(duration_seconds ORDER BY duration_seconds NULLS LAST)[(95 * count(duration_seconds) + 99) // 100]
           AS p95_seconds
FROM ingestion_log WHERE ingested_at IS NOT NULL AND table_name IS NOT NULL GROUP BY 1, 2, 3
"""

FILE_LOAD_STATUS_SQL = """
WITH attempts AS (
    SELECT *, status = 'SUCCESS' AS loaded,
           row_number() OVER (PARTITION BY file_name, table_name, status ORDER BY ingested_at, id) AS nth
    FROM ingestion_log
    WHERE file_name IS NOT NULL AND ingested_at IS NOT NULL AND status IN ('SUCCESS', 'FAILED')
      AND table_name IN ('sales', 'feedback', 'campaign_product'))
SELECT file_name, table_name, count(*) FILTER (loaded) AS loads, count(*) FILTER (NOT loaded) AS failures,
       max(ingested_at) AS last_attempt_at,
       CASE WHEN loads = 0 THEN 'never_loaded' WHEN NOT last(loaded ORDER BY ingested_at, id) THEN 'failing'
            WHEN failures > 0 THEN 'recovered' ELSE 'loaded' END AS finding,
       last(error_message ORDER BY nth) FILTER (NOT loaded) AS last_error,
       CAST(coalesce(sum(rows_inserted) FILTER (loaded AND nth > 1), 0) AS BIGINT) AS reinserted_rows
FROM attempts GROUP BY file_name, table_name
"""

BUILD_OUTAGES_SQL = """
WITH builds AS (
    SELECT *, row_number() OVER in_order AS place, lag(ingested_at) OVER in_order AS before,
           lead(ingested_at) OVER in_order AS after,
           place - row_number() OVER (PARTITION BY table_name, status ORDER BY ingested_at, id) AS streak
    FROM ingestion_log
    WHERE file_name IN ('silver', 'gold') AND status IN ('SUCCESS', 'FAILED')
      AND table_name IS NOT NULL AND ingested_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY table_name ORDER BY ingested_at, id))
SELECT table_name, first(id ORDER BY place) AS first_id, min(ingested_at) AS started_at, count(*) AS failures,
       first(before ORDER BY place) AS last_good_at, last(after ORDER BY place) AS recovered_at
FROM builds WHERE status = 'FAILED' GROUP BY table_name, streak
"""
