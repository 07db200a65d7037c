"""DuckDB SQL equivalents of the sales dashboard queries."""

from tillhouse.queries.layers_sql import (
    GOLD_SALES_BY_MONTH_SQL,
    GOLD_SALES_BY_PRODUCT_SQL,
    SALES_MEASURES_SQL,
    SILVER_SALES_SQL,
)
from tillhouse.queries.pages_sql import page_sql

_NEWEST_FIRST = "year DESC, month DESC, country, product"
_ONE_COUNTRY = "FROM monthly WHERE country = 'Brevonne'"
_ONE_PRODUCT = f"{_ONE_COUNTRY} AND product = 'Ember Drumsticks'"
_ROLLED_UP = """
    CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue, CAST(sum(total_quantity) AS BIGINT) AS total_quantity,
    CAST(sum(num_transactions) AS BIGINT) AS num_transactions"""

PAGE_SALES_BY_MONTH_SQL = f"""
WITH monthly AS ({GOLD_SALES_BY_MONTH_SQL})
SELECT 'all' AS request, * FROM ({page_sql("FROM monthly", _NEWEST_FIRST)})
UNION ALL SELECT 'country', * FROM ({page_sql(_ONE_COUNTRY, _NEWEST_FIRST, limit=500, offset=50)})
UNION ALL SELECT 'both', * FROM ({page_sql(_ONE_PRODUCT, _NEWEST_FIRST)})
"""

RANK_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_revenue DESC, product) AS row_no, * FROM ({GOLD_SALES_BY_PRODUCT_SQL})
"""

REVENUE_BY_COUNTRY_SQL = (
    f"SELECT country, {_ROLLED_UP} FROM ({GOLD_SALES_BY_MONTH_SQL}) GROUP BY country"
)

REVENUE_OVER_TIME_SQL = f"SELECT year, month, {_ROLLED_UP} FROM ({GOLD_SALES_BY_MONTH_SQL}) GROUP BY year, month"

SALES_DASHBOARD_TOTALS_SQL = f"""
SELECT sale_month, country, product, {SALES_MEASURES_SQL}, count(DISTINCT username) AS buyers
FROM (SELECT *, strftime(sale_date, '%Y-%m') AS sale_month FROM ({SILVER_SALES_SQL}))
GROUP BY CUBE (sale_month, country, product) HAVING count(*) > 0
"""

REVENUE_GROWTH_SQL = f"""
WITH revenue AS (
    SELECT product, year, month, year * 12 + month AS period, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS amount
    FROM ({GOLD_SALES_BY_MONTH_SQL}) GROUP BY product, year, month)
SELECT this.product, this.year, this.month, this.amount AS total_revenue,
       coalesce(last_month.amount, 0) AS previous_month_revenue, coalesce(last_year.amount, 0) AS previous_year_revenue,
       (this.amount - last_month.amount) / nullif(last_month.amount, 0) AS month_growth,
       (this.amount - last_year.amount) / nullif(last_year.amount, 0) AS year_growth,
       CAST(sum(this.amount) OVER (PARTITION BY this.product, this.year ORDER BY this.month) AS DECIMAL(28,2))
           AS year_to_date_revenue
FROM revenue this
LEFT JOIN revenue last_month ON last_month.product = this.product AND last_month.period = this.period - 1
LEFT JOIN revenue last_year ON last_year.product = this.product AND last_year.period = this.period - 12
"""

TOP_PRODUCTS_PER_COUNTRY_SQL = f"""
SELECT year, month, country, row_number() OVER (market ORDER BY total_revenue DESC, product) AS row_no, product,
       total_revenue, total_revenue / nullif(sum(total_revenue) OVER market, 0) AS revenue_share
FROM ({GOLD_SALES_BY_MONTH_SQL}) WINDOW market AS (PARTITION BY year, month, country) QUALIFY row_no <= 3
"""
