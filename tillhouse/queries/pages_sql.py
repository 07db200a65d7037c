"""DuckDB SQL equivalents of the paginated bronze and silver queries."""

from tillhouse.queries.layers_sql import SILVER_FEEDBACK_SQL, SILVER_SALES_SQL


def page_sql(source_sql: str, order: str, limit: int = 50, offset: int = 0) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY {order}) AS row_no, * FROM ({source_sql})
    QUALIFY row_no BETWEEN {offset + 1} AND {offset + limit}"""


PAGE_BRONZE_SALES_SQL = page_sql("FROM bronze_sales", "id", offset=1000)
PAGE_BRONZE_FEEDBACK_SQL = page_sql("FROM bronze_feedback", "id")
PAGE_CAMPAIGN_PRODUCTS_SQL = page_sql("FROM bronze_campaign_product", "id")
PAGE_SILVER_SALES_SQL = page_sql(SILVER_SALES_SQL, "source_id")
PAGE_SILVER_FEEDBACK_SQL = page_sql(
    SILVER_FEEDBACK_SQL, "source_id", limit=500, offset=100
)
