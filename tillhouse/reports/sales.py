"""Sales dashboard reports. ``monthly_df`` and ``product_sales_df`` are the gold sales tables; ``sales`` is silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key, format_month_key
from tillhouse.functions.numbers import (
    mean_price,
    to_money,
    alias_expressions,
    safe_divide,
    sum_columns,
)
from tillhouse.operators.ordering import number_rows, top_n_per_group
from tillhouse.operators.paging import DEFAULT_LIMIT, page, apply_optional_filters
from tillhouse.operators.sizing import estimate_partitions
from tillhouse.scratch import materialize

_REVENUE_AGGREGATE = {"total_revenue": to_money("sum(total_revenue)")}
# A sale takes only a few bytes on disk, but expands to up to eight per-buyer aggregate rows in memory.
_DASHBOARD_BYTES_PER_TASK = 3 << 20


def rank_products(product_sales_df: DataFrame) -> DataFrame:
    """Rank all products by all-time revenue, highest first."""
    return number_rows(product_sales_df, [F.desc("total_revenue"), "product"]).orderBy(
        "row_no"
    )


def page_sales_by_month(
    monthly_df: DataFrame,
    country: str | None = None,
    product: str | None = None,
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
) -> DataFrame:
    """Return a page of monthly sales, latest month first, optionally filtered by country and product."""
    order_by = [F.desc("year"), F.desc("month"), "country", "product"]
    return page(
        apply_optional_filters(monthly_df, country=country, product=product),
        order_by,
        limit,
        offset,
    )


def revenue_by(monthly_df: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate revenue, quantity and transactions by any subset of year, month, country and product."""
    return monthly_df.groupBy(*dimensions).agg(
        *alias_expressions(_REVENUE_AGGREGATE),
        *sum_columns("total_quantity", "num_transactions"),
    )


def dashboard_totals(sales: DataFrame) -> DataFrame:
    """Compute sales measures and exact distinct buyer counts for every combination of month, country and product.

    A null dimension means "all". Each buyer's sales are first aggregated by month, per product and across all products.
    Months and countries are then rolled up per product. This avoids skew from a shared account landing in one task, and
    because the partition count scales with the input, the data per task does not grow with it.
    """

    def add_rollup_rows(df: DataFrame, dimension: str) -> DataFrame:
        return df.withColumn(dimension, F.expr(f"explode(array({dimension}, NULL))"))

    dimensions = ["month_no", "country", "product"]
    measure_cols = [
        "total_revenue",
        "total_quantity",
        "price_total",
        "num_transactions",
    ]
    num_partitions = estimate_partitions(sales, _DASHBOARD_BYTES_PER_TASK)
    month_partitioned_df = sales.withColumn(
        "month_no", month_key("sale_date")
    ).repartition(num_partitions, "username", "month_no")
    agg_exprs = alias_expressions(
        total_revenue="sum(total_amount_calc)",
        total_quantity="sum(quantity)",
        price_total="sum(unit_price)",
        num_transactions="count(*)",
    )
    monthly_df = (
        add_rollup_rows(month_partitioned_df, "product")
        .groupBy(*dimensions, "username")
        .agg(*agg_exprs)
    )
    product_partitioned_df = monthly_df.repartition(
        num_partitions, "username", "product"
    )
    buyer_totals_df = (
        add_rollup_rows(add_rollup_rows(product_partitioned_df, "month_no"), "country")
        .groupBy(*dimensions, "username")
        .agg(*sum_columns(*measure_cols))
    )
    totals_df = buyer_totals_df.groupBy(*dimensions).agg(
        *sum_columns(*measure_cols), F.count("*").alias("buyers")
    )
    return totals_df.select(
        format_month_key("month_no").alias("sale_month"),
        "country",
        "product",
        *alias_expressions(total_revenue=to_money("total_revenue")),
        "total_quantity",
        mean_price().alias("avg_unit_price"),
        "num_transactions",
        "buyers",
    )


def revenue_growth(monthly_df: DataFrame) -> DataFrame:
    """Compute month-over-month growth, year-over-year growth and year-to-date revenue for each product.

    The window frames use calendar months, not rows, so a month without sales counts as 0. A product has at most one row
    per month, which bounds the size of its window partition.
    """

    def lagged_revenue_sql(months: int) -> str:
        frame = f"ORDER BY year * 12 + month RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING"
        return to_money(f"sum(total_revenue) OVER (PARTITION BY product {frame})")

    revenue_df = monthly_df.groupBy("product", "year", "month").agg(
        *alias_expressions(_REVENUE_AGGREGATE)
    )
    lagged_df = revenue_df.select(
        "*",
        *alias_expressions(
            previous_month_revenue=lagged_revenue_sql(1),
            previous_year_revenue=lagged_revenue_sql(12),
        ),
    )
    return lagged_df.select(
        "*",
        safe_divide(
            "total_revenue - previous_month_revenue", "previous_month_revenue"
        ).alias("month_growth"),
        safe_divide(
            "total_revenue - previous_year_revenue", "previous_year_revenue"
        ).alias("year_growth"),
        *alias_expressions(
            year_to_date_revenue=to_money(
                "sum(total_revenue) OVER (PARTITION BY product, year ORDER BY month)"
            )
        ),
    )


def top_products_per_country(monthly_df: DataFrame, keep: int = 3) -> DataFrame:
    """Return the top ``keep`` products by revenue per country and month, with their share of the group's revenue."""
    market_keys = ["year", "month", "country"]
    revenue_df = materialize(
        monthly_df.select(*market_keys, "product", "total_revenue")
    )
    top_products_df = top_n_per_group(
        revenue_df, market_keys, [F.desc("total_revenue"), "product"], keep
    )
    market_totals_df = revenue_df.groupBy(*market_keys).agg(
        *alias_expressions(market_revenue="sum(total_revenue)")
    )
    revenue_share = safe_divide("total_revenue", "market_revenue").alias(
        "revenue_share"
    )
    return top_products_df.join(market_totals_df, market_keys).select(
        *market_keys, "row_no", "product", "total_revenue", revenue_share
    )
