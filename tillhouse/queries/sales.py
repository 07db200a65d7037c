"""Sales dashboard queries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.layers.gold import sales_by_month, sales_by_product
from tillhouse.layers.silver import VALID_SALE, standardize_sales
from tillhouse.queries.dataset import Dataset
from tillhouse.reports import sales, sketches
from tillhouse.scratch import materialize

# Typical monthly sales requests: unfiltered, filtered by country with an offset, and filtered by country and product.
MONTHLY_REQUESTS = {
    "all": {},
    "country": {"country": "Brevonne", "product": "", "limit": 500, "offset": 50},
    "both": {"country": "Brevonne", "product": "Ember Drumsticks"},
}


def page_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a page of monthly sales, latest month first, for each request in ``MONTHLY_REQUESTS``."""
    monthly_sales = materialize(_get_monthly_sales(spark, data_dir))
    pages = (
        sales.page_sales_by_month(monthly_sales, **request).select(
            F.lit(name).alias("request"), "*"
        )
        for name, request in MONTHLY_REQUESTS.items()
    )
    return reduce(DataFrame.unionByName, pages)


def rank_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by all-time revenue, highest first."""
    return sales.rank_products(
        sales_by_product(Dataset(spark, data_dir).silver_sales())
    )


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all-time revenue, quantity and transaction count by country."""
    return sales.revenue_by(_get_monthly_sales(spark, data_dir), "country")


def revenue_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, quantity and transaction count by calendar month."""
    return sales.revenue_by(_get_monthly_sales(spark, data_dir), "year", "month")


def sales_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales measures and distinct buyers for every combination of month, country and product filters."""
    return sales.dashboard_totals(Dataset(spark, data_dir).silver_sales())


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth, year-over-year growth and year-to-date revenue per product and month."""
    return sales.revenue_growth(_get_monthly_sales(spark, data_dir))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue per country and month, with their revenue share."""
    return sales.top_products_per_country(_get_monthly_sales(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store buyer sketches per month and country, then use them to estimate distinct buyers for every rollup."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store()
    # Duplicate sales cannot change a distinct count, so skip deduplication to avoid a shuffle.
    store.save(
        sketches.BUYER_SKETCHES,
        sketches.build_buyer_sketches(
            standardize_sales(dataset.sales().filter(VALID_SALE))
        ),
    )
    return sketches.estimate_distinct_buyers(store.read(sketches.BUYER_SKETCHES))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each product's sale amounts."""
    return sketches.amount_quantiles(Dataset(spark, data_dir).silver_sales())


def _get_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_month(Dataset(spark, data_dir).silver_sales())
