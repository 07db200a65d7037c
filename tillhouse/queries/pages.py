"""Paginated queries over the bronze and silver tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers.silver import USABLE_FEEDBACK, clean_feedback
from tillhouse.operators.paging import MAX_LIMIT, page
from tillhouse.queries.dataset import Dataset
from tillhouse.scratch import materialize


def page_bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50 bronze sales at offset 1000, ordered by id."""
    return page(Dataset(spark, data_dir).sales(), ["id"], offset=1000)


def page_bronze_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of bronze feedback, ordered by id."""
    return page(Dataset(spark, data_dir).feedback(), ["id"])


def page_campaign_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of the campaign-product mapping, ordered by id."""
    return page(Dataset(spark, data_dir).mapping(), ["id"])


def page_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of silver sales, in ingestion order."""
    return page(Dataset(spark, data_dir).silver_sales(), ["source_id"])


def page_silver_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ``MAX_LIMIT`` silver feedback rows at offset 100, in ingestion order.

    Scoring neither drops nor reorders rows, so pagination is applied first and only that page's comments are scored.
    """
    dataset = Dataset(spark, data_dir)
    bronze_page = materialize(
        page(
            dataset.feedback().filter(USABLE_FEEDBACK),
            ["id"],
            limit=MAX_LIMIT,
            offset=100,
        )
    )
    cleaned = clean_feedback(
        bronze_page, dataset.mapping(), dataset.scorer().for_batch(bronze_page)
    )
    row_numbers = bronze_page.selectExpr("row_no", "id AS source_id")
    return (
        cleaned.join(row_numbers, "source_id")
        .select("row_no", *cleaned.columns)
        .orderBy("row_no")
        .limit(MAX_LIMIT)
    )
