"""Marketing dashboard queries: sentiment by campaign and product, and campaign sales performance."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers.gold import feedback_by_campaign
from tillhouse.queries.dataset import Dataset
from tillhouse.reports import campaigns, feedback, sketches


def rank_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all campaigns by descending feedback volume and include their mean sentiment."""
    return feedback.rank_campaigns(
        feedback_by_campaign(Dataset(spark, data_dir).silver_feedback())
    )


def sentiment_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feedback volume, mean sentiment and label distribution per product."""
    return feedback.sentiment_by_product(Dataset(spark, data_dir).silver_feedback())


def campaign_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and cumulative feedback volume and sentiment per campaign."""
    return feedback.campaign_sentiment_trend(Dataset(spark, data_dir).silver_feedback())


def campaign_worst_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most negative comments per campaign for follow-up."""
    return feedback.campaign_worst_comments(Dataset(spark, data_dir).silver_feedback())


def sentiment_by_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by product, attributing feedback to every product its campaign promotes."""
    dataset = Dataset(spark, data_dir)
    return feedback.sentiment_by_all_products(
        dataset.silver_feedback(), dataset.mapping()
    )


def product_month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, feedback volume and sentiment per product."""
    dataset = Dataset(spark, data_dir)
    return campaigns.product_month_scorecard(
        dataset.silver_sales(), dataset.silver_feedback()
    )


def sentiment_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by country, using the country of each comment author's latest purchase."""
    dataset = Dataset(spark, data_dir)
    return campaigns.sentiment_by_market(
        dataset.silver_sales(), dataset.silver_feedback()
    )


def campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure conversion by sentiment: how often feedback authors buy the promoted product in the following week."""
    dataset = Dataset(spark, data_dir)
    return campaigns.campaign_conversion(
        dataset.silver_sales(), dataset.silver_feedback()
    )


def campaign_sales_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promoted product's revenue in a campaign's first four weeks with the preceding four weeks."""
    dataset = Dataset(spark, data_dir)
    return campaigns.campaign_sales_lift(
        dataset.silver_sales(), dataset.feedback(), dataset.mapping()
    )


def campaign_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns connected by shared products, since their effects on sales are confounded."""
    return campaigns.campaign_overlap_groups(Dataset(spark, data_dir).mapping())


def approx_frequent_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent comments that account for at least 0.1% of all comments."""
    return sketches.frequent_comments(Dataset(spark, data_dir).feedback())
