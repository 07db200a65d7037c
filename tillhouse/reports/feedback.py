"""Marketing dashboard reports. ``feedback`` is silver, ``by_campaign`` is gold and ``mapping`` is bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import week_start
from tillhouse.functions.numbers import (
    SCORE_AGGREGATES,
    mean_score,
    alias_expressions,
    sum_columns,
)
from tillhouse.layers.silver import get_campaign_product_pairs
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import number_rows, top_n_per_group
from tillhouse.scratch import materialize

FEEDBACK_AGGREGATES = {"feedback_count": "count(*)", **SCORE_AGGREGATES}


def label_count_exprs(*labels: str) -> dict[str, str]:
    return {
        f"{label}_count": f"count_if(sentiment_label = '{label}')" for label in labels
    }


def rank_campaigns(by_campaign: DataFrame) -> DataFrame:
    """Rank all campaigns by feedback count, highest first."""
    sort_cols = [F.desc("feedback_count"), "campaign_id", F.asc_nulls_last("product")]
    return number_rows(by_campaign, sort_cols).orderBy("row_no")


def sentiment_by_product(feedback: DataFrame) -> DataFrame:
    """Compute feedback count, mean score and label counts per product. Null products form one group."""
    label_counts = label_count_exprs("positive", "neutral", "negative")
    totals = feedback.groupBy("product").agg(
        *alias_expressions(FEEDBACK_AGGREGATES, label_counts)
    )
    return totals.select(
        "product",
        "feedback_count",
        mean_score().alias("avg_sentiment_score"),
        *label_counts,
    )


def campaign_sentiment_trend(feedback: DataFrame) -> DataFrame:
    """Compute weekly and cumulative feedback count and sentiment per campaign.

    Running totals use weekly aggregates rather than raw rows, so each window partition has at most one row per week.
    """
    label_counts = label_count_exprs("positive", "negative")
    running_window = "OVER (PARTITION BY campaign_id ORDER BY week_start)"
    weekly_totals = (
        feedback.filter("campaign_id IS NOT NULL AND feedback_date IS NOT NULL")
        .groupBy("campaign_id", week_start("feedback_date").alias("week_start"))
        .agg(*alias_expressions(FEEDBACK_AGGREGATES, label_counts))
        .selectExpr(
            "*",
            *(
                f"sum({name}) {running_window} AS running_{name}"
                for name in FEEDBACK_AGGREGATES
            ),
        )
    )
    return weekly_totals.select(
        "campaign_id",
        "week_start",
        "feedback_count",
        *label_counts,
        mean_score().alias("avg_sentiment_score"),
        F.col("running_feedback_count").alias("running_count"),
        mean_score("running_score_total", "running_scored_count").alias(
            "running_avg_score"
        ),
    )


def campaign_worst_comments(feedback: DataFrame, keep: int = 3) -> DataFrame:
    """Return the ``keep`` most negative comments per campaign, in their original language."""
    negative_feedback = feedback.filter(
        "campaign_id IS NOT NULL AND sentiment_label = 'negative'"
    )
    most_negative = top_n_per_group(
        negative_feedback, ["campaign_id"], ["sentiment_score", "source_id"], keep
    )
    return most_negative.select(
        "campaign_id",
        "row_no",
        "source_id",
        "username",
        "feedback_date",
        "comment",
        "sentiment_score",
    )


def feedback_per_promoted_product(feedback: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return campaign totals and ``product_count`` for each campaign-product pair whose campaign has feedback.

    Feedback is pre-aggregated by campaign, so the join does not duplicate individual feedback rows per product.
    """
    pairs = get_campaign_product_pairs(mapping)
    product_counts = pairs.groupBy("campaign_id").agg(
        F.count("*").alias("product_count")
    )
    campaign_totals = materialize(
        feedback.groupBy("campaign_id")
        .agg(*alias_expressions(FEEDBACK_AGGREGATES))
        .join(product_counts, "campaign_id")
    )
    return lookup_join(
        pairs, campaign_totals, ["campaign_id"], "inner", spread_by=["product"]
    )


def sentiment_by_all_products(feedback: DataFrame, mapping: DataFrame) -> DataFrame:
    """Attribute feedback to every product in its campaign. ``shared_count`` splits each row evenly among them."""
    totals = (
        feedback_per_promoted_product(feedback, mapping)
        .groupBy("product")
        .agg(
            *sum_columns(*FEEDBACK_AGGREGATES),
            *alias_expressions(
                campaign_count="count(*)",
                shared_count="sum(feedback_count / product_count)",
            ),
        )
    )
    avg_score = mean_score().alias("avg_sentiment_score")
    return totals.select(
        "product", "feedback_count", "campaign_count", avg_score, "shared_count"
    )
