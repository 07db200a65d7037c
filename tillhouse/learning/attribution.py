"""Sentiment attribution for products that are promoted together."""

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import sum_columns
from tillhouse.operators.ridge import solve_ridge
from tillhouse.reports.feedback import feedback_per_promoted_product


def product_effects(
    feedback: DataFrame,
    mapping: DataFrame,
    penalty: float = 1.0,
    tolerance: float = 0.001,
) -> DataFrame:
    """Fit each product's ``effect`` by ridge regression, modelling a comment's score as its campaign's mean effect.

    The L2 ``penalty`` makes the solution unique and shrinks rarely rated products toward 0. All silver rows of a
    campaign share one prediction, so they enter the regression as one sample: their mean, weighted by row count.
    """
    pairs = feedback_per_promoted_product(
        feedback.filter("sentiment_score IS NOT NULL"), mapping
    )
    design_matrix = pairs.selectExpr(
        "campaign_id AS sample",
        "product AS feature",
        "1D / product_count AS value",
        "double(scored_count) AS weight",
        "double(score_total) / scored_count AS target",
    )
    effects = solve_ridge(design_matrix, penalty, tolerance).toDF("product", "effect")
    return (
        pairs.groupBy("product")
        .agg(*sum_columns("feedback_count"))
        .join(effects, "product")
    )
