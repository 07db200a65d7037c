"""Machine learning jobs that train on the tables, store models or error metrics, and log evaluation results."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import forecast, segments
from tillhouse.learning.attribution import product_effects
from tillhouse.learning.classifier import (
    TextClassifier,
    language_detector,
    sentiment_classifier,
)
from tillhouse.learning.lexicon import find_candidate_terms
from tillhouse.learning.profiles import language_profiles
from tillhouse.queries.dataset import Dataset
from tillhouse.scratch import materialize

logger = logging.getLogger(__name__)

# The backtest trains on data up to this date and is evaluated on the following four weeks.
BACKTEST_CUTOFF = date(2026, 6, 2)


def train_language_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language detector on labelled comments and return predictions for the holdout set."""
    return _predict_held_out(
        Dataset(spark, data_dir), language_detector, "predicted_lang"
    )


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sentiment classifier on untranslated comments and return predictions for the holdout set."""
    return _predict_held_out(
        Dataset(spark, data_dir), sentiment_classifier, "predicted_label"
    )


def learn_lexicon_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms missing from the lexicon, with polarity estimated from human labels."""
    dataset = Dataset(spark, data_dir)
    return find_candidate_terms(
        dataset.table("labelled_comments"), dataset.table("sentiment_lexicon")
    )


def learn_language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build trigram profiles for language detection from the labelled comments."""
    return language_profiles(Dataset(spark, data_dir).table("labelled_comments"))


def forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily revenue per country and return it with a simple baseline and actuals."""
    dataset = Dataset(spark, data_dir)
    daily_forecast = materialize(
        forecast.forecast_revenue(dataset.silver_sales(), BACKTEST_CUTOFF)
    )
    store = dataset.new_store()
    store.save(
        forecast.FORECAST_ERRORS, forecast.compute_forecast_errors(daily_forecast)
    )
    for total in (
        store.read(forecast.FORECAST_ERRORS).filter("country IS NULL").collect()
    ):
        logger.info(
            "absolute error: forecast %.2f, baseline %.2f",
            total.forecast_error,
            total.baseline_error,
        )
    return daily_forecast


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a four-segment RFM (recency, frequency, monetary) model and assign each customer a segment."""
    dataset = Dataset(spark, data_dir)
    rfm_features = segments.compute_rfm_features(dataset.silver_sales())
    store = dataset.new_store()
    store.save(segments.SEGMENT_MODEL, segments.fit_segments(rfm_features))
    return segments.assign_segments(rfm_features, store.read(segments.SEGMENT_MODEL))


def product_sentiment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's effect on sentiment, given multi-product campaigns and comments that name no product."""
    dataset = Dataset(spark, data_dir)
    return product_effects(dataset.silver_feedback(), dataset.mapping())


def _predict_held_out(
    dataset: Dataset, classifier: TextClassifier, name: str
) -> DataFrame:
    store = dataset.new_store()
    predictions = classifier.train_and_test(store, dataset.table("labelled_comments"))
    for row in store.read(classifier.accuracy_table).collect():
        logger.info(
            "%s: %d of %d held-out %r comments right",
            classifier.name,
            row.correct,
            row.comments,
            row.label,
        )
    return predictions.withColumnRenamed("predicted", name)
