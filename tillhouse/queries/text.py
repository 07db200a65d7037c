"""Language detection, translation and sentiment queries over bronze comments."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.dataset import Dataset
from tillhouse.reports import text_insights
from tillhouse.text import translation
from tillhouse.text.full_rules import score_texts_fully
from tillhouse.text.language import detect_languages
from tillhouse.text.scoring import Scorer, extract_comment_texts
from tillhouse.text.sentiment import attach_scores


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's detected language and its total n-gram match weight."""
    dataset = Dataset(spark, data_dir)
    return detect_languages(
        extract_comment_texts(dataset.feedback()), dataset.table("language_profiles")
    )


def translate_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's cached English translation, falling back to the original text, with the outcome."""
    dataset = Dataset(spark, data_dir)
    scorer = dataset.scorer()
    return translation.translate(
        extract_comment_texts(dataset.feedback()), scorer.profiles, scorer.replies
    )


def translation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct untranslated non-English comments, with the number of feedback rows each affects."""
    dataset = Dataset(spark, data_dir)
    scorer = dataset.scorer()
    return translation.get_translation_backlog(
        extract_comment_texts(dataset.feedback()), scorer.profiles, scorer.replies
    )


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each comment's original text using the five base sentiment rules."""
    dataset = Dataset(spark, data_dir)
    return _score_untranslated(dataset, dataset.scorer())


def sentiment_score_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each comment's original text, adding rules for idioms, emoticons, emoji and question marks."""
    dataset = Dataset(spark, data_dir)
    return _score_untranslated(dataset, dataset.scorer(score_texts_fully))


def translation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sentiment labels with and without translation, per language."""
    dataset = Dataset(spark, data_dir)
    return text_insights.translation_effect(dataset.feedback(), dataset.scorer())


def strongest_sentiment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five positive and top five negative terms by sentiment contribution."""
    dataset = Dataset(spark, data_dir)
    return text_insights.top_sentiment_terms(
        dataset.feedback(), dataset.mapping(), dataset.scorer()
    )


def sentiment_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare labels from the detection, translation and scoring pipeline with human labels, per language."""
    dataset = Dataset(spark, data_dir)
    return text_insights.rule_accuracy(
        dataset.table("labelled_comments"), dataset.scorer()
    )


def _score_untranslated(dataset: Dataset, scorer: Scorer) -> DataFrame:
    feedback = dataset.feedback()
    return attach_scores(
        extract_comment_texts(feedback).select("id"), scorer.scores_as_written(feedback)
    )
