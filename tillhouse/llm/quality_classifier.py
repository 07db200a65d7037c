"""A document quality classifier: a small, interpretable rule ensemble trained on statistics of labeled texts."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import repetition
from tillhouse.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tillhouse.llm.words import Words, compute_text_features
from tillhouse.scratch import materialize

MAX_TRAINING_ROWS = 30_000

# Each byte set defines a feature: its fraction of a text's word characters.
# Non-ASCII characters are counted by their single UTF-8 lead byte.
_CHARACTER_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "pause_share": b".,;:",
    "exclamation_share": b"!?",
    "other_punctuation_share": string.punctuation.encode().translate(None, b".,;:!?"),
    "non_ascii_share": bytes(range(0xC0, 0x100)),
}
_WORD_STATISTICS = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
)
STATISTICS_TYPE = pa.struct(
    [
        (name, pa.float64())
        for name in (
            *_WORD_STATISTICS,
            *_CHARACTER_CLASSES,
            *repetition.RATIO_THRESHOLDS,
        )
    ]
)


def text_statistics(spark: SparkSession) -> Column:
    """Compute a ``STATISTICS_TYPE`` struct over the full ``text``. All fields are 0 for null or blank text."""
    return compute_text_features(spark, _compute_statistics, STATISTICS_TYPE)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    **options,
) -> RuleEnsemble:
    """Train a classifier to predict the 0/1 ``label_col`` from text alone, passing ``options`` to ``fit_rule_ensemble``.

    The model is fitted on the driver, using the statistics of at most ``max_training_rows`` labeled documents.
    Documents are sampled by a hash of their id, so the model does not depend on partitioning or row order. Labels that
    are null, conflicting or have no matching document are ignored, and duplicate rows count once. If there are no
    labels, every text scores 0.5.
    """
    valid_labels = materialize(
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Downsample to just above the limit first, so the top-k does not collect that many rows from every partition.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_labels = valid_labels.filter(
        sample_key * valid_labels.count() <= 1.1 * max_training_rows
    )
    training_labels = sampled_labels.orderBy(sample_key, "doc_id").limit(
        max_training_rows
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(training_labels), "doc_id")
        .select(
            "doc_id", "label", text_statistics(docs.sparkSession).alias("statistics")
        )
        .select("doc_id", "label", "statistics.*")
        .distinct()
    )
    table = examples.orderBy(*examples.columns).limit(max_training_rows).toArrow()
    features = {name: table[name].to_numpy() for name in STATISTICS_TYPE.names}
    return fit_rule_ensemble(features, table["label"].to_numpy(), **options)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``) without a shuffle.

    Only the text is read, and null text is scored as empty. Each row is scored independently, regardless of its id.
    Existing columns with the same name as an output column are overwritten.
    """
    scored_docs = docs.withColumn("score", text_statistics(docs.sparkSession))
    scored_docs = scored_docs.withColumn("score", model.probability(F.col("score")))
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def _compute_statistics(words: Words) -> dict[str, np.ndarray]:
    repetition_stats = repetition.measure(words)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(repetition_stats["word_chars"], 1)
    term_doc_keys, term_counts = np.unique(
        words.codes * words.n_texts + words.text_of, return_counts=True
    )
    max_term_counts = np.zeros(words.n_texts, np.int64)
    np.maximum.at(max_term_counts, term_doc_keys % words.n_texts, term_counts)
    return {
        **repetition_stats,
        **{
            name: words.count_bytes(byte_set) / n_chars
            for name, byte_set in _CHARACTER_CLASSES.items()
        },
        "n_words": words.counts.astype(float),
        "mean_word_length": repetition_stats["word_chars"] / n_words,
        "words_per_line": words.counts / np.maximum(repetition_stats["n_lines"], 1),
        "short_word_share": words.total(words.lengths <= 3) / n_words,
        "long_word_share": words.total(words.lengths >= 15) / n_words,
        "distinct_word_share": np.bincount(
            term_doc_keys % words.n_texts, minlength=words.n_texts
        )
        / n_words,
        "top_word_share": max_term_counts / n_words,
    }
