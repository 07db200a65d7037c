"""Naive Bayes text classifiers with models stored as tables.

Training is a count aggregation and prediction is a join, so the vocabulary can scale with the data. Log probabilities
are stored as fixed-point integers (millionths), so sums are order-independent and equal texts get equal labels.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import alias_expressions, safe_divide
from tillhouse.functions.words import normalize_apostrophes, trigrams
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import repartition_if_small
from tillhouse.scratch import materialize
from tillhouse.sources.store import Store
from tillhouse.tables import Table

SMOOTHING = 0.3

# Negators, contrast words and conjunctions in English, French, Spanish and German.
NEGATORS = "not no never nothing without pas jamais rien sans nunca nada sin nicht nie nichts kein keine ohne".split()
CONTRAST_WORDS = "but mais pero aber".split()
CONJUNCTIONS = "and et y und".split()

_MAX_LABELS = 1000
_FIXED_POINT_SCALE = 1_000_000
# Bias feature that occurs once in every text; its weights are the class priors.
_PRIOR_FEATURE = ""


def language_features(text: str) -> Column:
    """Extract character trigrams."""
    return trigrams(text)


def opinion_features(text: str) -> Column:
    """Extract distinct words and emoji, prefixed ``!`` after a negator in their clause and ``<`` before a contrast."""
    token_pattern = r"[\p{L}\p{M}\x27]++|\p{So}|[:;]-?[()]"
    negator_pattern = rf"\b(?:{'|'.join(NEGATORS)})\b|n\x27t\b"
    clause_delimiter = rf"[.,!?\n]|\b(?:{'|'.join(CONJUNCTIONS)})\b"
    parts = rf"split(lower({normalize_apostrophes(text)}), r'(?U)\b(?=(?:{'|'.join(CONTRAST_WORDS)})\b)')"
    plain_tokens = f"regexp_extract_all(regexp_replace(clause, r'(?sU)({negator_pattern}).*', '$1'), r'{token_pattern}', 0)"
    negated_tokens = f"regexp_extract_all(regexp_extract(clause, r'(?sU)(?:{negator_pattern})(.*)'), r'{token_pattern}', 0)"
    clause_tokens = (
        f"concat({plain_tokens}, transform({negated_tokens}, w -> '!' || w))"
    )
    part_tokens = f"flatten(transform(split(part, r'(?U){clause_delimiter}'), clause -> {clause_tokens}))"
    tagged_tokens = f"transform(reverse({parts}), (part, later) -> transform({part_tokens}, w -> if(later > 0, '<', '') || w))"
    return F.expr(f"array_distinct(flatten({tagged_tokens}))")


@dataclass(frozen=True)
class TextClassifier:
    """Predicts the ``label`` column from ``features`` extracted from the ``comment`` column."""

    name: str
    label: str
    features: Callable[[str], Column]

    @property
    def model_table(self) -> Table:
        """The model table: one row per feature, with one weight per label. The priors row also stores label names."""
        return Table(
            self.name,
            "model",
            {
                "feature": "string",
                "weights": "array<bigint>",
                "labels": "array<string>",
            },
        )

    @property
    def accuracy_table(self) -> Table:
        columns = {
            "label": "string",
            "comments": "bigint",
            "correct": "bigint",
            "accuracy": "double",
        }
        return Table(f"{self.name}_accuracy", "model", columns)

    def train_and_test(self, store: Store, labelled: DataFrame) -> DataFrame:
        """Train on non-holdout rows, save the model and its holdout accuracy, and return the holdout predictions."""
        store.save(self.model_table, self.train(labelled.filter("NOT is_holdout")))
        holdout = labelled.filter("is_holdout AND comment IS NOT NULL")
        predictions = self.predict(holdout, store.read(self.model_table))
        holdout_results = materialize(
            holdout.select("sample_id", self.label).join(predictions, "sample_id")
        )
        store.save(self.accuracy_table, self.accuracy(holdout_results))
        return holdout_results

    def train(self, labelled: DataFrame) -> DataFrame:
        examples = labelled.filter(f"comment IS NOT NULL AND {self.label} IS NOT NULL")
        counts = materialize(
            self._occurrences(examples, "sample_id", self.label)
            .groupBy("feature", F.col(self.label).alias("label"))
            .agg(F.count("*").alias("occurrences"))
        )
        label_stats = (
            counts.groupBy("label")
            .agg(
                *alias_expressions(
                    texts=f"sum(if(feature = '{_PRIOR_FEATURE}', occurrences, 0))",
                    occurrences="sum(occurrences)",
                )
            )
            .orderBy("label")
            .take(_MAX_LABELS + 1)
        )
        if len(label_stats) > _MAX_LABELS:
            raise ValueError(
                f"{self.label} has more than {_MAX_LABELS} distinct values"
            )
        vocab_size = counts.select("feature").distinct().count()
        n_texts = sum(row.texts for row in label_stats)

        def compute_weight(row) -> Column:
            feature_count = F.sum(
                F.when(F.col("label") == row.label, F.col("occurrences")).otherwise(0)
            )
            log_likelihood = F.log(
                (feature_count + SMOOTHING)
                / (row.occurrences - row.texts + SMOOTHING * vocab_size)
            )
            log_prior = math.log(row.texts / n_texts)
            return (
                F.when(F.col("feature") == _PRIOR_FEATURE, log_prior).otherwise(
                    log_likelihood
                )
                * _FIXED_POINT_SCALE
            ).cast("bigint")

        label_names = F.when(
            F.col("feature") == _PRIOR_FEATURE,
            F.lit([row.label for row in label_stats]),
        )
        return (
            counts.groupBy("feature")
            .agg(F.array(*map(compute_weight, label_stats)).alias("weights"))
            .withColumn("labels", label_names)
        )

    def predict(
        self, comments: DataFrame, model: DataFrame, key: str = "sample_id"
    ) -> DataFrame:
        """Return the ``predicted`` label per unique ``key``. Texts with no known features get the majority class."""
        priors = model.filter(F.col("feature") == _PRIOR_FEATURE).first()
        if priors is None and not comments.isEmpty():
            raise ValueError(f"{self.name} was trained without any labelled comment")
        labels = priors.labels if priors else [""]
        occurrences = self._occurrences(comments, key)
        weighted = lookup_join(
            occurrences, model.drop("labels"), ["feature"], "inner", spread_by=[key]
        )
        totals = f"array({', '.join(f'sum(weights[{index}])' for index in range(len(labels)))})"
        best_index = F.expr("int(array_position(totals, array_max(totals))) - 1")
        scores = weighted.groupBy(key).agg(*alias_expressions(totals=totals))
        return scores.select(key, F.get(F.lit(labels), best_index).alias("predicted"))

    def accuracy(self, predictions: DataFrame) -> DataFrame:
        """Compute the fraction of correct predictions for each true label."""
        return (
            predictions.filter(f"{self.label} IS NOT NULL")
            .groupBy(F.col(self.label).alias("label"))
            .agg(
                *alias_expressions(
                    comments="count(*)", correct=f"count_if(predicted = {self.label})"
                )
            )
            .withColumn("accuracy", safe_divide("correct", "comments"))
        )

    def _occurrences(
        self, comments: DataFrame, key: str, *extra_columns: str
    ) -> DataFrame:
        features = F.array_append(self.features("comment"), _PRIOR_FEATURE)
        return repartition_if_small(comments, key).select(
            key, *extra_columns, F.explode(features).alias("feature")
        )


language_detector = TextClassifier("language_detector", "lang", language_features)
sentiment_classifier = TextClassifier(
    "sentiment_classifier", "human_label", opinion_features
)
