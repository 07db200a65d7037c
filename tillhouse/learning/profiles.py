"""Trigram profiles for language detection, built from labelled comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.words import trigrams
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import repartition_if_small
from tillhouse.scratch import materialize


def language_profiles(labelled: DataFrame) -> DataFrame:
    """Return (``gram``, ``lang``, ``weight``) for every trigram of each language in the training comments.

    The weight is ten times the log of the trigram's frequency per 10,000 trigrams in its language. This normalization
    keeps languages with little training data from being outweighed by those with more.
    """
    examples = labelled.filter(
        "NOT is_holdout AND comment IS NOT NULL AND lang IS NOT NULL"
    )
    ngrams = repartition_if_small(examples).select(
        "lang", F.explode(trigrams("comment")).alias("gram")
    )
    counts = materialize(ngrams.groupBy("lang", "gram").count())
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    weight = "int(ceil(10 * log1p(10000 * count / total))) AS weight"
    return lookup_join(
        counts, totals, ["lang"], "inner", spread_by=["gram"]
    ).selectExpr("gram", "lang", weight)
