"""Discovery of sentiment terms that are missing from the lexicon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import alias_expressions
from tillhouse.functions.words import lowercase_words, tokens
from tillhouse.operators.sizing import repartition_if_small

_ROWS_PER_LABEL = {
    f"{label}_rows": f"count_if(human_label = '{label}')"
    for label in ("positive", "negative")
}


def find_candidate_terms(
    labelled: DataFrame, lexicon: DataFrame, min_rows: int = 5
) -> DataFrame:
    """Find out-of-lexicon terms, in any language, used in at least ``min_rows`` positive or negative training comments.

    ``polarity`` is the smoothed log ratio of the term's relative document frequency in positive vs. negative comments.
    """
    examples = labelled.filter(
        "NOT is_holdout AND comment IS NOT NULL AND human_label IN ('positive', 'negative')"
    )
    n_positive, n_negative = examples.agg(*alias_expressions(_ROWS_PER_LABEL)).first()
    polarity = f"ln((positive_rows + 1D) * {n_negative + 2} / ((negative_rows + 1D) * {n_positive + 2}))"
    return (
        repartition_if_small(examples, "sample_id")
        .select("human_label", tokens("comment").alias("words"))
        .select(
            "human_label",
            F.explode(F.array_distinct(lowercase_words("words"))).alias("term"),
        )
        .groupBy("term")
        .agg(*alias_expressions(_ROWS_PER_LABEL))
        .filter(f"positive_rows + negative_rows >= {min_rows}")
        .join(lexicon, "term", "left_anti")
        .withColumn("polarity", F.expr(polarity))
    )
