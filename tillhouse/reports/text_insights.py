"""Reports on the scoring pipeline: translation impact, top sentiment terms and accuracy against human labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import mean_score, alias_expressions, safe_divide
from tillhouse.layers.silver import USABLE_FEEDBACK, get_first_product_per_campaign
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.scratch import materialize
from tillhouse.text.scoring import Scorer, extract_comment_texts
from tillhouse.text.sentiment import attach_scores, label, score_words
from tillhouse.text.translation import translate


def translation_effect(feedback_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Compare the labels and scores of bronze feedback with and without translation, per language."""
    usable_df = feedback_df.filter(USABLE_FEEDBACK)
    translations_df = materialize(
        translate(
            extract_comment_texts(usable_df), scorer.profiles, scorer.replies
        ).selectExpr(
            "id",
            "coalesce(lang, 'unknown') AS lang",
            "if(outcome = 'translated', english_text, NULL) AS text",
        )
    )
    original_scores_df = scorer.scores_as_written(usable_df).withColumnRenamed(
        "sentiment_score", "written"
    )
    translated_scores_df = scorer.rules(
        translations_df.filter("text IS NOT NULL").select("id", "text"), scorer.lexicon
    )
    scores_df = (
        translations_df.selectExpr("id", "lang", "text IS NOT NULL AS is_translated")
        .join(original_scores_df, "id", "left")
        .join(translated_scores_df, "id", "left")
        .selectExpr(
            "lang",
            "CAST(coalesce(written, 0) AS decimal(5,4)) AS before",
            "CAST(coalesce(if(is_translated, sentiment_score, written), 0) AS decimal(5,4)) AS after",
        )
    )
    return (
        scores_df.groupBy(
            "lang",
            label("before").alias("label_untranslated"),
            label("after").alias("label_translated"),
        )
        .agg(
            *alias_expressions(
                feedback_count="count(*)",
                shift="sum(CAST(after - before AS decimal(8,4)))",
            )
        )
        .withColumn("avg_score_shift", mean_score("shift", "feedback_count"))
        .drop("shift")
    )


def top_sentiment_terms(
    feedback_df: DataFrame, mapping_df: DataFrame, scorer: Scorer, top_n: int = 5
) -> DataFrame:
    """Return the lexicon terms that most raise and most lower the scores of each product's bronze feedback."""
    products_df = get_first_product_per_campaign(mapping_df).filter(
        "product IS NOT NULL"
    )
    usable_df = lookup_join(
        feedback_df.filter(USABLE_FEEDBACK),
        products_df,
        ["campaign_id"],
        "inner",
        spread_by=["id"],
    )
    terms_df = (
        score_words(scorer.english_texts(usable_df, "product"), scorer.lexicon)
        .groupBy("product", "term")
        .agg(
            *alias_expressions(
                occurrences="count(*)", contribution="CAST(sum(value) AS decimal(28,8))"
            )
        )
        .filter("contribution <> 0")
        .withColumn("direction", F.expr("if(contribution > 0, 'positive', 'negative')"))
    )
    top_terms_df = top_n_per_group(
        terms_df,
        ["product", "direction"],
        [F.abs("contribution").desc(), "term"],
        top_n,
    )
    return top_terms_df.select(
        "product", "direction", "row_no", "term", "occurrences", "contribution"
    )


def rule_accuracy(labelled_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Return the confusion matrix of human labels against predicted labels, per human-annotated language."""
    samples_df = labelled_df.filter(
        "human_label IS NOT NULL AND comment <> ''"
    ).withColumnRenamed("sample_id", "id")
    ground_truth_df = samples_df.selectExpr(
        "id", "coalesce(lang, 'unknown') AS lang", "human_label"
    )
    label_share = safe_divide(
        "comment_count", "sum(comment_count) OVER (PARTITION BY lang, human_label)"
    )
    return (
        attach_scores(ground_truth_df, scorer.scores(samples_df))
        .groupBy("lang", "human_label", "sentiment_label")
        .agg(*alias_expressions(comment_count="count(*)"))
        .withColumn("label_share", label_share)
    )
