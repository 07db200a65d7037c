import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
)
from tillhouse.llm.quality_classifier import score_quality, train_quality_model
from tillhouse.llm.queries import compute_quality_scores
from tillhouse.llm.rule_ensemble import fit_rule_ensemble, lasso_logistic

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_labelled_texts(ids: range) -> list[tuple]:
    """Generate synthetic (id, text, label) rows, with every third text corrupted and labelled as low quality."""
    corruptions = {0: str.upper, 3: lambda text: text.replace(" ", " 404 ")}
    return [
        (i, corruptions.get(i % 6, str)(generate_text(i, 30 + i % 50)), int(i % 3 > 0))
        for i in ids
    ]


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design_matrix = np.column_stack([np.ones(2000, bool), rng.random((2000, 30)) < 0.4])
    labels = (
        rng.random(2000)
        < 1 / (1 + np.exp(1 - 3 * design_matrix[:, 1] + 2 * design_matrix[:, 2]))
    ).astype(float)
    weights = lasso_logistic(design_matrix, labels, strength=0.02)
    gradient = (
        design_matrix.T @ (1 / (1 + np.exp(-(design_matrix @ weights))) - labels) / 2000
    )
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        np.allclose(gradient[:3], [0, -0.02, 0.02], atol=1e-3)
        and np.abs(gradient[3:]).max() <= 0.02
    )


def test_compiled_rules_predict_feature_interaction_on_held_out_rows(spark):
    rng = np.random.default_rng(1)
    features = {name: rng.random(3000) for name in "abcd"}
    true_labels = (features["a"] > 0.5) & (features["b"] < 0.6) | (features["c"] > 0.9)
    noisy_labels = (true_labels ^ (rng.random(3000) < 0.05)).astype(float)
    model = fit_rule_ensemble(
        {name: values[:2000] for name, values in features.items()}, noisy_labels[:2000]
    )
    held_out_df = spark.createDataFrame(pa.table(features).slice(2000))
    scores = np.array(
        held_out_df.select(model.probability(F.struct(*"abcd"))).collect()
    ).ravel()
    assert ((scores > 0.5) == true_labels[2000:]).mean() > 0.97
    assert any(len(rule) > 1 for rule, _ in model.rules) and " if " in str(model)


def test_sampled_training_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark,
):
    examples = make_labelled_texts(range(300))
    docs = make_documents_df(spark, [row[:2] for row in examples], clashing=True)
    labels = [(doc_id, label) for doc_id, _, label in examples[:200]]
    model = train_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_training_rows=90
    )
    invalid_labels = [(None, 1), (250, None), (251, 0), (251, 1), (252, 7), (999, 0)]
    retrained_model = train_quality_model(
        docs.union(docs),
        spark.createDataFrame(labels * 2 + invalid_labels, LABELS_SCHEMA),
        max_training_rows=90,
    )
    assert retrained_model == model
    predicted = dict(score_quality(docs, model).select("doc_id", "predicted").collect())
    assert (
        np.mean([predicted[doc_id] == label for doc_id, _, label in examples[200:]])
        >= 0.97
    )
    scores = [
        row.score
        for row in score_quality(
            make_documents_df(spark, make_edge_case_documents() + [(None, "x")]), model
        ).collect()
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


def test_scores_fall_back_to_prior_with_fewer_than_two_classes(spark):
    docs = make_documents_df(spark, [(1, "a"), (2, None)])
    labels = spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    assert {
        round(row.score, 6)
        for row in score_quality(docs, train_quality_model(docs, labels)).collect()
    } == {0.75}
    untrained_model = train_quality_model(make_documents_df(spark, []), labels)
    assert {row.score for row in score_quality(docs, untrained_model).collect()} == {
        0.5
    }
    assert score_quality(make_documents_df(spark, []), untrained_model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    result = compute_quality_scores(spark, str(data_root / "sf0.01"))
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert all(
        row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        for i, row in rows_by_id.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows_by_id.values())
    labels = read_rows(data_root / "sf0.01", "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                rows_by_id[i].predicted == label
                for i, label in labels
                if rows_by_id[i].held_out
            ]
        )
        >= 0.95
    )
