"""Accuracy tests for sketches and trained models, measured against exact values or held-out labels."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tests.row_model import InMemoryStore
from tests.support import assert_same_rows, read_table, write_dataset
from tillhouse.learning.classifier import language_detector
from tillhouse.learning.forecast import forecast_revenue
from tillhouse.queries import learning, marketing, sales
from tillhouse.queries.dataset import Dataset
from tillhouse.session import settings
from tillhouse.text.language import detect_languages


@pytest.fixture
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def silver_sales(data_dir: str) -> list[tuple]:
    reference_store = InMemoryStore(data_dir)
    reference_store.build_silver_sales()
    return list(reference_store.silver_sales.values())


def test_distinct_buyers(spark, data_dir):
    buyers = defaultdict(set)
    for username, sale_date, country, *_ in silver_sales(data_dir):
        for month in (f"{sale_date:%Y-%m}", None):
            buyers[month, country].add(username)
            buyers[month, None].add(username)
    estimates = {
        row[:2]: row[2]
        for row in sales.approx_distinct_buyers(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {key: len(users) for key, users in buyers.items()}, rel=0.05, abs=2
    )


def test_amount_quantiles(spark, data_dir):
    amounts = defaultdict(list)
    for row in sorted(silver_sales(data_dir), key=lambda row: row[7]):
        amounts[row[3]].append(row[7])
    rows = sales.approx_amount_quantiles(spark, data_dir).collect()
    assert {row.product: row.num_transactions for row in rows} == {
        key: len(values) for key, values in amounts.items()
    }
    for product, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in amounts[product]
            assert (
                bisect_right(amounts[product], estimate) >= (quantile - 0.005) * count
            )
            assert bisect_left(amounts[product], estimate) <= (quantile + 0.005) * count


def test_frequent_comments(spark, data_dir):
    counts = Counter(
        filter(
            None,
            (
                (row[4] or "").strip(" ")
                for row in read_table(data_dir, "bronze_feedback")
            ),
        )
    )
    expected = [
        (comment, count)
        for comment, count in counts.items()
        if count * 1000 >= counts.total()
    ]
    assert_same_rows(marketing.approx_frequent_comments(spark, data_dir), expected)


def test_product_effects(spark, data_dir):
    reference_store = InMemoryStore(data_dir)
    reference_store.build_silver_feedback()
    campaign_products = defaultdict(set)
    for campaign, product in reference_store.mapping.values():
        if None not in (campaign, product):
            campaign_products[campaign].add(product)
    samples = [
        (campaign_products[row[2]], float(row[5]))
        for row in reference_store.silver_feedback.values()
        if campaign_products[row[2]]
    ]
    products = sorted(
        {product for product_set, _ in samples for product in product_set}
    )
    design = np.array(
        [
            [(product in product_set) / len(product_set) for product in products]
            for product_set, _ in samples
        ]
    )
    design = design.reshape(len(samples), len(products))
    expected = np.linalg.solve(
        design.T @ design + np.eye(len(products)),
        design.T @ [score for _, score in samples],
    )

    rows = sorted(learning.product_sentiment_attribution(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(
        zip(products, (design > 0).sum(axis=0), strict=True)
    )
    assert [row.effect for row in rows] == pytest.approx(expected, abs=0.001)


def test_segments_are_compact_ordered_by_spend_and_deterministic(spark, sample_dir):
    segments_df = learning.customer_segments(spark, sample_dir)
    rows = np.array(segments_df.drop("username").collect(), dtype=float)
    log_features = np.log1p(rows[:, :3])
    labels = rows[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    mean_spend = [rows[labels == n, 2].mean() for n in range(4)]

    assert mean_spend == sorted(mean_spend)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(learning.customer_segments(spark, sample_dir), segments_df)


@pytest.mark.parametrize(
    "prices", [[], [5], [5, 5, 9], [1] * 50 + [2, 1000, 1001]], ids=len
)
def test_segments_with_few_distinct_buyers(spark, tmp_path, prices):
    rows = [
        (n, f"user{n}", date(2026, 1, 1), "x", "y", 1, Decimal(price), None)
        for n, price in enumerate(prices)
    ]
    expected = [
        (f"user{n}", 0, 1, price, sorted(set(prices)).index(price))
        for n, price in enumerate(prices)
    ]
    assert_same_rows(
        learning.customer_segments(spark, write_dataset(tmp_path, bronze_sales=rows)),
        expected,
    )


def test_forecast_rows_and_baseline(spark, data_dir):
    cutoff = learning.BACKTEST_CUTOFF
    revenue = Counter()
    for _, sale_date, country, *_, amount, _ in silver_sales(data_dir):
        revenue[country, (sale_date - cutoff).days] += amount
    expected = [
        (
            country,
            cutoff + timedelta(horizon),
            revenue[country, horizon],
            float(sum(revenue[country, n] for n in same_weekday_offsets)) / 8,
        )
        for country in {
            country for country, day_offset in list(revenue) if day_offset <= 0
        }
        for horizon in range(1, 29)
        for same_weekday_offsets in [
            [n for n in range(-55, 1) if (horizon - n) % 7 == 0]
        ]
    ]
    forecast_df = learning.forecast_revenue(spark, data_dir)
    assert_same_rows(forecast_df.drop("forecast_revenue"), expected)
    assert all(
        0 <= row.forecast_revenue < float("inf") for row in forecast_df.collect()
    )


def test_forecast_uses_older_history_and_is_robust_to_outliers(spark):
    cutoff = learning.BACKTEST_CUTOFF
    rows = [
        ("steady", cutoff - timedelta(n), Decimal(10**6 if n == 3 else 100))
        for n in range(400)
    ]
    rows += [("closed", cutoff - timedelta(n), Decimal(10**4)) for n in range(150, 400)]
    rows += [("steady since", sale_date, amount) for _, sale_date, amount in rows[:150]]
    rows += [
        ("steady since", sale_date, 5 * amount)
        for _, sale_date, amount in rows[150:400]
    ]
    history_df = spark.createDataFrame(
        rows, "country string, sale_date date, total_amount_calc decimal(28,2)"
    )
    mean_forecasts = dict(
        forecast_revenue(history_df, cutoff)
        .groupBy("country")
        .avg("forecast_revenue")
        .collect()
    )
    assert mean_forecasts["steady"] == pytest.approx(100, rel=0.1)
    assert (
        mean_forecasts["closed"]
        < mean_forecasts["steady since"]
        < mean_forecasts["steady"] - 1
    )


def test_forecast_beats_baseline_without_data_leakage(spark, sample_dir):
    sales_df = Dataset(spark, sample_dir).silver_sales()
    cutoff = learning.BACKTEST_CUTOFF
    forecast_df = forecast_revenue(sales_df, cutoff)
    errors_df = forecast_df.selectExpr(
        *(
            f"sum(abs({name}_revenue - actual_revenue))"
            for name in ("forecast", "baseline")
        )
    )
    forecast_error, baseline_error = errors_df.first()
    assert forecast_error < baseline_error
    train_only_forecast_df = forecast_revenue(
        sales_df.filter(F.col("sale_date") <= cutoff), cutoff
    )
    assert_same_rows(
        train_only_forecast_df.drop("actual_revenue"),
        forecast_df.drop("actual_revenue"),
    )


@pytest.mark.parametrize(
    ("query", "wanted"),
    [
        (learning.train_language_detector, 0.95),
        (learning.train_sentiment_classifier, 0.8),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, wanted):
    held_out = {
        row[0]: row[1]
        for row in read_table(sample_dir, "labelled_comments")
        if row[4] and row[1] is not None
    }
    rows = query(spark, sample_dir).collect()
    assert sorted(row.sample_id for row in rows) == sorted(held_out)
    is_correct = [
        label == predicted
        for sample_id, label, predicted in rows
        if label and regex.search(r"\pL", held_out[sample_id])
    ]
    assert np.mean(is_correct) >= wanted


@pytest.mark.parametrize(
    "query", [learning.train_language_detector, learning.train_sentiment_classifier]
)
def test_every_held_out_comment_gets_one_label(spark, data_dir, query):
    held_out = {
        row[0]: row[1]
        for row in read_table(data_dir, "labelled_comments")
        if row[4] and row[1] is not None
    }
    predictions = {
        (held_out[sample_id], predicted)
        for sample_id, _, predicted in query(spark, data_dir).collect()
    }
    assert sorted(comment for comment, predicted in predictions if predicted) == sorted(
        set(held_out.values())
    )


def test_learned_profiles_detect_held_out_languages(spark, sample_dir):
    labelled_df = Dataset(spark, sample_dir).table("labelled_comments")
    held_out_df = labelled_df.filter(
        r"is_holdout AND lang IS NOT NULL AND comment RLIKE r'\pL'"
    )
    profiles_df = learning.learn_language_profiles(spark, sample_dir)
    correct_df = detect_languages(
        held_out_df, profiles_df, "sample_id", "comment"
    ).join(held_out_df, ["sample_id", "lang"])
    assert correct_df.count() >= 0.95 * held_out_df.count()


def test_learned_profiles_contain_training_trigrams_per_language(spark, data_dir):
    expected = {
        (f"_{word}_"[start : start + 3], lang)
        for _, comment, lang, _, is_holdout in read_table(data_dir, "labelled_comments")
        if comment and lang and not is_holdout
        for word in regex.findall(r"\pL+", comment.lower())
        for start in range(len(word))
    }
    rows = learning.learn_language_profiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert all(row.weight > 0 for row in rows)


def test_held_out_labels_do_not_leak_into_model(spark, store, awkward_dir):
    labelled_df = Dataset(spark, awkward_dir).table("labelled_comments")
    language_detector.train_and_test(store, labelled_df)
    original_model = store.read(language_detector.model_table).collect()
    language_detector.train_and_test(
        store, labelled_df.withColumn("lang", F.expr("if(is_holdout, 'xx', lang)"))
    )
    assert sorted(store.read(language_detector.model_table).collect()) == sorted(
        original_model
    )
    assert [
        (row.label, row.accuracy)
        for row in store.read(language_detector.accuracy_table).collect()
    ] == [("xx", 0)]
