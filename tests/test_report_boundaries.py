"""Boundary tests for reports, using small synthetic datasets and hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import assert_same_rows
from tillhouse.reports import campaigns, feedback, quality, sales

MONTHLY_SALES_SCHEMA = (
    "year int, month int, country string, product string, total_revenue decimal(28,2)"
)
LOG_SCHEMA = "id bigint, file_name string, table_name string, status string, ingested_at timestamp_ntz"
SENTIMENT_SCHEMA = "sentiment_score decimal(5,4), sentiment_label string"
BAD = (Decimal("-0.5"), "negative")
GOOD = (Decimal("0.25"), "positive")
MONDAY = date(2025, 12, 29)


def make_date(day_offset: int) -> date:
    return MONDAY + timedelta(day_offset)


def make_timestamp(hour: int) -> datetime:
    return datetime(2026, 1, 5, hour)


def make_monthly_sales_df(spark, *rows: tuple):
    return spark.createDataFrame(
        [(*row[:-1], Decimal(row[-1])) for row in rows], MONTHLY_SALES_SCHEMA
    )


def test_revenue_growth_compares_calendar_months_and_resets_ytd(spark):
    rows = [
        (2025, 1, "A", 40),
        (2025, 12, "A", 10),
        (2026, 1, "A", 20),
        (2026, 1, "B", 10),
        (2026, 3, "A", 5),
    ]
    gold_df = make_monthly_sales_df(
        spark,
        *(
            (year, month, country, "Wings", revenue)
            for year, month, country, revenue in rows
        ),
    )
    expected = [
        (2025, 1, 40, 0, 0, None, None, 40),
        (2025, 12, 10, 0, 0, None, None, 50),
        (2026, 1, 30, 10, 40, 2.0, -0.25, 30),
        (2026, 3, 5, 0, 0, None, None, 35),
    ]
    assert_same_rows(sales.revenue_growth(gold_df).drop("product"), expected)


def test_top_products_break_ties_by_code_point_and_compute_share_of_country_total(
    spark,
):
    rows = [
        ("A", "z", 40),
        ("A", "b", 20),
        ("A", "a", 20),
        ("A", "Z", 20),
        ("B", "a", 0),
    ]
    top_df = sales.top_products_per_country(
        make_monthly_sales_df(spark, *((2026, 1, *row) for row in rows))
    )
    expected = [
        ("A", 1, "z", 40, 0.4),
        ("A", 2, "Z", 20, 0.2),
        ("A", 3, "a", 20, 0.2),
        ("B", 1, "a", 0, None),
    ]
    assert_same_rows(top_df.drop("year", "month"), expected)


def test_conversion_window_is_one_to_seven_days_after_any_feedback_date(spark):
    cases = [
        (f"{start}/{lag}", start, lag)
        for start in range(40)
        for lag in (-1, 0, 1, 7, 8)
    ]
    sales_df = spark.createDataFrame(
        [(user, "Wings", make_date(start + lag)) for user, start, lag in cases] * 2,
        "username string, product string, sale_date date",
    )
    feedback_df = spark.createDataFrame(
        [
            (n, str(lag), "neutral", user, " Wings ", make_date(start))
            for n, (user, start, lag) in enumerate(cases)
        ],
        "source_id bigint, campaign_id string, sentiment_label string, username string, product string, "
        "feedback_date date",
    )
    expected = [
        ("-1", 40, 0, 0.0),
        ("0", 40, 0, 0.0),
        ("1", 40, 40, 1.0),
        ("7", 40, 40, 1.0),
        ("8", 40, 0, 0.0),
    ]
    assert_same_rows(
        campaigns.campaign_conversion(sales_df, feedback_df).drop("sentiment_label"),
        expected,
    )


def test_sales_lift_compares_first_28_days_with_previous_28_days(spark):
    amounts = {-29: 1000, -28: 1, -1: 3, 0: 2, 27: 8, 28: 1000}
    sales_df = spark.createDataFrame(
        [
            ("Wings", make_date(day_offset), Decimal(amount))
            for day_offset, amount in amounts.items()
        ],
        "product string, sale_date date, total_amount_calc decimal(28,2)",
    )
    feedback_rows = [
        ("C1", make_date(3)),
        ("C1", make_date(0)),
        ("C1", None),
        ("C2", None),
        (None, make_date(0)),
    ]
    mapping_rows = [
        ("C1", "Wings"),
        ("C1", " Wings"),
        ("C1", "Soup"),
        ("C1", None),
        ("C2", "Wings"),
        (None, "Wings"),
    ]
    lift_df = campaigns.campaign_sales_lift(
        sales_df,
        spark.createDataFrame(feedback_rows, "campaign_id string, feedback_date date"),
        spark.createDataFrame(mapping_rows, "campaign_id string, product string"),
    )
    assert_same_rows(
        lift_df,
        [
            ("C1", "Wings", make_date(0), 4, 10, 1.5),
            ("C1", "Soup", make_date(0), 0, 0, None),
        ],
    )


def test_market_comes_from_latest_purchase_as_of_feedback_date(spark):
    sales_df = spark.createDataFrame(
        [
            (9, "ann", make_date(-900), "Old"),
            (2, "ann", make_date(5), "Loses"),
            (3, "ann", make_date(5), "Gains"),
        ],
        "source_id bigint, username string, sale_date date, country string",
    )
    matched = [
        ("ann", make_date(4), *BAD),
        ("ann", make_date(5), *BAD),
        ("ann", make_date(6), *GOOD),
    ]
    unmatched = [
        ("ann", make_date(-901), *BAD),
        ("ann", None, *BAD),
        ("Ann", make_date(6), *GOOD),
    ]
    feedback_df = spark.createDataFrame(
        matched + unmatched, f"username string, feedback_date date, {SENTIMENT_SCHEMA}"
    )
    expected = [
        ("Old", 1, 1, Decimal("-0.5")),
        ("Gains", 2, 1, Decimal("-0.125")),
        (None, 3, 2, Decimal("-0.25")),
    ]
    assert_same_rows(campaigns.sentiment_by_market(sales_df, feedback_df), expected)


def test_weeks_start_on_monday_and_running_mean_is_weighted_by_row_count(spark):
    rows = [
        ("C", make_date(-1), *GOOD),
        ("C", make_date(0), *BAD),
        ("C", make_date(6), *BAD),
        ("C", None, *BAD),
        (None, make_date(0), *BAD),
    ]
    feedback_df = spark.createDataFrame(
        rows, f"campaign_id string, feedback_date date, {SENTIMENT_SCHEMA}"
    )
    expected = [
        ("C", make_date(-7), 1, 1, 0, Decimal("0.25"), 1, Decimal("0.25")),
        ("C", make_date(0), 2, 0, 2, Decimal("-0.5"), 3, Decimal("-0.25")),
    ]
    assert_same_rows(feedback.campaign_sentiment_trend(feedback_df), expected)


def test_price_outliers_use_lower_median_and_exclude_boundary_values(spark):
    prices = [
        ("Wings", price) for price in ("0.199999", "0.2", "2", "3", "20", "20.000001")
    ] + [("Soup", "999")]
    silver_df = spark.createDataFrame(
        [
            (source_id, product, Decimal(price), Decimal(1))
            for source_id, (product, price) in enumerate(prices)
        ],
        "source_id bigint, product string, unit_price decimal(18,6), total_amount_calc decimal(28,2)",
    )
    outliers_df = quality.price_outliers(silver_df).select(
        "source_id", "median_price", "direction"
    )
    assert_same_rows(outliers_df, [(0, 2, "low"), (5, 2, "high")])
