"""Reports combining feedback and sales. ``sales`` and ``feedback`` are silver tables unless noted otherwise.

Both tables can be skewed by a shared account or a popular product, so a row-level join would fan out. To avoid this,
each report pre-aggregates sales to at most one row per key and day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_and_month
from tillhouse.functions.numbers import (
    mean_score,
    to_money,
    alias_expressions,
    safe_divide,
    sum_columns,
)
from tillhouse.layers.silver import get_campaign_product_pairs
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join, prefilter_by_keys
from tillhouse.reports.feedback import FEEDBACK_AGGREGATES, label_count_exprs
from tillhouse.scratch import materialize

_SENTIMENT_AGGREGATES = {**FEEDBACK_AGGREGATES, **label_count_exprs("negative")}

# Bucket dates into periods of this length, so that a period plus the conversion window fits in a 64-bit mask.
_PERIOD_DAYS = 32
_MAX_CONVERSION_DAYS = 63 - _PERIOD_DAYS


def product_month_scorecard(sales: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return monthly sales and feedback metrics per product, for every month with sales or feedback."""
    monthly_sales = sales.groupBy("product", *year_and_month("sale_date")).agg(
        *alias_expressions(
            revenue="sum(total_amount_calc)", num_transactions="count(*)"
        )
    )
    monthly_feedback = (
        feedback.filter("product IS NOT NULL AND feedback_date IS NOT NULL")
        .groupBy(F.trim("product").alias("product"), *year_and_month("feedback_date"))
        .agg(*alias_expressions(_SENTIMENT_AGGREGATES))
    )
    join_keys = ["product", "year", "month"]
    count_exprs = {
        name: f"coalesce({name}, 0)"
        for name in ("num_transactions", "feedback_count", "negative_count")
    }
    return monthly_sales.join(monthly_feedback, join_keys, "full").select(
        *join_keys,
        *alias_expressions(total_revenue=to_money("revenue"), **count_exprs),
        mean_score().alias("avg_sentiment_score"),
    )


def sentiment_by_market(sales: DataFrame, feedback: DataFrame) -> DataFrame:
    """Aggregate sentiment by the country of each author's latest purchase on or before the feedback date.

    This as-of join unions each user's daily purchases and feedback into one timeline, with at most two rows per day,
    and forward-fills the country. Feedback with a null date sorts first, so its country stays null.
    """
    daily_purchases = sales.groupBy("username", F.col("sale_date").alias("day")).agg(
        *alias_expressions(country="max_by(country, source_id)")
    )
    daily_feedback = feedback.groupBy(
        "username", F.col("feedback_date").alias("day")
    ).agg(*alias_expressions(_SENTIMENT_AGGREGATES))
    user_window = "PARTITION BY username ORDER BY day NULLS FIRST, feedback_count NULLS FIRST ROWS UNBOUNDED PRECEDING"
    return (
        daily_purchases.unionByName(daily_feedback, allowMissingColumns=True)
        .withColumn("country", F.expr(f"last(country, true) OVER ({user_window})"))
        .filter("feedback_count IS NOT NULL")
        .groupBy("country")
        .agg(*sum_columns(*_SENTIMENT_AGGREGATES))
        .select(
            "country",
            "feedback_count",
            "negative_count",
            mean_score().alias("avg_sentiment_score"),
        )
    )


def campaign_conversion(
    sales: DataFrame, feedback: DataFrame, within_days: int = 7
) -> DataFrame:
    """Compute the feedback-to-purchase conversion rate per campaign and sentiment label.

    Feedback converts if its author buys the promoted product 1 to ``within_days`` days later. Purchase dates are
    encoded as one bitmask per user, product and period, extending ``within_days`` into the next period. This turns the
    range join into an equi-join with at most one match, followed by a bitwise test.
    """
    if not 1 <= within_days <= _MAX_CONVERSION_DAYS:
        raise ValueError(
            f"within_days must be between 1 and {_MAX_CONVERSION_DAYS}, not {within_days}"
        )

    def period_start_sql(date_col: str) -> str:
        return f"unix_date({date_col}) - pmod(unix_date({date_col}), {_PERIOD_DAYS})"

    join_keys = ["username", "product", "period"]
    eligible_feedback = materialize(
        feedback.filter(
            "campaign_id IS NOT NULL AND product IS NOT NULL AND feedback_date IS NOT NULL"
        ).selectExpr(
            "source_id",
            "campaign_id",
            "sentiment_label",
            "username",
            "trim(product) AS product",
            "unix_date(feedback_date) AS day",
            f"{period_start_sql('feedback_date')} AS period",
        )
    )
    periods_expr = f"array({period_start_sql('sale_date')}, {period_start_sql('sale_date')} - {_PERIOD_DAYS})"
    purchase_bitmasks = materialize(
        prefilter_by_keys(sales, eligible_feedback, ["username", "product"])
        .selectExpr(
            "username",
            "product",
            "unix_date(sale_date) AS day",
            f"explode({periods_expr}) AS period",
        )
        .filter(f"day - period < {_PERIOD_DAYS + within_days}")
        .groupBy(*join_keys)
        .agg(*alias_expressions(days="bit_or(shiftleft(1L, day - period))"))
    )
    is_converted = f"(shiftright(days, day - period + 1) & {2**within_days - 1}L) <> 0"
    return (
        lookup_join(
            eligible_feedback,
            purchase_bitmasks,
            join_keys,
            "left",
            spread_by=["source_id"],
        )
        .groupBy("campaign_id", "sentiment_label")
        .agg(
            *alias_expressions(
                feedback_count="count(*)", converted_count=f"count_if({is_converted})"
            )
        )
        .withColumn("conversion_rate", safe_divide("converted_count", "feedback_count"))
    )


def campaign_sales_lift(
    sales: DataFrame, bronze_feedback: DataFrame, mapping: DataFrame, days: int = 28
) -> DataFrame:
    """Compare each promoted product's revenue in the first ``days`` days of a campaign with the preceding period.

    A campaign starts on its first feedback date. Both sums are rolling windows over a product's daily revenue,
    computed once per start date regardless of how many campaigns share it.
    """
    start_dates = (
        bronze_feedback.groupBy("campaign_id")
        .agg(*alias_expressions(start_date="min(feedback_date)"))
        .dropna()
    )
    pairs = get_campaign_product_pairs(mapping.withColumn("product", F.trim("product")))
    promotions = materialize(
        lookup_join(pairs, start_dates, ["campaign_id"], "inner", spread_by=["product"])
    )

    def rolling_revenue_sql(frame: str) -> str:
        return to_money(
            f"sum(revenue) OVER (PARTITION BY product ORDER BY unix_date(day) RANGE BETWEEN {frame})"
        )

    sale_events = sales.selectExpr(
        "product",
        "sale_date AS day",
        "total_amount_calc AS revenue",
        "false AS is_start",
    )
    start_events = promotions.selectExpr(
        "product", "start_date AS day", "NULL AS revenue", "true AS is_start"
    )
    windowed_revenue = (
        sale_events.unionByName(start_events)
        .groupBy("product", "day")
        .agg(*alias_expressions(revenue="sum(revenue)", is_start="bool_or(is_start)"))
        .selectExpr(
            "product",
            "day AS start_date",
            "is_start",
            f"{rolling_revenue_sql(f'{days} PRECEDING AND 1 PRECEDING')} AS revenue_before",
            f"{rolling_revenue_sql(f'CURRENT ROW AND {days - 1} FOLLOWING')} AS revenue_after",
        )
        .filter("is_start")
    )
    lift = safe_divide("revenue_after - revenue_before", "revenue_before").alias("lift")
    promotion_revenue = lookup_join(
        promotions,
        windowed_revenue,
        ["product", "start_date"],
        "inner",
        spread_by=["campaign_id"],
    )
    return promotion_revenue.select(
        "campaign_id", "product", "start_date", "revenue_before", "revenue_after", lift
    )


def campaign_overlap_groups(mapping: DataFrame) -> DataFrame:
    """Group campaigns connected by shared products, directly or transitively.

    Each campaign links its products to one anchor product. This gives a product-only graph with no more edges than the
    mapping has rows, and each campaign belongs to the connected component of its anchor.
    """
    pairs = get_campaign_product_pairs(mapping)
    anchors = pairs.groupBy("campaign_id").agg(*alias_expressions(node="min(product)"))
    edges = lookup_join(pairs, anchors, ["campaign_id"], "inner", spread_by=["product"])
    components = connected_components(edges.selectExpr("node", "product AS neighbour"))

    products = pairs.selectExpr("product AS node").distinct()
    members = anchors.unionByName(products, allowMissingColumns=True)
    component_members = materialize(
        lookup_join(
            members, components, ["node"], "left", spread_by=["campaign_id"]
        ).selectExpr("campaign_id", "coalesce(component, node) AS component")
    )
    groups = component_members.groupBy("component").agg(
        *alias_expressions(
            group_id="min(campaign_id)",
            group_campaigns="count(campaign_id)",
            group_products="count_if(campaign_id IS NULL)",
        )
    )
    campaigns = component_members.filter("campaign_id IS NOT NULL")
    return lookup_join(
        campaigns, groups, ["component"], "inner", spread_by=["campaign_id"]
    ).drop("component")
