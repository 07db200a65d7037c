"""Bronze-to-silver cleaning for sales and feedback.

Strings are compared exactly, and trimming removes plain spaces only: case, tabs and non-breaking spaces are preserved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.operators.joins import BUCKET_COLUMN, hot_keys, salted_join
from tillhouse.operators.sizing import fits_broadcast, estimate_partitions
from tillhouse.tables import SALE_KEY
from tillhouse.text.scoring import Scorer
from tillhouse.text.sentiment import PASSTHROUGH_COLUMN, label
from tillhouse.text.translation import join_latest_replies

# Validation rules keyed by rejection reason, in order of reporting precedence.
SALE_RULES = {
    "null_username": "username IS NOT NULL",
    "null_sale_date": "sale_date IS NOT NULL",
    "null_country": "country IS NOT NULL",
    "null_product": "product IS NOT NULL",
    "bad_quantity": "quantity > 0",
    "bad_unit_price": "unit_price > 0",
}
VALID_SALE = " AND ".join(SALE_RULES.values())
SALE_AMOUNT = f"CAST(round(quantity * unit_price, 2) AS {MONEY_TYPE})"

# Applied before trimming, so a comment containing only spaces is kept, becomes empty and scores 0.
USABLE_FEEDBACK = "username IS NOT NULL AND comment <> ''"

# Each task buffers its sales uncompressed, once for deduplication and once for sorting.
_SALES_BYTES_PER_TASK = 16 << 20
# A sale with this many duplicates would cause a straggler task. Sampling this fraction is enough to detect the skew.
_MASS_COPIES = 200_000
_SAMPLED_SHARE = 0.001


def sale_rejection_reason() -> Column:
    """Return the first validation rule that a bronze sale fails, or null if it is valid."""
    cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
        for reason, rule in SALE_RULES.items()
    )
    return F.expr(f"CASE {cases} END")


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate on ``SALE_KEY``, which excludes the raw total, keeping the lowest id and counting ``copies``.

    Uses an aggregate rather than a window so that partial aggregation reduces hot keys before the shuffle.
    """
    return sales.groupBy(*SALE_KEY).agg(
        F.expr("min(id) AS id"),
        F.expr("min_by(total_amount, id) AS total_amount"),
        F.expr("count(*) AS copies"),
    )


def clean_sales(sales: DataFrame) -> DataFrame:
    """Drop invalid and duplicate sales, then standardize. Trimming runs last, so " ann" and "ann" are both kept."""
    return standardize_sales(deduplicate_sales(sales.filter(VALID_SALE)))


def clean_sales_by_date(sales: DataFrame) -> DataFrame:
    """Apply ``clean_sales`` with the output range-partitioned by date.

    Duplicates share a date, so one shuffle covers both partitioning and deduplication. Only heavily skewed input is
    deduplicated in a separate shuffle first, where partial aggregation reduces the hot keys.
    """
    valid_sales = sales.filter(VALID_SALE)
    sampled = deduplicate_sales(valid_sales.sample(_SAMPLED_SHARE, seed=0))
    if not sampled.filter(F.col("copies") >= _MASS_COPIES * _SAMPLED_SHARE).isEmpty():
        valid_sales = deduplicate_sales(valid_sales)
    partition_columns = dict.fromkeys(("sale_date", *SALE_KEY))
    return clean_sales(
        valid_sales.repartitionByRange(
            estimate_partitions(sales, _SALES_BYTES_PER_TASK), *partition_columns
        )
    )


def standardize_sales(sales: DataFrame) -> DataFrame:
    """Trim string columns and recompute each amount.

    ``amount_discrepancy`` is the absolute difference between the raw and recomputed totals. It is never filtered on.
    """
    return sales.selectExpr(
        "id AS source_id",
        "trim(username) AS username",
        "sale_date",
        "trim(country) AS country",
        "trim(product) AS product",
        "quantity",
        "unit_price",
        "total_amount AS total_amount_raw",
        f"{SALE_AMOUNT} AS total_amount_calc",
        f"CAST(round(abs(total_amount - quantity * unit_price), 2) AS {MONEY_TYPE}) AS amount_discrepancy",
    )


def get_first_product_per_campaign(mapping: DataFrame) -> DataFrame:
    """Return the product from each campaign's earliest mapping row, even if null. Later rows are ignored."""
    valid_mapping = mapping.filter("campaign_id IS NOT NULL")
    return valid_mapping.groupBy("campaign_id").agg(
        F.expr("min_by(product, id) AS product")
    )


def get_campaign_product_pairs(mapping: DataFrame) -> DataFrame:
    """Return the distinct non-null (campaign, product) pairs."""
    pairs = mapping.filter("campaign_id IS NOT NULL AND product IS NOT NULL")
    return pairs.select("campaign_id", "product").distinct()


def clean_feedback(
    feedback: DataFrame, mapping: DataFrame, scorer: Scorer
) -> DataFrame:
    """Filter to feedback with a username and a comment, join the campaign's product, and score sentiment.

    When the replies and mapping are too large to broadcast, an extra scan first detects hot text and campaign keys.
    Rows are shuffled by text and by campaign, then scored without a further shuffle.
    """
    valid_feedback = feedback.filter(USABLE_FEEDBACK).withColumn(
        "text", F.trim("comment")
    )
    products = get_first_product_per_campaign(mapping)
    can_broadcast = fits_broadcast(scorer.replies) and fits_broadcast(products)
    hot_texts, hot_campaigns = (
        ([], [])
        if can_broadcast
        else hot_keys(valid_feedback, ["text"], ["campaign_id"])
    )
    with_replies = join_latest_replies(
        valid_feedback, scorer.replies, scorer.profiles, hot_texts
    )
    # Keep the bucket column so that scoring needs no shuffle even if the mapping is broadcast.
    texts = with_replies.selectExpr(
        "id",
        "campaign_id",
        *([BUCKET_COLUMN] if BUCKET_COLUMN in with_replies.columns else []),
        "coalesce(reply, text) AS text",
        f"struct(trim(username) AS username, feedback_date, text AS comment) AS {PASSTHROUGH_COLUMN}",
    )
    scored = scorer.rules(
        salted_join(texts, products, ["campaign_id"], "left", ["id"], hot_campaigns),
        scorer.lexicon,
    )
    return scored.selectExpr(
        "id AS source_id",
        f"{PASSTHROUGH_COLUMN}.username",
        f"{PASSTHROUGH_COLUMN}.feedback_date",
        "campaign_id",
        "product",
        f"{PASSTHROUGH_COLUMN}.comment",
        "sentiment_score",
    ).withColumn("sentiment_label", label("sentiment_score"))
