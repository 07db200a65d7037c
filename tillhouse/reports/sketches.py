"""Approximate reports built on bounded-size sketches, for queries whose exact result would shuffle every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key, format_month_key
from tillhouse.functions.numbers import alias_expressions
from tillhouse.operators.joins import find_frequent_values, lookup_join
from tillhouse.scratch import materialize
from tillhouse.tables import Table

BUYER_SKETCHES = Table(
    "buyer_sketches",
    "gold",
    {"sale_month": "string", "country": "string", "buyers": "binary"},
)

# 2^14 registers: at most 8 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Amounts below this have at most 15 digits, so they round-trip through a double without losing precision.
_EXACT_DOUBLE_LIMIT = 10**13


def build_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of buyers per month and country from silver sales."""
    # Hash usernames first, because the sketch ignores the empty string, which is a valid username here.
    return (
        sales.groupBy(month_key("sale_date").alias("month_no"), "country")
        .agg(
            *alias_expressions(
                buyers=f"hll_sketch_agg(xxhash64(username), {_SKETCH_BITS})"
            )
        )
        .select(format_month_key("month_no").alias("sale_month"), "country", "buyers")
    )


def estimate_distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month and country, per month, per country and overall; a null means "all"."""
    agg_exprs = alias_expressions(
        approx_buyers="hll_sketch_estimate(hll_union_agg(buyers))"
    )
    return sketches_df.cube("sale_month", "country").agg(*agg_exprs)


def amount_quantiles(sales: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 of silver sales per product. Each is an observed amount within ``rank_error``."""
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    percentiles_sql = f"percentile_approx(total_amount_calc, array({probabilities}), {round(1 / rank_error)})"
    estimates_df = materialize(
        sales.groupBy("product")
        .agg(*alias_expressions(num_transactions="count(*)", found=percentiles_sql))
        .selectExpr(
            "product",
            "num_transactions",
            *(f"found[{i}] AS {name}" for i, name in enumerate(_QUANTILES)),
        )
    )
    over_limit_df = estimates_df.filter(f"p99 >= {_EXACT_DOUBLE_LIMIT}")
    if over_limit_df.isEmpty():
        return estimates_df

    # percentile_approx uses doubles, which lose precision on amounts this large. Recover the exact values from sales.
    exact_amount_exprs = {
        name: f"min(total_amount_calc) FILTER (WHERE double(total_amount_calc) = double({name}))"
        for name in _QUANTILES
    }
    matched_df = lookup_join(
        sales, over_limit_df, ["product"], "inner", spread_by=["source_id"]
    )
    corrected_df = matched_df.groupBy("product", "num_transactions").agg(
        *alias_expressions(exact_amount_exprs)
    )
    return estimates_df.filter(f"p99 < {_EXACT_DOUBLE_LIMIT}").unionByName(corrected_df)


def frequent_comments(feedback: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the trimmed, non-empty comments with a frequency of at least ``1 / one_in``, and their counts.

    A frequent-items sketch of the comment hashes yields at most ``2 * one_in`` candidates, with no false negatives.
    A second scan counts only those, so the long tail of rare comments is never shuffled.
    """
    comments_df = feedback.selectExpr("trim(comment) AS comment").filter(
        "comment <> ''"
    )
    candidate_hashes = find_frequent_values(
        comments_df, "xxhash64(comment)", share=0.5 / one_in
    )
    candidate_sql = f"if(xxhash64(comment) IN ({', '.join(f'{value}L' for value in candidate_hashes or [0])}), comment, NULL)"
    # Non-candidates are grouped under null, so the number of rows is bounded and the counts still sum to the total.
    counts_df = comments_df.groupBy(F.expr(f"{candidate_sql} AS comment")).agg(
        *alias_expressions(approx_count="count(*)")
    )
    return (
        counts_df.selectExpr("*", "sum(approx_count) OVER () AS total")
        .filter(f"comment IS NOT NULL AND approx_count * {one_in} >= total")
        .drop("total")
    )
