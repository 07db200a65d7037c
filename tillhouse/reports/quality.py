"""Data quality audits of the bronze and silver layers."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key, format_month_key, year_and_month
from tillhouse.functions.numbers import to_money, alias_expressions, sum_columns
from tillhouse.functions.words import normalize_text
from tillhouse.layers.silver import USABLE_FEEDBACK, VALID_SALE
from tillhouse.operators.constraints import (
    count_not_null_violations,
    count_unique_violations,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import exact_quantile, running_total
from tillhouse.scratch import materialize
from tillhouse.tables import FEEDBACK_KEY, MAPPING_KEY, SALE_KEY


def check_constraints(
    sales: DataFrame, feedback: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Count violations in the bronze tables, returning one row per bronze or downstream constraint."""
    checks = [
        ("bronze_sales", "not_null", count_not_null_violations(sales, SALE_KEY)),
        (
            "bronze_feedback",
            "not_null",
            count_not_null_violations(feedback, ("username", "campaign_id")),
        ),
        ("bronze_sales", "unique", count_unique_violations(sales, SALE_KEY)),
        ("bronze_feedback", "unique", count_unique_violations(feedback, FEEDBACK_KEY)),
        (
            "bronze_campaign_product",
            "unique",
            count_unique_violations(mapping, MAPPING_KEY),
        ),
    ]
    results = (
        counts.selectExpr(
            f"'{table}' AS table_name",
            f"'{rule_kind}' AS rule_kind",
            "*",
            "violations = 0 AS passed",
        )
        for table, rule_kind, counts in checks
    )
    return reduce(DataFrame.unionByName, results)


def reconcile_sales_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile monthly bronze row counts and stated totals with silver row counts and gold revenue.

    Gold revenue is exactly ``stated_amount - invalid_amount - duplicate_amount + recompute_adjustment``.
    """
    month = month_key("sale_date").alias("month_no")
    is_invalid = f"({VALID_SALE}) IS NOT TRUE"
    bronze_totals = bronze.groupBy(month).agg(
        *alias_expressions(
            bronze_rows="count(*)",
            invalid_rows=f"count_if({is_invalid})",
            stated="coalesce(sum(total_amount), 0)",
            invalid=f"coalesce(sum(total_amount) FILTER (WHERE {is_invalid}), 0)",
        )
    )
    silver_totals = silver.groupBy(month).agg(
        *alias_expressions(
            kept_rows="count(*)",
            kept="sum(total_amount_raw)",
            revenue="sum(total_amount_calc)",
        )
    )
    amount_exprs = {
        "stated_amount": "stated",
        "invalid_amount": "invalid",
        "duplicate_amount": "stated - invalid - coalesce(kept, 0)",
        "recompute_adjustment": f"{to_money('revenue')} - coalesce(kept, 0)",
    }
    return bronze_totals.join(silver_totals, "month_no", "left").select(
        F.coalesce(format_month_key("month_no"), F.lit("unknown")).alias("sale_month"),
        "bronze_rows",
        "invalid_rows",
        *alias_expressions(
            duplicate_rows="bronze_rows - invalid_rows - coalesce(kept_rows, 0)",
            silver_rows="coalesce(kept_rows, 0)",
            **{
                name: f"CAST({sql} AS decimal(32,6))"
                for name, sql in amount_exprs.items()
            },
            gold_revenue=to_money("revenue"),
        ),
    )


def amount_discrepancy_report(silver: DataFrame) -> DataFrame:
    """Summarize discrepancies between stated totals and quantity times price, per month and country."""
    count_exprs = {
        "num_transactions": "count(*)",
        "missing_totals": "count_if(total_amount_raw IS NULL)",
        "flagged": "count_if(amount_discrepancy > 0)",
        "overstated": "count_if(total_amount_raw > total_amount_calc)",
        "understated": "count_if(total_amount_raw < total_amount_calc)",
    }
    # Group by discrepancy first to break ties on source_id using numeric types, so both steps stay hash aggregates.
    discrepancy = F.expr("nullif(amount_discrepancy, 0) AS gap")
    by_discrepancy = silver.groupBy(
        *year_and_month("sale_date"), "country", discrepancy
    ).agg(
        *alias_expressions(
            count_exprs, gaps="sum(amount_discrepancy)", first_id="min(source_id)"
        )
    )
    return by_discrepancy.groupBy("year", "month", "country").agg(
        *sum_columns(*count_exprs),
        *alias_expressions(
            total_discrepancy=to_money("sum(gaps)"),
            max_discrepancy="max(gap)",
            worst_source_id="max_by(first_id, gap)",
        ),
    )


def price_outliers(silver: DataFrame, factor: int = 10) -> DataFrame:
    """Find sales priced above ``factor`` or below ``1 / factor`` times their product's exact lower median."""
    medians = materialize(
        exact_quantile(
            silver, ["product"], "unit_price", Fraction(1, 2), "median_price"
        )
    )
    return (
        lookup_join(silver, medians, ["product"], "inner", spread_by=["source_id"])
        .filter(
            f"unit_price > median_price * {factor} OR unit_price * {factor} < median_price"
        )
        .selectExpr(
            "source_id",
            "product",
            "unit_price",
            "median_price",
            "if(unit_price > median_price, 'high', 'low') AS direction",
            "total_amount_calc",
        )
    )


def spelling_variants(silver: DataFrame) -> DataFrame:
    """Find country and product spellings that differ from the most frequent variant only in case or whitespace."""
    spellings = materialize(
        silver.unpivot(
            "total_amount_calc", ["country", "product"], "column_name", "spelling"
        )
        .groupBy("column_name", "spelling")
        .agg(
            *alias_expressions(
                num_transactions="count(*)",
                total_revenue=to_money("sum(total_amount_calc)"),
            )
        )
        .withColumn("plain", normalize_text("spelling"))
    )
    canonical_spellings = spellings.groupBy("column_name", "plain").agg(
        *alias_expressions(
            usual_spelling="min_by(spelling, struct(-num_transactions, spelling))"
        )
    )
    return (
        lookup_join(
            spellings,
            canonical_spellings,
            ["column_name", "plain"],
            "inner",
            spread_by=["spelling"],
        )
        .filter("spelling <> usual_spelling")
        .select(
            "column_name",
            "spelling",
            "usual_spelling",
            "num_transactions",
            "total_revenue",
        )
    )


def campaign_mapping_audit(feedback: DataFrame, mapping: DataFrame) -> DataFrame:
    """Classify each campaign in either bronze table by whether its product mapping is missing, ambiguous or unique."""
    mapped_campaigns = (
        mapping.filter("campaign_id IS NOT NULL")
        .groupBy("campaign_id", "product")
        .agg(*alias_expressions(id="min(id)"))
        .groupBy("campaign_id")
        .agg(
            *alias_expressions(
                products="count(product)", chosen_product="min_by(product, id)"
            )
        )
    )
    feedback_counts = (
        feedback.groupBy("campaign_id")
        .agg(*alias_expressions(uses=f"count_if({USABLE_FEEDBACK})"))
        .dropna()
    )
    finding_expr = """
        CASE WHEN products IS NULL THEN 'unmapped'
             WHEN chosen_product IS NULL THEN 'no_product'
             WHEN products > 1 THEN 'ambiguous'
             ELSE 'single' END"""
    return mapped_campaigns.join(feedback_counts, "campaign_id", "full").selectExpr(
        "campaign_id",
        "coalesce(products, 0) AS product_count",
        "chosen_product",
        "coalesce(uses, 0) AS feedback_count",
        f"{finding_expr} AS finding",
    )


def feedback_comment_history(
    stored_records: DataFrame, push_records: DataFrame, file_records: DataFrame
) -> DataFrame:
    """Return the history of each feedback key with multiple versions, numbered in stored, push, then file order.

    ``effect`` describes how applying the version changes bronze, and ``is_current`` flags the version that is retained.
    """
    channels = [
        stored_records.selectExpr(
            *FEEDBACK_KEY, "comment", "0 AS turn", "id AS place", "0L AS record_no"
        ),
        push_records.selectExpr(
            *FEEDBACK_KEY, "comment", "1 AS turn", "push_id AS place", "record_no"
        ).distinct(),
        file_records.selectExpr(
            *FEEDBACK_KEY, "comment", "2 AS turn", "arrival AS place", "record_no"
        ),
    ]
    records = materialize(
        reduce(DataFrame.unionByName, channels).dropna(subset=FEEDBACK_KEY)
    )
    # File records always overwrite. Otherwise the latest stored row is current, falling back to the first push.
    current_version_expr = (
        "if(max(turn) = 2, count(*), greatest(count_if(turn = 0), 1))"
    )
    key_stats = records.groupBy(*FEEDBACK_KEY).agg(
        *alias_expressions(versions="count(*)", current_no=current_version_expr)
    )
    versions = lookup_join(
        records,
        key_stats.filter("versions > 1"),
        FEEDBACK_KEY,
        "inner",
        spread_by=["place", "record_no"],
    )
    return running_total(
        versions, FEEDBACK_KEY, ["turn", "place", "record_no"], "1", "version_no"
    ).selectExpr(
        *FEEDBACK_KEY,
        "version_no",
        "array('stored', 'push', 'file')[turn] AS channel",
        "comment",
        "if(version_no = 1, 'inserted', array('inserted', 'ignored', 'overwrote')[turn]) AS effect",
        "version_no = current_no AS is_current",
    )
