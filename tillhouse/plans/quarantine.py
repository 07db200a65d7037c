"""Quarantine for sales rejected during cleaning, so that they can be traced and repaired."""

from pyspark.sql import DataFrame

from tillhouse import scratch
from tillhouse.layers.silver import VALID_SALE, deduplicate_sales, sale_rejection_reason
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.store import Store
from tillhouse.tables import SALE_KEY, SALES, Table

QUARANTINED_SALES = Table(
    "quarantined_sales",
    "silver",
    {
        **SALES.columns,
        "reason": "string",
        "kept_id": "bigint",
        "total_differs": "boolean",
    },
    not_null=("id", "reason"),
)


def find_dropped_sales(sales_df: DataFrame) -> DataFrame:
    """Return every bronze sale excluded from silver, with its rejection ``reason``.

    A ``duplicate`` also carries the id of the retained record and a flag for whether their ``total_amount`` differs.
    """
    invalid_df = sales_df.withColumn("reason", sale_rejection_reason()).filter(
        "reason IS NOT NULL"
    )
    valid_df = sales_df.filter(VALID_SALE)
    deduped_df = deduplicate_sales(valid_df).filter("copies > 1")
    retained_df = scratch.materialize(
        deduped_df.selectExpr(*SALE_KEY, "id AS kept_id", "total_amount AS kept_total")
    )
    duplicates_df = (
        lookup_join(valid_df, retained_df, SALE_KEY, "inner", spread_by=["id"])
        .filter("id <> kept_id")
        .selectExpr(
            *sales_df.columns,
            "'duplicate' AS reason",
            "kept_id",
            "NOT total_amount <=> kept_total AS total_differs"
        )
    )
    return duplicates_df.unionByName(invalid_df, allowMissingColumns=True)


def refresh_quarantine(store: Store) -> int:
    """Rebuild the quarantine table from the current bronze sales and return its row count."""
    with scratch.scope():
        return store.save(QUARANTINED_SALES, find_dropped_sales(store.read(SALES)))
