"""Silver-to-gold aggregations.

Every gold measure is a sum, or a mean derived from two sums stored alongside it. A full refresh from silver and an
incremental update from only the added and removed silver rows therefore produce the same result.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tillhouse.functions.numbers import (
    SCORE_AGGREGATES,
    mean_price,
    mean_score,
    alias_expressions,
    sum_columns,
)
from tillhouse.tables import (
    GOLD_FEEDBACK_BY_CAMPAIGN,
    GOLD_SALES_BY_MONTH,
    GOLD_SALES_BY_PRODUCT,
    SILVER_FEEDBACK,
    SILVER_SALES,
    Table,
)


@dataclass(frozen=True)
class Aggregate:
    """Defines how a gold table is aggregated from its silver source.

    ``groups`` and ``totals`` map column names to SQL expressions over the silver rows that match the ``counted``
    filter. ``size`` names the total that holds each group's row count, and ``means`` are derived from the totals.
    """

    table: Table
    source: Table
    groups: Mapping[str, str]
    totals: Mapping[str, str]
    size: str
    means: Mapping[str, Callable[[], Column]]
    counted: str | None = None

    def __call__(self, silver: DataFrame) -> DataFrame:
        """Aggregate silver rows, dropping internal columns."""
        return self.compute(silver).drop(*self.table.internal)

    def compute(self, silver: DataFrame) -> DataFrame:
        """Aggregate silver rows, including internal measures."""
        return self._finish(self._add_up(silver))

    def adjust(
        self, gold: DataFrame, added: DataFrame, removed: DataFrame | None = None
    ) -> DataFrame:
        """Incrementally update ``gold`` from added and removed silver rows, dropping groups that become empty.

        Existing groups keep their ``id``, and untouched groups their ``aggregated_at``; otherwise these are null.
        """
        deltas = self._add_up(added)
        if removed is not None:
            deltas = deltas.unionByName(self._add_up(removed, sign="-"))
        metadata_aggs = alias_expressions(
            id="max(id)",
            aggregated_at="if(count(*) = count(id), max(aggregated_at), NULL)",
        )
        merged = (
            gold.unionByName(deltas, allowMissingColumns=True)
            .groupBy(*self.groups)
            .agg(*sum_columns(*self.totals), *metadata_aggs)
        )
        return self._finish(merged.filter(f"{self.size} > 0"))

    def _add_up(self, silver: DataFrame, sign: str = "") -> DataFrame:
        filtered = silver.filter(self.counted) if self.counted else silver
        totals = {name: sign + sql for name, sql in self.totals.items()}
        return filtered.groupBy(*alias_expressions(self.groups)).agg(
            *alias_expressions(totals)
        )

    def _finish(self, totals: DataFrame) -> DataFrame:
        with_means = totals.withColumns(
            {name: mean() for name, mean in self.means.items()}
        )
        available_columns = set(with_means.columns)
        types = self.table.all_columns
        return with_means.selectExpr(
            *(
                f"CAST({name} AS {types[name]}) AS {name}"
                for name in types
                if name in available_columns
            )
        )


# Revenue sums the recomputed amounts, never the raw totals. The mean price is not weighted by quantity.
_SALES_TOTALS = {
    "total_revenue": "sum(total_amount_calc)",
    "total_quantity": "sum(quantity)",
    "num_transactions": "count(*)",
    "price_total": "sum(unit_price)",
}

sales_by_month = Aggregate(
    GOLD_SALES_BY_MONTH,
    SILVER_SALES,
    groups={
        "year": "year(sale_date)",
        "month": "month(sale_date)",
        "country": "country",
        "product": "product",
    },
    totals=_SALES_TOTALS,
    size="num_transactions",
    means={"avg_unit_price": mean_price},
)

sales_by_product = Aggregate(
    GOLD_SALES_BY_PRODUCT,
    SILVER_SALES,
    groups={"product": "product"},
    totals=_SALES_TOTALS,
    size="num_transactions",
    means={"avg_unit_price": mean_price},
)

# Feedback without a campaign is excluded. A null product forms its own group.
feedback_by_campaign = Aggregate(
    GOLD_FEEDBACK_BY_CAMPAIGN,
    SILVER_FEEDBACK,
    groups={"campaign_id": "campaign_id", "product": "product"},
    totals={"feedback_count": "count(*)", **SCORE_AGGREGATES},
    size="feedback_count",
    means={"avg_sentiment_score": mean_score},
    counted="campaign_id IS NOT NULL",
)

AGGREGATES = (sales_by_month, sales_by_product, feedback_by_campaign)
