"""Table definitions for the store: schemas and integrity constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a stored table.

    ``internal`` columns are written alongside the public ones but only read on request. They record row lineage,
    or hold the exact totals needed to update an aggregate incrementally without rereading its input. As in SQL, a
    row with a null in its ``unique`` key never conflicts with another row. A table with a ``dated_by`` column is
    partitioned by that column's month.
    """

    name: str
    layer: str
    columns: Mapping[str, str]
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    internal: Mapping[str, str] = field(default_factory=dict)
    dated_by: str | None = None

    @property
    def all_columns(self) -> dict[str, str]:
        return {**self.columns, **self.internal}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Return the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


SALE_KEY = ("username", "sale_date", "country", "product", "quantity", "unit_price")
FEEDBACK_KEY = ("username", "campaign_id", "feedback_date")
MAPPING_KEY = ("campaign_id", "product")

SALE_FIELDS = {
    "username": "string",
    "sale_date": "date",
    "country": "string",
    "product": "string",
    "quantity": "int",
    "unit_price": "decimal(18,6)",
    "total_amount": "decimal(18,6)",
}
FEEDBACK_FIELDS = {
    "username": "string",
    "feedback_date": "date",
    "campaign_id": "string",
    "comment": "string",
}
MAPPING_FIELDS = {"campaign_id": "string", "product": "string"}

_FILE_LINEAGE_COLUMNS = {"file_name": "string", "record_no": "bigint"}
_SALES_MEASURES = {
    "total_revenue": "decimal(28,2)",
    "total_quantity": "bigint",
    "avg_unit_price": "decimal(28,2)",
    "num_transactions": "bigint",
}

SALES = Table(
    "sales",
    "bronze",
    {"id": "bigint", **SALE_FIELDS},
    not_null=("id",),
    internal=_FILE_LINEAGE_COLUMNS,
    dated_by="sale_date",
)

FEEDBACK = Table(
    "feedback",
    "bronze",
    {"id": "bigint", **FEEDBACK_FIELDS},
    not_null=("id",),
    unique=FEEDBACK_KEY,
    internal={
        **_FILE_LINEAGE_COLUMNS,
        "push_id": "bigint",
        "received_at": "timestamp_ntz",
        # The file record that supplied the current comment, and the number of file records seen with this key.
        "revision": "struct<modified_at:timestamp_ntz,file_name:string,record_no:bigint>",
        "file_versions": "bigint",
        # The table version in which the comment last changed; null if it has never changed.
        "changed_in": "bigint",
    },
    dated_by="feedback_date",
)

CAMPAIGN_PRODUCT = Table(
    "campaign_product",
    "bronze",
    {"id": "bigint", **MAPPING_FIELDS},
    not_null=("id",),
    unique=MAPPING_KEY,
    internal=_FILE_LINEAGE_COLUMNS,
)

INGESTION_LOG = Table(
    "ingestion_log",
    "log",
    {
        "id": "bigint",
        "file_name": "string",
        "table_name": "string",
        "rows_inserted": "bigint",
        "rows_updated": "bigint",
        "rows_skipped": "bigint",
        "status": "string",
        "error_message": "string",
        "duration_seconds": "decimal(12,2)",
        "ingested_at": "timestamp_ntz",
    },
    not_null=("id",),
)

SILVER_SALES = Table(
    "silver_sales",
    "silver",
    {
        "id": "bigint",
        "source_id": "bigint",
        **{name: SALE_FIELDS[name] for name in SALE_KEY},
        "total_amount_raw": "decimal(18,6)",
        "total_amount_calc": "decimal(28,2)",
        "amount_discrepancy": "decimal(28,2)",
        "transformed_at": "timestamp_ntz",
    },
    not_null=("id", "source_id", *SALE_KEY),
    unique=("source_id",),
    dated_by="sale_date",
)

SILVER_FEEDBACK = Table(
    "silver_feedback",
    "silver",
    {
        "id": "bigint",
        "source_id": "bigint",
        "username": "string",
        "feedback_date": "date",
        "campaign_id": "string",
        "product": "string",
        "comment": "string",
        "sentiment_score": "decimal(5,4)",
        "sentiment_label": "string",
        "transformed_at": "timestamp_ntz",
    },
    not_null=("id", "source_id", "username"),
    unique=("source_id",),
    dated_by="feedback_date",
)

GOLD_SALES_BY_MONTH = Table(
    "gold_sales_by_month",
    "gold",
    {
        "id": "bigint",
        "year": "int",
        "month": "int",
        "country": "string",
        "product": "string",
        **_SALES_MEASURES,
        "aggregated_at": "timestamp_ntz",
    },
    not_null=("id", "year", "month", "country", "product"),
    unique=("year", "month", "country", "product"),
    internal={"price_total": "decimal(34,6)"},
)

GOLD_SALES_BY_PRODUCT = Table(
    "gold_sales_by_product",
    "gold",
    {
        "id": "bigint",
        "product": "string",
        **_SALES_MEASURES,
        "aggregated_at": "timestamp_ntz",
    },
    not_null=("id", "product"),
    unique=("product",),
    internal={"price_total": "decimal(34,6)"},
)

GOLD_FEEDBACK_BY_CAMPAIGN = Table(
    "gold_feedback_by_campaign",
    "gold",
    {
        "id": "bigint",
        "campaign_id": "string",
        "product": "string",
        "feedback_count": "bigint",
        "avg_sentiment_score": "decimal(9,8)",
        "aggregated_at": "timestamp_ntz",
    },
    not_null=("id", "campaign_id"),
    unique=("campaign_id", "product"),
    internal={"score_total": "decimal(18,4)", "scored_count": "bigint"},
)

BRONZE_TABLES = (SALES, FEEDBACK, CAMPAIGN_PRODUCT)
SILVER_TABLES = (SILVER_SALES, SILVER_FEEDBACK)
GOLD_TABLES = (GOLD_SALES_BY_MONTH, GOLD_SALES_BY_PRODUCT, GOLD_FEEDBACK_BY_CAMPAIGN)
DATA_TABLES = (*BRONZE_TABLES, *SILVER_TABLES, *GOLD_TABLES)
CORE_TABLES = (*BRONZE_TABLES, INGESTION_LOG, *SILVER_TABLES, *GOLD_TABLES)
