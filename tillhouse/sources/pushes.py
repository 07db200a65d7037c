"""Parse and validate pushed feedback: request bodies containing one feedback object or an array of them.

Validation is stricter than for files. All four fields must be strings, the date must be a valid ``yyyy-MM-dd`` date,
and a single invalid record rejects the whole payload. Delivery is at least once, so rows with the same ``push_id`` are
duplicates.
"""

from pyspark.sql import DataFrame

from tillhouse.functions import parsing, strict_json
from tillhouse.tables import FEEDBACK_FIELDS

PUSH_COLUMNS = {
    "push_id": "bigint",
    "received_at": "timestamp_ntz",
    "payload": "string",
}


def validate_pushes(pushes: DataFrame) -> DataFrame:
    """Validate each row independently, without a shuffle, to support both batch and streaming input.

    Adds ``status`` (``stored`` or ``rejected``), ``reason``, ``first_bad_record``, ``record_count`` and the typed
    ``records`` (null for rejected pushes). Only rejected pushes retain their ``payload``.
    """
    field_exprs = {
        name: strict_json.string_value(f"given.{name}") for name in FEEDBACK_FIELDS
    }
    field_exprs["feedback_date"] = parsing.iso_date(field_exprs["feedback_date"])
    struct_fields = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    objects = f"transform(elements, element -> {strict_json.extract_members('element', FEEDBACK_FIELDS)})"
    is_invalid = " OR ".join(f"record.{name} IS NULL" for name in FEEDBACK_FIELDS)
    reason = "CASE WHEN records IS NULL THEN 'not_json' WHEN first_bad > 0 THEN 'bad_record' END"
    # Emit the result through a generator to block predicate pushdown. A downstream filter would otherwise be pushed
    # below these projections and re-parse each payload for every column reference.
    result_struct = """struct(
        if(reason IS NULL, 'stored', 'rejected') AS status,
        reason,
        nullif(first_bad, 0) AS first_bad_record,
        if(reason IS NULL, size(records), 0L) AS record_count,
        if(reason IS NULL, records, NULL) AS records,
        if(reason IS NULL, NULL, payload) AS payload)"""
    return (
        pushes.selectExpr("*", f"{strict_json.parse('payload')} AS parsed")
        .selectExpr(
            "*",
            f"{strict_json.elements('parsed', strict_json.starts_with_array('payload'))} AS elements",
        )
        .selectExpr(
            "*", f"transform({objects}, given -> struct({struct_fields})) AS records"
        )
        .selectExpr(
            "*",
            f"array_position(transform(records, record -> {is_invalid}), true) AS first_bad",
        )
        .selectExpr("*", f"{reason} AS reason")
        .selectExpr("push_id", "received_at", f"inline(array({result_struct}))")
    )


def build_receipts(validated: DataFrame) -> DataFrame:
    """Return a receipt for each push, with its accepted record count or rejection reason."""
    return validated.select(
        "push_id", "status", "reason", "first_bad_record", "record_count"
    ).distinct()


def get_rejected_payloads(validated: DataFrame) -> DataFrame:
    """Return each rejected push with its reason and payload, so that the sender can correct it."""
    rejected = validated.filter("reason IS NOT NULL")
    return rejected.select(
        "push_id", "received_at", "reason", "first_bad_record", "payload"
    ).distinct()


def extract_accepted_records(validated: DataFrame) -> DataFrame:
    """Explode accepted pushes into records with a 1-based ``record_no``. Redelivered pushes are not deduplicated."""
    records = validated.selectExpr(
        "push_id", "received_at", "posexplode(records) AS (index, record)"
    )
    return records.selectExpr(
        "push_id", "received_at", "index + 1L AS record_no", "record.*"
    )
