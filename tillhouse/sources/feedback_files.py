"""Parser for feedback files, each of which holds one JSON array of objects.

Every object must contain ``username``, ``feedback_date``, ``campaign_id`` and ``comment``; other keys are ignored.
Any of the four may be an explicit null. Otherwise the date is a ``yyyy-MM-dd`` string, and the others are strings
or integers, which are converted to strings.
"""

from tillhouse.functions import parsing, strict_json
from tillhouse.sources import json_cuts
from tillhouse.sources.drop_folder import FileBatch
from tillhouse.sources.parsed_files import SPLIT_COLUMNS, ParsedFiles
from tillhouse.sources.pieces import read_splits
from tillhouse.tables import FEEDBACK, FEEDBACK_FIELDS


def parse_feedback_files(file_batch: FileBatch) -> ParsedFiles:
    leading_count_sql = "int(context IS NOT NULL)"
    trailing_count_sql = "int(next_context IS NOT NULL)"
    strip_placeholders_sql = f"slice(elements, 1 + {leading_count_sql}, greatest(size(elements) - {leading_count_sql} - {trailing_count_sql}, 0))"
    error_sql = """
        CASE WHEN read_fault IS NOT NULL THEN read_fault
             WHEN elements IS NULL THEN 'not_json'
             WHEN NOT is_array THEN 'not_array' END"""
    elements_df = (
        read_splits(file_batch, FEEDBACK.name, json_cuts.SPLITTING)
        .selectExpr(
            f"struct({', '.join(SPLIT_COLUMNS)}) AS piece",
            *("read_fault", "context", "next_context"),
            f"{json_cuts.complete_fragment_sql('text')} AS json",
        )
        .selectExpr(
            "*",
            f"{strict_json.starts_with_array('json')} AS is_array",
            f"{strict_json.parse('json')} AS parsed",
        )
        .selectExpr("*", f"{strict_json.elements('parsed', 'is_array')} AS elements")
        .selectExpr(
            "piece",
            f"{error_sql} AS piece_fault",
            f"{strip_placeholders_sql} AS elements",
        )
        .selectExpr(
            "piece",
            "piece_fault",
            "posexplode_outer(if(piece_fault IS NULL, elements, NULL)) AS (index, element)",
        )
    )
    typed_df = elements_df.selectExpr(
        "*", f"{strict_json.extract_members('element', FEEDBACK_FIELDS)} AS given"
    ).selectExpr(
        "*",
        *(
            f"{_field_value_sql(f'given.{name}', data_type)} AS {name}"
            for name, data_type in FEEDBACK_FIELDS.items()
        ),
    )
    conversion_failed_sql = " OR ".join(
        f"({name} IS NULL AND given.{name} IS NOT NULL)" for name in FEEDBACK_FIELDS
    )
    any_null_sql = " OR ".join(f"{name} IS NULL" for name in FEEDBACK_FIELDS)
    is_invalid_sql = f"""
        CASE WHEN index IS NULL THEN false
             WHEN given IS NULL OR {conversion_failed_sql} THEN true
             WHEN {any_null_sql} THEN NOT {strict_json.has_keys("element", FEEDBACK_FIELDS)}
             ELSE false END"""
    records_df = typed_df.selectExpr(
        "piece.*",
        "piece_fault",
        "index + 1L AS position",
        f"{is_invalid_sql} AS is_bad",
        *FEEDBACK_FIELDS,
    )
    return ParsedFiles.of(records_df, FEEDBACK_FIELDS)


def _field_value_sql(member_sql: str, data_type: str) -> str:
    text_sql = strict_json.string_value(member_sql)
    return (
        parsing.iso_date(text_sql)
        if data_type == "date"
        else f"coalesce({text_sql}, {strict_json.integer_digits(member_sql)})"
    )
