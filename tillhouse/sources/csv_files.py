"""Parsers for sales and campaign mapping CSV files.

The dialect is RFC 4180 with LF or CRLF line endings. A leading byte-order mark and empty lines are skipped, a quote
inside an unquoted field is literal, and short records are padded with empty fields. Columns are matched by exact header
name. A record with extra fields or malformed quoting is invalid.

Spark's CSV reader applies one schema to all files by position and silently repairs malformed quoting, so it can neither
read mixed headers nor identify invalid records. The text is therefore parsed with regular expressions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.functions import parsing
from tillhouse.sources.drop_folder import FileBatch
from tillhouse.sources.parsed_files import SPLIT_COLUMNS, ParsedFiles
from tillhouse.sources.pieces import (
    FILE_ORDER_WINDOW,
    RangeReader,
    SplitStrategy,
    decode_single_byte_sql,
    read_splits,
)
from tillhouse.tables import CAMPAIGN_PRODUCT, MAPPING_FIELDS, SALE_FIELDS, SALES

# Placeholders that exporters write for a missing amount.
MISSING_MARKERS = ("NA", "N/A", "NaN", "null", "NULL")

# All quantifiers are possessive: matching never backtracks or recurses, however long a field is.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'
_ANY_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf'([^"\r\n]*+|{_ANY_FIELD}(?:,{_ANY_FIELD})*+)(?:\r?\n|\z)'

_CONVERTERS = {
    "date": parsing.iso_date,
    "int": parsing.truncated_int,
    "decimal(18,6)": parsing.amount,
}


def parse_sales_files(file_batch: FileBatch) -> ParsedFiles:
    """Parse sales files, requiring a valid date, a numeric quantity and amounts that are numeric or marked missing."""
    markers = ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS))
    invalid_amount_conditions = [
        f"({name} IS NULL AND coalesce({name}_text, '') NOT IN ({markers}))"
        for name in ("unit_price", "total_amount")
    ]
    return _parse(
        file_batch,
        SALES.name,
        SALE_FIELDS,
        ["sale_date IS NULL", "quantity IS NULL", *invalid_amount_conditions],
    )


def parse_campaign_files(file_batch: FileBatch) -> ParsedFiles:
    """Parse campaign mapping files. Both columns are free text, so only the record structure is validated."""
    return _parse(file_batch, CAMPAIGN_PRODUCT.name, MAPPING_FIELDS, [])


def _parse(
    file_batch: FileBatch,
    table_name: str,
    fields: Mapping[str, str],
    invalid_conditions: list[str],
) -> ParsedFiles:
    split_struct_sql = f"struct({', '.join(SPLIT_COLUMNS)}) AS piece"
    text_with_header_sql = (
        r"if(start = 0, regexp_replace(text, r'\A\x{FEFF}', ''), context || text)"
    )
    column_positions_sql = ", ".join(
        f"CAST(array_position(header, '{name}') AS int)" for name in fields
    )
    error_sql = """
        CASE WHEN read_fault IS NOT NULL THEN read_fault
             WHEN size(lines) = 0 THEN 'empty'
             WHEN header IS NULL OR array_min(places) = 0 THEN 'missing_column' END"""
    lines_df = (
        read_splits(file_batch, table_name, SPLITTING)
        .selectExpr(
            split_struct_sql,
            "read_fault",
            f"array_remove(regexp_extract_all({text_with_header_sql}, r'{_RECORD}'), '') AS lines",
        )
        .selectExpr("*", f"{_split_fields_sql('get(lines, 0)')} AS header")
        .selectExpr("*", f"array({column_positions_sql}) AS places")
        .selectExpr(
            "piece",
            "lines",
            "places",
            "size(header) AS width",
            f"{error_sql} AS piece_fault",
        )
        .selectExpr(
            "piece",
            "places",
            "width",
            "piece_fault",
            "posexplode_outer(if(piece_fault IS NULL, slice(lines, 2, size(lines)), NULL)) AS (index, line)",
        )
    )
    raw_fields_df = lines_df.selectExpr(
        "*", f"{_split_fields_sql('line')} AS cells"
    ).selectExpr(
        "*",
        *(
            f"nullif(get(cells, places[{i}] - 1), '') AS {name}_text"
            for i, name in enumerate(fields)
        ),
    )
    typed_df = raw_fields_df.selectExpr(
        "*",
        *(
            f"{_CONVERTERS.get(data_type, str)(f'{name}_text')} AS {name}"
            for name, data_type in fields.items()
        ),
    )
    is_invalid_sql = " OR ".join(
        ["cells IS NULL", "size(cells) > width", *invalid_conditions]
    )
    records_df = typed_df.selectExpr(
        "piece.*",
        "piece_fault",
        "index + 1L AS position",
        f"index IS NOT NULL AND ({is_invalid_sql}) AS is_bad",
        *fields,
    )
    return ParsedFiles.of(records_df, fields)


def _split_fields_sql(record_sql: str) -> str:
    """Return SQL that splits a record into unquoted fields, or yields null if its quoting is malformed."""
    unquote_sql = """if(startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return rf"""
        CASE WHEN NOT contains({record_sql}, '"') THEN split({record_sql}, ',')
             WHEN {record_sql} RLIKE r'\A{_FIELD}(?:,{_FIELD})*+\z'
             THEN transform(regexp_extract_all({record_sql} || ',', r'({_FIELD}),'), cell -> {unquote_sql}) END"""


def _find_split_points(blocks_df: DataFrame, read_ranges: RangeReader) -> DataFrame:
    """Find each block's first record boundary: the block start, or the end of a record continued from an earlier block.

    Each block is scanned twice, as if it began outside and inside a quoted field. Where both scans agree, the quote
    state is known regardless of earlier blocks. Each later block either preserves or toggles it. If a record that
    continues past a block has malformed quoting, reading of the file stops there: the record is invalid either way.
    """
    field_pattern = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\n]*+'
    valid_field_pattern = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,\n]*+)'
    closed_quotes_pattern = rf"r'\A{field_pattern}(?:[,\n]{field_pattern})*+\z'"
    header_sql = (
        rf"regexp_extract(text, r'\A(?:\xEF\xBB\xBF)?+(?:\r?\n)*+({_RECORD})', 1)"
    )
    decoded_df = read_ranges(blocks_df).selectExpr(
        *blocks_df.columns,
        f"{decode_single_byte_sql('bytes')} AS text",
        """'"' || text AS continued""",
    )
    quote_states_df = decoded_df.selectExpr(
        *blocks_df.columns,
        f"NOT text RLIKE {closed_quotes_pattern} AS opens",
        f"NOT continued RLIKE {closed_quotes_pattern} AS stays_open",
        rf"length(regexp_substr(continued, r'\A{field_pattern}(?:,{field_pattern})*+\n')) - 1 AS carried_bytes",
        rf"""NOT continued RLIKE r'\A(?:{valid_field_pattern},)*+(?:{valid_field_pattern}(?:\r?\n|\z)|"{_QUOTED_TEXT}\z)' AS breaks_carried""",
        f"nullif(CAST(encode({header_sql}, 'ISO-8859-1') AS string), '') AS first_record",
    )
    toggle_count_sql = (
        "count_if(opens) OVER (PARTITION BY file_no, settlements ORDER BY start)"
    )
    preceding_window = (
        f"{FILE_ORDER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        quote_states_df.selectExpr(
            "*",
            f"count_if(opens = stays_open) OVER ({FILE_ORDER_WINDOW}) AS settlements",
        )
        .selectExpr("*", f"pmod({toggle_count_sql}, 2) = 1 AS ends_open")
        .selectExpr(
            "*",
            f"first(first_record, true) OVER ({preceding_window}) AS context",
            f"start + if(lag(ends_open) OVER ({FILE_ORDER_WINDOW}), carried_bytes, 0) AS record_start",
            f"ends_open AND lead(breaks_carried, 1, true) OVER ({FILE_ORDER_WINDOW}) AS breaks_next",
        )
        .selectExpr("*", f"count(record_start) OVER ({FILE_ORDER_WINDOW}) AS stretch")
        .selectExpr(
            *blocks_df.columns,
            "context",
            # Every split needs the header, so a file whose header spans blocks is not split.
            f"if(context RLIKE {closed_quotes_pattern}, record_start, NULL) AS cut",
            "if(any(breaks_next) OVER (PARTITION BY file_no, stretch), end, NULL) AS stop",
        )
    )


SPLITTING = SplitStrategy(boundary=r"\n", find_cuts=_find_split_points)
