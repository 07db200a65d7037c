"""All-or-nothing file validation: a file with any error yields no records and does not affect other files."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import alias_expressions
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import ZSTD_WRITE_OPTIONS, materialize
from tillhouse.sources.pieces import FILE_ORDER_WINDOW

SPLIT_COLUMNS = (
    "file_no",
    "file_name",
    "table_name",
    "modified_at",
    "bytes_before",
    "start",
)

_FILE_COLUMNS = ("file_no", "file_name", "table_name")
# In ascending priority: a file reports the highest-priority error among its splits.
_FILE_ERRORS = (
    "empty",
    "missing_column",
    "not_array",
    "not_json",
    "not_utf8",
    "unreadable",
)


@dataclass(frozen=True)
class ParsedFiles:
    """All records parsed from a set of files, valid or not, with a summary of each input split.

    ``rows`` has the split columns, ``piece_fault``, the 1-based ``position`` within the split, ``is_bad`` and the typed
    ``fields``. A split with no records has one row with a null position, so that every file is represented.
    """

    rows: DataFrame
    fields: Iterable[str]
    pieces: DataFrame

    @classmethod
    def of(cls, df: DataFrame, fields: Iterable[str]) -> Self:
        return cls(df, fields, _summarise_splits(df))

    def staged(self) -> "ParsedFiles":
        """Materialize the parsed rows, so that validation results and records agree even if a source file changes."""
        df = materialize(self.rows, ZSTD_WRITE_OPTIONS)
        return ParsedFiles(df, self.fields, materialize(_summarise_splits(df)))

    def verdicts(self) -> DataFrame:
        """Return one row per file with its ``status``, failure ``reason``, first invalid record and record count."""
        return self.pieces.filter("start = 0").selectExpr(
            *_FILE_COLUMNS,
            "if(reason IS NULL, 'SUCCESS', 'FAILED') AS status",
            "reason",
            "if(reason = 'bad_record', first_bad_record, NULL) AS first_bad_record",
            "if(reason IS NULL, file_records, 0) AS record_count",
        )

    def records(self) -> DataFrame:
        """Return the records of valid files, with a per-file ``record_no`` and an ``arrival`` sequence number.

        ``arrival`` is unique and increases by file, then by record. A file has fewer records than bytes, so offsetting
        by the size of the preceding files orders all records without a sort or the other files' record counts.
        """
        valid_splits = self.pieces.filter("reason IS NULL").select(
            "file_no", "start", "records_before"
        )
        records = self.rows.filter("position IS NOT NULL")
        return lookup_join(
            records, valid_splits, ["file_no", "start"], "inner", spread_by=["position"]
        ).selectExpr(
            "file_name",
            "modified_at",
            "records_before + position AS record_no",
            "bytes_before + records_before + position AS arrival",
            *self.fields,
        )


def _summarise_splits(df: DataFrame) -> DataFrame:
    """Return one row per split, with the count of preceding records in its file and file-level validation results."""
    file_window = "OVER (PARTITION BY file_no)"
    # Aggregate errors by numeric rank, because a string aggregate would force a sort-based aggregation.
    errors_sql = f"array{_FILE_ERRORS}"
    error_rank = (
        f"if(piece_fault IS NULL, 0, array_position({errors_sql}, piece_fault))"
    )
    return (
        df.groupBy(*_FILE_COLUMNS, "start")
        .agg(
            *alias_expressions(
                records="count(position)",
                first_bad="min(position) FILTER (WHERE is_bad)",
                rank=f"min({error_rank})",
            )
        )
        .selectExpr(
            "*", f"sum(records) OVER ({FILE_ORDER_WINDOW}) - records AS records_before"
        )
        .selectExpr(
            *_FILE_COLUMNS,
            "start",
            "records_before",
            f"sum(records) {file_window} AS file_records",
            f"min(records_before + first_bad) {file_window} AS first_bad_record",
            f"get({errors_sql}, int(max(rank) {file_window}) - 1) AS fault",
        )
        .selectExpr(
            "* EXCEPT (fault)",
            "coalesce(fault, if(first_bad_record IS NULL, NULL, 'bad_record')) AS reason",
        )
    )
