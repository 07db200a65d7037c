"""Helpers for building small test datasets and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.dataset import SCHEMAS
from tillhouse.sources.drop_folder import DropFolder

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(4,3)": pa.decimal128(4, 3),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(18,6)": pa.decimal128(18, 6),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

NOON = datetime(2026, 7, 1, 12)


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to an unordered multiset, rounding floats to nine significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"


def write_dataset(dataset_dir: Path, **tables: list[tuple]) -> str:
    """Write an exported dataset as Parquet from tuples in schema order. Omitted tables are written empty."""
    dataset_dir.mkdir(parents=True, exist_ok=True)
    for table, columns in SCHEMAS.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), dataset_dir / f"{table}.parquet"
        )
    return str(dataset_dir)


def read_table(dataset_dir: str | Path, table: str) -> list[tuple]:
    rows = pq.read_table(
        f"{dataset_dir}/{table}.parquet", columns=list(SCHEMAS[table])
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_sql(dataset_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against an exported dataset and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{dataset_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def drop_folder(
    spark: SparkSession, landing_dir: Path, kind: str, files: Mapping[str, str | bytes]
) -> DropFolder:
    landing_dir.mkdir(parents=True, exist_ok=True)
    for file_name, content in files.items():
        (landing_dir / file_name).parent.mkdir(exist_ok=True)
        (landing_dir / file_name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return DropFolder(spark, str(landing_dir), kind)
