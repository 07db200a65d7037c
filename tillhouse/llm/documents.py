"""Shared helpers for corpus operators: building document keys and joining results back to documents.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

* null text is treated as empty, and long texts are never truncated;
* rows with the same id and text count as one document, and each receives that document's result;
* documents are ordered by id, nulls last, with ties broken by text hash;
* other columns pass through, but any with the same name as an output column are overwritten;
* an empty corpus produces an empty result with the usual schema.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tillhouse.scratch import materialize
from tillhouse.shipping import ship_library

KEY_COLUMNS = ("place", "variant")
_NULL_RANK = 2**63 - 1


def rank_nulls_last(column: str) -> Column:
    """Convert an integer column to a sort key that orders nulls last."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(_NULL_RANK))


def build_key_columns(content_columns: Sequence[str] = ("text",)) -> list[Column]:
    """Build the non-null ``KEY_COLUMNS``: the id's sort key and a content hash to distinguish rows with the same id."""
    hash_inputs = [
        expr for name in content_columns for expr in (F.col(name), F.isnull(name))
    ]
    return [
        rank_nulls_last("doc_id").alias(KEY_COLUMNS[0]),
        F.xxhash64(*hash_inputs).alias(KEY_COLUMNS[1]),
    ]


def join_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
    content_columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Join ``results`` to ``docs`` on ``KEY_COLUMNS`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the result row as a struct column. The results are materialized first so that Spark
    chooses the join strategy from their actual size.
    """
    temp_name = f"finding_{uuid.uuid4().hex}"
    result = F.col(temp_name)
    packed = materialize(results).select(F.struct("*").alias(temp_name))
    join_condition = [
        key == result[field]
        for key, field in zip(
            build_key_columns(content_columns), KEY_COLUMNS, strict=True
        )
    ]
    joined = docs.join(packed, join_condition, how)
    return joined.withColumns(dict(build_columns(result))).drop(temp_name)


def arrow_column(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    *inputs: Column,
) -> Column:
    """Apply ``func`` to the ``inputs`` columns as an Arrow UDF, one batch at a time."""
    ship_library(spark)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return F.arrow_udf(process_batch, from_arrow_type(return_type))(*inputs)


def map_batches(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each output batch as a list of columns matching ``schema``."""
    ship_library(df.sparkSession)

    def process_partition(batches):
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=schema)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def with_struct_fields(
    df: DataFrame, struct: Column, struct_type: pa.StructType
) -> DataFrame:
    """Add each field of a struct as a column."""
    return df.withColumns({field.name: struct[field.name] for field in struct_type})


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")
