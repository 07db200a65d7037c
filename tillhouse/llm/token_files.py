"""Write a corpus as entropy-coded token ids and read it back in parallel.

A token folder contains two Parquet tables. Parquet is only the container, providing atomic task commits and splittable
files on any file system; the ids themselves are stored in the binary frame format described in ``rans``.

``blocks``
    ``start`` (the block's token offset in the corpus), ``first_doc_id``, ``last_doc_id``, the ``doc_ids`` and
    ``lengths`` of its documents, and the ``frame``. Documents never span blocks.
``frequencies``
    ``token_id`` and ``frequency``: the frequency table shared by all frames. It is written last.
"""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.llm import rans
from tillhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    slice_by_weight,
    slice_texts,
)
from tillhouse.llm.documents import KEY_COLUMNS, build_key_columns, map_batches
from tillhouse.llm.tokenizing import TextEncoder

BLOCK_IDS = 2 << 20

_CHUNK_BYTES = 8 << 20
_DOCUMENT_INDEX_FIELDS = [
    ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())),
]
_RAW_BLOCK_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("offset", pa.int64()),
        *_DOCUMENT_INDEX_FIELDS,
        ("ids", pa.binary()),
    ]
)
_ENCODED_BLOCK_SCHEMA = pa.schema(
    [("start", pa.int64()), *_DOCUMENT_INDEX_FIELDS, ("frame", pa.binary())]
)
_TOKEN_COUNT_SCHEMA = pa.schema([("token_id", pa.int64()), ("occurrences", pa.int64())])
_DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)
# Multi-megabyte rows need small row groups, with a size check after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

# Each worker caches the current job's encoder so that its word cache is reused across tasks.
_encoder_cache: dict[str, TextEncoder] = {}


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each text, append ``end_id``, and write all ids in ``doc_id`` order to a new token folder.

    Every row is written, so documents repeated by a data mix stay repeated. Null ids sort last, and texts with the same
    id are ordered by hash. A null or empty text produces only the end id; a long text can push its block past
    ``block_ids``. Other columns are ignored, and an empty corpus produces a folder with no blocks.

    Texts are sorted and tokenized once. Only per-token counts and per-partition totals are collected to the driver.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = max(TextEncoder(tokenizer_json).n_ids, end_id + 1)
    id_type = np.min_scalar_type(vocab_size)

    with scratch.scope():
        raw_blocks = _build_raw_blocks(
            docs,
            spark.sparkContext.broadcast(tokenizer_json),
            id_type.type(end_id),
            block_ids,
        )
        raw_blocks = scratch.materialize(
            raw_blocks, {**_LARGE_ROW_WRITE_OPTIONS, "compression": "zstd"}
        )
        table = rans.FrequencyTable.from_counts(
            _count_ids(raw_blocks, id_type, vocab_size)
        )
        shard_sizes = sorted(
            raw_blocks.selectExpr("shard", "explode(lengths)")
            .groupBy("shard")
            .sum("col")
            .collect()
        )
        shard_starts = dict(
            zip(
                (shard for shard, _ in shard_sizes),
                lengths_to_offsets([size for _, size in shard_sizes]),
            )
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for shard, offset, doc_ids, lengths, ids in _iter_rows(batches):
                frame = rans.encode(np.frombuffer(ids, id_type), table)
                yield [[shard_starts[shard] + offset], [doc_ids], [lengths], [frame]]

        blocks = map_batches(raw_blocks, encode, _ENCODED_BLOCK_SCHEMA).selectExpr(
            "*",
            "array_min(doc_ids) AS first_doc_id",
            "array_max(doc_ids) AS last_doc_id",
        )
        blocks.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(
            f"{folder}/blocks", compression="none"
        )
    frequencies = pa.table(
        {
            "token_id": np.arange(vocab_size),
            "frequency": table.frequencies.astype(np.int64),
        }
    )
    spark.createDataFrame(frequencies).coalesce(1).write.parquet(
        f"{folder}/frequencies"
    )


def read_tokens(
    spark: SparkSession, folder: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids`` (little-endian uint32).

    If an inclusive ``doc_id_range`` is given, blocks outside it are skipped and decoding starts at the nearest
    checkpoint. A checksum mismatch in a frame fails the job.
    """
    frequencies = (
        spark.read.parquet(f"{folder}/frequencies").toArrow().sort_by("token_id")
    )
    table = rans.FrequencyTable(frequencies["frequency"].to_numpy())
    blocks = spark.read.parquet(f"{folder}/blocks")
    if doc_id_range:
        min_doc_id, max_doc_id = doc_id_range
        blocks = blocks.filter(
            (F.col("last_doc_id") >= min_doc_id) & (F.col("first_doc_id") <= max_doc_id)
        )

    def is_in_range(doc_id: int | None) -> bool:
        return (
            not doc_id_range
            or doc_id is not None
            and doc_id_range[0] <= doc_id <= doc_id_range[1]
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for start, doc_ids, lengths, frame in _iter_rows(batches):
            if doc_indices := [
                i for i, doc_id in enumerate(doc_ids) if is_in_range(doc_id)
            ]:
                bounds = lengths_to_offsets(lengths)[
                    doc_indices[0] : doc_indices[-1] + 2
                ]
                ids = rans.decode(frame, table, int(bounds[0]), int(bounds[-1]))
                packed = to_binary_array(ids, (bounds - bounds[0]) * ids.itemsize)
                yield [
                    [doc_ids[i] for i in doc_indices],
                    start + bounds[:-1],
                    np.diff(bounds),
                    packed,
                ]

    return map_batches(
        blocks.select(*_ENCODED_BLOCK_SCHEMA.names), decode, _DOCUMENT_SCHEMA
    )


def _build_raw_blocks(
    docs: DataFrame, tokenizer_json: Broadcast, end_id: np.integer, block_ids: int
) -> DataFrame:
    """Build blocks of raw token ids, each with its ``shard`` of the sorted corpus and its ``offset`` in that shard."""
    job_id = uuid.uuid4().hex

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        offset = 0
        for batch in batches:
            for chunk in slice_texts(batch["text"], _CHUNK_BYTES):
                shards, doc_ids, texts = batch[chunk].columns
                ids, bounds = _get_encoder(job_id, tokenizer_json).encode(texts)
                ids = np.insert(
                    ids.astype(end_id.dtype, copy=False), bounds[1:], end_id
                )
                lengths = np.diff(bounds) + 1
                bounds = lengths_to_offsets(lengths)
                for block in slice_by_weight(lengths, block_ids):
                    block_tokens = ids[bounds[block.start] : bounds[block.stop]]
                    yield [
                        shards[:1],
                        [offset],
                        [doc_ids[block].to_pylist()],
                        [lengths[block]],
                        [block_tokens.tobytes()],
                    ]
                    offset += len(block_tokens)

    texts = (
        docs.select(*build_key_columns(), "doc_id", "text")
        .repartitionByRange(*KEY_COLUMNS)
        .sortWithinPartitions(*KEY_COLUMNS)
    )
    columns = (
        "spark_partition_id()",
        "bigint(doc_id)",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    return map_batches(texts.selectExpr(*columns), tokenize, _RAW_BLOCK_SCHEMA)


def _get_encoder(job_id: str, tokenizer_json: Broadcast) -> TextEncoder:
    if job_id not in _encoder_cache:
        # Spark already runs one task per core, so tokenizer parallelism is unnecessary.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoder_cache.clear()
        _encoder_cache[job_id] = TextEncoder(tokenizer_json.value)
    return _encoder_cache[job_id]


def _count_ids(raw_blocks: DataFrame, id_type: np.dtype, vocab_size: int) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(vocab_size, np.int64)
        for (ids,) in _iter_rows(batches):
            counts += np.bincount(np.frombuffer(ids, id_type), minlength=vocab_size)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    totals = (
        map_batches(raw_blocks.select("ids"), count_tokens, _TOKEN_COUNT_SCHEMA)
        .groupBy("token_id")
        .sum("occurrences")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield [column[row].as_py() for column in batch.columns]
