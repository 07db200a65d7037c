"""Small synthetic corpora for tests."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)
# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "place variant start end spans rank size fingerprint group rows row turn others slot part kept score predicted "
    "n_words n_hit contaminated n_removed removed_spans kept_bytes ids shard host rule title label"
).split()

_SYLLABLES = "ka lo mi ter en sa ru pol é ün ña ot is ve da ch ber ing qu ax".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate one line of non-repetitive text from seeded random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[tuple]:
    """Return rows with unique ids and null, empty, blank, short, repetitive, non-Latin, long or duplicate texts."""
    texts = [
        None,
        "",
        " \t\r\n\n",
        "one",
        "Two Words",
        "a" * 700,
        "ab " * 300,
        "语言 模型\xa0ΑΣ İ 😀\x1c\x00 é " * 30,
        generate_text(1, 60),
        generate_text(1, 60),
        generate_text(1, 60).upper(),
        "\r\n".join(
            [
                generate_text(2, 12),
                generate_text(3, 40),
                generate_text(2, 12),
                "",
                generate_text(2, 12),
            ]
        ),
        "\n".join(generate_text(seed, 500) for seed in range(100, 200)),
        *(generate_text(seed, 25 * seed) for seed in range(4, 12)),
    ]
    return [
        (3 * index - 5, text, ("web", "Books", None)[index % 3])
        for index, text in enumerate(texts)
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) or (id, text, source) tuples.

    If ``clashing`` is true, add a column for each name in ``CONFLICTING_COLUMN_NAMES``.
    """
    table = _to_arrow_table(rows)
    for name in CONFLICTING_COLUMN_NAMES if clashing else ():
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def write_corpus(output_dir: Path, rows: list[tuple], benchmark: list[str] = ()) -> str:
    output_dir.mkdir(exist_ok=True)
    pq.write_table(_to_arrow_table(rows), output_dir / "documents.parquet")
    items = {
        "item_id": pa.array(range(len(benchmark)), pa.int64()),
        "text": pa.array(benchmark, pa.string()),
    }
    pq.write_table(pa.table(items), output_dir / "benchmark.parquet")
    return str(output_dir)


def read_rows(corpus_dir: str | Path, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def _to_arrow_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_COLUMNS.names, row)) for row in rows], DOCUMENT_COLUMNS
    )
