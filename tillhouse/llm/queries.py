"""Queries that run each corpus operator with its production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and
``labels`` (doc_id, quality).
"""

import os
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.llm import repetition
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.documents import text_bytes
from tillhouse.llm.html_text import extract_text
from tillhouse.llm.line_dedup import deduplicate_units
from tillhouse.llm.mixing import MixPlan, Source, plan_mix
from tillhouse.llm.quality_classifier import score_quality, train_quality_model
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.suffix_dedup import remove_repeated_substrings
from tillhouse.llm.token_files import read_tokens, write_tokens
from tillhouse.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tillhouse.operators.sizing import repartition_if_small

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MIX_EPOCHS = 2
TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
QUALITY_THRESHOLD = 0.3
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def evaluate_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return classify_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    evaluated = repetition.evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *repetition.COUNT_METRICS,
        "base_failed",
        "kept",
        "failed_rule",
        *repetition.RATIO_THRESHOLDS,
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score every document. The ``held_out`` fold (20%) is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~_is_held_out())
    )
    scored = score_quality(docs, model, QUALITY_THRESHOLD)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages seen earlier in the corpus, returning the cleaned text and removed spans."""
    cleaned = deduplicate_units(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed", "removed_spans")


def find_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document repeats earlier substrings of 100+ bytes, and hash the remaining bytes."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def measure_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and hash the ids of the matching items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(
        read_table(spark, data_dir, "documents"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_training_mix(read_table(spark, data_dir, "documents")).usage()


def build_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the token files and a checksum of the token ids read back from them."""
    return write_and_verify_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan the training mix, assigning ``SOURCE_WEIGHTS`` to the sources in round-robin order."""

    def assign_weights(sources: Sequence[Source]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return plan_mix(docs, assign_weights, MIX_VOLUME, MIX_EPOCHS)


def write_and_verify_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back and return one row per document with a checksum of its decoded token ids.

    ``output_dir`` defaults to scratch space and ``tokenizer_dir`` to the ``TOKENIZER_DIR`` environment variable.
    """
    output_dir = output_dir or scratch.new_scratch_folder(docs.sparkSession, "tokens")
    write_tokens(
        docs,
        output_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
        EOS_TOKEN_ID,
    )
    decoded = read_tokens(docs.sparkSession, output_dir)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
