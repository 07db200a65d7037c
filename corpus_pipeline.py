"""Pipeline that converts raw documents into token files for language-model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet`` and
``benchmark.parquet``. Every stage except the last returns rows of ``docs`` with all columns unchanged, regardless of
their names. All stages accept an empty DataFrame.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.queries import read_table, plan_training_mix, write_and_verify_tokens
from tillhouse.llm.repetition import drop_low_quality
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.stages import load_or_compute
from tillhouse.scratch import materialize
from tillhouse.session import start_session

TOKEN_FOLDER_SETTING = "spark.tillhouse.tokenFolder"
STAGE_FOLDER_SETTING = "spark.tillhouse.stageFolder"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or symbol-heavy. Rows are evaluated independently."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, including each whole document zero, one or two times.

    An upsampled document appears as two rows with the same id. Null is treated as a separate source, texts without
    words are excluded, and rows with the same id, text and source count as one document.
    """
    return plan_training_mix(docs).arrange(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids, then read them back to return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    Files are written to the new directory given by ``spark.tillhouse.tokenFolder``. If that is unset, they are written
    to scratch space and kept for the lifetime of the application. Null text is encoded as just the end token, and null
    document ids sort last.
    """
    return write_and_verify_tokens(docs, spark.conf.get(TOKEN_FOLDER_SETTING, None))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory for the next stage to read.

    If ``spark.tillhouse.stageFolder`` is set, outputs are checkpointed there instead, and stages with an existing
    checkpoint are skipped. Different inputs therefore need a different checkpoint directory.
    """
    checkpoint_dir = spark.conf.get(STAGE_FOLDER_SETTING, None)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        compute = partial(stage, spark, docs, sf_dir)
        docs = (
            load_or_compute(spark, f"{checkpoint_dir}/{name}", compute)
            if checkpoint_dir
            else materialize(compute())
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files for language-model training."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("tokens", help="new folder for the token files")
    parser.add_argument(
        "--stages",
        default="",
        help="folder that keeps each stage's result; name it again to resume",
    )
    args = parser.parse_args()
    spark = start_session(
        "corpus", {TOKEN_FOLDER_SETTING: args.tokens, STAGE_FOLDER_SETTING: args.stages}
    )
    run(spark, args.corpus).selectExpr(
        "count(*) AS documents", "coalesce(sum(n_tokens), 0) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
