"""The feedback archive: numbered JSON array files that the feedback loader can read back."""

import uuid
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.operators.ordering import number_rows
from tillhouse.sources import filesystem
from tillhouse.sources.drop_folder import FEEDBACKS, FileBatch, DropFolder
from tillhouse.sources.feedback_files import parse_feedback_files
from tillhouse.tables import FEEDBACK_FIELDS

ROWS_PER_FILE = 250_000

_FILE_NUMBER_SQL = r"try_cast(regexp_extract(file_name, r'\Afeedbacks_raw([1-9][0-9]*)\.json\z') AS bigint)"


def archive_feedback(
    feedback_df: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> list[str]:
    """Write feedback in id order as ``feedbacks_rawN.json`` files, and return their names.

    Each batch takes the lowest unused N, and existing files are never modified. Nulls are written explicitly, because
    the loader rejects records with missing keys.
    """
    if rows_per_file < 1:
        raise ValueError(f"rows_per_file must be positive, not {rows_per_file}")
    folder = filesystem.qualify_path(feedback_df.sparkSession, folder)
    staging_folder = f"{folder}/_staging-{uuid.uuid4().hex}"
    try:
        with scratch.scope():
            num_batches = _write_batches(feedback_df, staging_folder, rows_per_file)
        existing_files = filesystem.list_files(folder)
        available_names = (
            name
            for number in count(1)
            if (name := f"feedbacks_raw{number}.json") not in existing_files
        )
        return [
            _publish_batch(
                f"{staging_folder}/batch={batch_id}", folder, available_names
            )
            for batch_id in range(num_batches)
        ]
    finally:
        filesystem.remove_own_folder(staging_folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived records with their ``file_name``, numbered from 1 by file number and array position."""
    archive = DropFolder(spark, folder, FEEDBACKS)
    routing_sql = f"if({_FILE_NUMBER_SQL} IS NULL, 'ignored', 'feedback')"
    files_df = archive.files().withColumn("table_name", F.expr(routing_sql))
    file_batch = FileBatch.of(
        archive.location, files_df, [_FILE_NUMBER_SQL], route=routing_sql
    )
    records_df = (
        parse_feedback_files(file_batch)
        .staged()
        .records()
        .select("arrival", "file_name", *FEEDBACK_FIELDS)
    )
    return number_rows(records_df, ["arrival"]).drop("arrival")


def _write_batches(
    feedback_df: DataFrame, staging_folder: str, rows_per_file: int
) -> int:
    """Write each batch as a JSON array with one record per line, so that no file is built in memory."""
    numbered_df = number_rows(feedback_df.select("id", *FEEDBACK_FIELDS), ["id"])
    row_count = numbered_df.count()
    num_batches = -(-row_count // rows_per_file)
    if num_batches:
        json_options = "map('ignoreNullFields', 'false', 'dateFormat', 'yyyy-MM-dd')"
        record_sql = f"to_json(struct({', '.join(FEEDBACK_FIELDS)}), {json_options})"
        prefix_sql = rf"if(row_no = batch * {rows_per_file} + 1, '[\n  ', '  ')"
        suffix_sql = rf"if(row_no = least((batch + 1) * {rows_per_file}, {row_count}), '\n]', ',')"
        (
            numbered_df.selectExpr("*", f"(row_no - 1) div {rows_per_file} AS batch")
            .repartitionById(num_batches, F.col("batch").cast("int"))
            .sortWithinPartitions("batch", "row_no")
            .selectExpr(
                "batch", f"{prefix_sql} || {record_sql} || {suffix_sql} AS line"
            )
            .write.option("compression", "none")
            .option("maxRecordsPerFile", 0)
            .partitionBy("batch")
            .text(staging_folder)
        )
    return num_batches


def _publish_batch(
    batch_folder: str, archive_folder: str, available_names: Iterator[str]
) -> str:
    (staged_file,) = filesystem.list_data_files(batch_folder)
    while True:
        name = next(available_names)
        try:
            filesystem.rename_no_overwrite(staged_file, f"{archive_folder}/{name}")
            return name
        except FileExistsError:
            continue
