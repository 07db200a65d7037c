"""Route, validate and load drop folder files and feedback pushes."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.ordering import number_rows
from tillhouse.operators.sizing import repartition_if_small
from tillhouse.plans import deliveries, loads
from tillhouse.plans.intake import ingest_pushes
from tillhouse.queries.dataset import Dataset
from tillhouse.session import run_concurrently
from tillhouse.sources import drop_folder, pushes
from tillhouse.sources.csv_files import parse_campaign_files, parse_sales_files
from tillhouse.sources.drop_folder import CSV, FEEDBACKS
from tillhouse.sources.feedback_files import parse_feedback_files
from tillhouse.sources.store import Store
from tillhouse.tables import (
    BRONZE_TABLES,
    CAMPAIGN_PRODUCT,
    FEEDBACK,
    INGESTION_LOG,
    SALES,
    Table,
)

_OUTCOME_COLUMNS = (
    "rows_inserted",
    "rows_updated",
    "rows_skipped",
    "status",
    "error_message",
)


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file in both drop folders with its size and the target table inferred from its name."""
    return drop_folder.route_files(*Dataset(spark, data_dir).drop_folders())


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and failure reason for each sales and mapping file. Loads are all-or-nothing."""
    files = Dataset(spark, data_dir).drop_folder(CSV).contents()
    return (
        parse_sales_files(files)
        .verdicts()
        .unionByName(parse_campaign_files(files).verdicts())
        .drop("file_no")
    )


def validate_feedback_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and failure reason for each feedback file. Loads are all-or-nothing."""
    files = Dataset(spark, data_dir).drop_folder(FEEDBACKS).contents()
    return parse_feedback_files(files).verdicts().drop("file_no", "table_name")


def validate_feedback_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the received record count or the rejection reason for each push."""
    return pushes.build_receipts(_validate_pushes(spark, data_dir))


def rejected_feedback_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected push with its rejection reason and payload, so the sender can fix it."""
    return pushes.get_rejected_payloads(_validate_pushes(spark, data_dir))


def parse_feedback_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of accepted pushes into typed rows, before deduplication by key."""
    return pushes.extract_accepted_records(_validate_pushes(spark, data_dir)).distinct()


def load_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the sales files to bronze and return the new rows with their source file and record number."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store(SALES)
    loads.sales_load_step(dataset.drop_folder(CSV).contents()).run(store).or_raise()
    return rows_added_by(store, SALES, "file_name")


def load_campaign_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new campaign-product pairs into bronze and return them with their source file and record number."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store(CAMPAIGN_PRODUCT)
    loads.campaign_load_step(dataset.drop_folder(CSV).contents()).run(store).or_raise()
    return rows_added_by(store, CAMPAIGN_PRODUCT, "file_name")


def load_feedback_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feedback files into bronze and return the full table with lineage columns."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store(FEEDBACK)
    loads.feedback_files(dataset.drop_folder(FEEDBACKS).contents()).run(
        store
    ).or_raise()
    return read_with_lineage(store, FEEDBACK)


def load_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial files, replay redeliveries one version at a time, and return each round's log entries."""
    dataset = Dataset(spark, data_dir)
    store, folders = dataset.new_store(*BRONZE_TABLES), dataset.drop_folders()
    version = F.expr("row_number() OVER (PARTITION BY file_name ORDER BY modified_at)")
    redeliveries = {
        kind: dataset.redelivered_files(kind).withColumn("version", version)
        for kind in (CSV, FEEDBACKS)
    }
    max_version = (
        dataset.table("redelivered_files")
        .groupBy("file_name")
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )

    logs = [
        deliveries.load_changed_files(store, *folders).log.withColumn(
            "round_no", F.lit(0)
        )
    ]
    for round_no in range(1, max_version + 1):
        folders = [
            drop_folder.restore_files(
                redeliveries[f.kind].filter(f"version = {round_no}"), f
            )
            for f in folders
        ]
        logs.append(
            deliveries.load_changed_files(store, *folders).log.withColumn(
                "round_no", F.lit(round_no)
            )
        )
    return reduce(DataFrame.union, logs).select(
        "file_name", "round_no", "table_name", *_OUTCOME_COLUMNS
    )


def load_named_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every file by path, including those that routing would ignore, and return each file's log entry."""
    dataset = Dataset(spark, data_dir)
    store, (csv_folder, feedback_folder) = (
        dataset.new_store(*BRONZE_TABLES),
        dataset.drop_folders(),
    )
    store.create(INGESTION_LOG)
    is_mapping = F.col("file_name").contains("campaign_product")

    def load_files(
        table: Table, folder: drop_folder.DropFolder, files: DataFrame
    ) -> DataFrame:
        numbered = number_rows(files.select("file_name"), ["file_name"])
        paths = numbered.select(
            F.concat(F.lit(f"{folder.location}/"), "file_name"), "row_no"
        ).toDF("path", "place")
        first_log_id = (
            0
            if numbered.isEmpty()
            else loads.load_named_files(store, table, paths).steps[0].first_log_id
        )
        log = store.read(INGESTION_LOG).withColumnRenamed("file_name", "logged_name")
        return numbered.join(log, F.col("id") == F.col("row_no") + (first_log_id - 1))

    jobs = [
        partial(
            load_files,
            CAMPAIGN_PRODUCT,
            csv_folder,
            dataset.files(CSV).filter(is_mapping),
        ),
        partial(load_files, SALES, csv_folder, dataset.files(CSV).filter(~is_mapping)),
        partial(load_files, FEEDBACK, feedback_folder, dataset.files(FEEDBACKS)),
    ]
    log_entries = reduce(DataFrame.union, run_concurrently(spark, jobs))
    return log_entries.select(
        "file_name", "table_name", "logged_name", *_OUTCOME_COLUMNS
    )


def ingest_feedback_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the push backlog into bronze and return the new rows with their push id and record number."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store(FEEDBACK)
    ingest_pushes(store, dataset.pushes())
    return rows_added_by(store, FEEDBACK, "push_id")


def rows_added_by(store: Store, table: Table, lineage_column: str) -> DataFrame:
    """Return the bronze rows where ``lineage_column`` (``file_name`` or ``push_id``) is not null."""
    ingested_rows = store.read(table, internal=True).filter(
        f"{lineage_column} IS NOT NULL"
    )
    return ingested_rows.select(lineage_column, "record_no", *table.columns)


def read_with_lineage(store: Store, table: Table) -> DataFrame:
    """Read a bronze table with each row's source file and record number, falling back to ``stored`` and its id."""
    lineage = (
        "coalesce(file_name, 'stored') AS origin",
        "if(file_name IS NULL, id, record_no) AS origin_no",
    )
    return store.read(table, internal=True).selectExpr(*lineage, *table.columns)


def _validate_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pushes.validate_pushes(
        repartition_if_small(Dataset(spark, data_dir).pushes())
    )
