"""Ingestion of files from the drop folder into bronze.

All files for a table load in one Spark job, with the same result as loading them sequentially in batch order. Each
file loads atomically and gets its own log entry, with zero counts if it was rejected. New ids increase in batch order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, prefilter_by_keys
from tillhouse.operators.merge import dedup_grouping_columns, filter_new_rows
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.plans.steps import RunReport, Step, build_log_entries
from tillhouse.scratch import ZSTD_WRITE_OPTIONS, materialize
from tillhouse.sources.csv_files import parse_campaign_files, parse_sales_files
from tillhouse.sources.drop_folder import FileBatch, batch_from_paths
from tillhouse.sources.feedback_files import parse_feedback_files
from tillhouse.sources.parsed_files import ParsedFiles
from tillhouse.sources.store import Store, Transaction
from tillhouse.tables import (
    CAMPAIGN_PRODUCT,
    FEEDBACK,
    FEEDBACK_KEY,
    MAPPING_KEY,
    SALES,
    Table,
)

# Loads the files in a batch that target one table, and returns their log entries.
Loader = Callable[[Transaction, FileBatch], DataFrame]

_EXPLANATIONS = {
    "unreadable": "the file could not be opened",
    "not_utf8": "the file is not UTF-8 text",
    "empty": "the file has no header",
    "missing_column": "the header lacks a required column",
    "not_json": "the file is not exactly one JSON value",
    "not_array": "the file is not a JSON array",
}


def sales_load_step(batch: FileBatch) -> Step:
    """Return a step that appends every record. Reloading a file duplicates rows in bronze; silver deduplicates them."""
    return make_load_step(SALES, batch, append_sales)


def campaign_load_step(batch: FileBatch) -> Step:
    """Return a step that inserts new campaign-product pairs and counts the rest as skipped."""
    return make_load_step(CAMPAIGN_PRODUCT, batch, add_campaign_pairs)


def feedback_files(batch: FileBatch) -> Step:
    """Return a step that upserts feedback. Each key keeps its first id and takes the latest comment, even if null."""
    return make_load_step(FEEDBACK, batch, upsert_feedback)


def load_named_files(
    store: Store, table: Table, paths: Sequence[str] | DataFrame
) -> RunReport:
    """Load files into a bronze table in the given order, regardless of their names, and log each by its base name.

    A missing path is logged as failed. No other files are read, and silver and gold are left unchanged.
    For a large number of files, pass a DataFrame with ``path`` and ``place`` columns; see ``batch_from_paths``.
    """
    step = make_load_step(
        table, batch_from_paths(store.spark, paths, table.name), LOADERS[table]
    )
    return RunReport.of(store, [step.run(store)])


def make_load_step(table: Table, batch: FileBatch, loader: Loader) -> Step:
    def list_files(_spark) -> DataFrame:
        return _log_subjects(batch.listing.filter(F.col("table_name") == table.name))

    return Step(table, lambda txn: loader(txn, batch), list_files)


def append_sales(txn: Transaction, batch: FileBatch) -> DataFrame:
    parsed = parse_sales_files(batch).staged()
    _append(txn, SALES, parsed.records())
    return _entries(parsed.verdicts(), parsed, SALES, inserted="record_count")


def add_campaign_pairs(txn: Transaction, batch: FileBatch) -> DataFrame:
    parsed = parse_campaign_files(batch).staged()
    new_pairs_df = filter_new_rows(
        parsed.records(), txn.read(CAMPAIGN_PRODUCT), MAPPING_KEY, order=["arrival"]
    )
    counts_df = _count_inserted(parsed, _append(txn, CAMPAIGN_PRODUCT, new_pairs_df))
    return _entries(
        counts_df,
        parsed,
        CAMPAIGN_PRODUCT,
        inserted="added",
        skipped="record_count - added",
    )


def upsert_feedback(
    txn: Transaction, batch: FileBatch, newest_wins: bool = False
) -> DataFrame:
    """Upsert feedback. With ``newest_wins``, a comment from a more recently modified file is not overwritten."""
    parsed = parse_feedback_files(batch).staged()
    source_df = materialize(_deduplicate_feedback(parsed.records()), ZSTD_WRITE_OPTIONS)

    changes_df = source_df.selectExpr(
        *FEEDBACK_KEY, "struct(comment, revision, file_versions) AS new"
    )
    target_df = prefilter_by_keys(
        txn.read(FEEDBACK, internal=True, months_of=source_df), source_df, FEEDBACK_KEY
    )
    if not fits_broadcast(changes_df):
        # Records with a new key update nothing, so filter them out to avoid shuffling their comments.
        changes_df = prefilter_by_keys(changes_df, target_df, FEEDBACK_KEY)
    matched_df = lookup_join(
        target_df, changes_df, FEEDBACK_KEY, "inner", spread_by=["id"]
    )
    is_older = "(new.revision.modified_at, new.revision.file_name) < (revision.modified_at, revision.file_name)"
    keep_existing = is_older if newest_wins else "false"
    updated_df = materialize(
        matched_df.selectExpr(
            "* EXCEPT (comment, revision, file_versions, changed_in, new)",
            f"if({keep_existing}, comment, new.comment) AS comment",
            f"if({keep_existing}, revision, new.revision) AS revision",
            "coalesce(file_versions, 0) + new.file_versions AS file_versions",
            f"if({keep_existing} OR comment <=> new.comment, changed_in, {txn.version(FEEDBACK) + 1}) AS changed_in",
        )
    )
    if not updated_df.isEmpty():
        txn.update(FEEDBACK, updated_df, updated_df)
    counts_df = _count_inserted(
        parsed,
        _append(txn, FEEDBACK, filter_new_rows(source_df, updated_df, FEEDBACK_KEY)),
    )
    return _entries(
        counts_df, parsed, FEEDBACK, inserted="added", updated="record_count - added"
    )


LOADERS: dict[Table, Loader] = {
    SALES: append_sales,
    CAMPAIGN_PRODUCT: add_campaign_pairs,
    FEEDBACK: upsert_feedback,
}


def _deduplicate_feedback(records: DataFrame) -> DataFrame:
    """Return one row per key, with the lineage of its first record and the comment of its last."""
    revision_sql = "struct(modified_at, file_name, record_no) AS revision"
    return (
        records.groupBy(*dedup_grouping_columns(FEEDBACK_KEY, "arrival"))
        .agg(
            F.expr("min_by(struct(arrival, file_name, record_no), arrival) AS origin"),
            F.expr(f"max_by(struct(comment, {revision_sql}), arrival) AS latest"),
            F.expr("count(*) AS file_versions"),
        )
        .selectExpr(*FEEDBACK_KEY, "origin.*", "latest.*", "file_versions")
    )


def _append(txn: Transaction, table: Table, records: DataFrame) -> DataFrame:
    with_ids_df = records.withColumn("id", F.col("arrival") + txn.last_id(table))
    return txn.append(table, with_ids_df, known_unique=True, staged=True).rows


def _count_inserted(parsed: ParsedFiles, inserted_df: DataFrame) -> DataFrame:
    counts_df = inserted_df.groupBy("file_name").agg(F.count("*").alias("added"))
    return parsed.verdicts().join(counts_df, "file_name", "left").fillna(0, ["added"])


def _entries(
    file_results_df: DataFrame, parsed: ParsedFiles, table: Table, **counts: str
) -> DataFrame:
    """Build one log entry per file. The files load together, so the job's duration is allocated by record count."""
    cases = " ".join(
        f"WHEN '{reason}' THEN '{message}'" for reason, message in _EXPLANATIONS.items()
    )
    error_sql = f"(reason || ': ' || CASE reason {cases} ELSE 'record ' || first_bad_record || ' is not valid' END)"
    total_weight = (
        parsed.verdicts().selectExpr("coalesce(sum(record_count + 1), 1)").first()[0]
    )
    time_share = f"(record_count + 1) / {total_weight}"
    return build_log_entries(
        _log_subjects(file_results_df),
        table,
        error=error_sql,
        time_share=time_share,
        **counts,
    )


def _log_subjects(files_df: DataFrame) -> DataFrame:
    base_name = F.substring_index("file_name", "/", -1)
    return files_df.withColumnRenamed("file_no", "entry_no").withColumn(
        "file_name", base_name
    )
