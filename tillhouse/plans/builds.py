"""Full builds of the stored silver and gold tables.

A build recomputes its table from the upstream layer and merges the result into the stored table, so row ids are stable
across builds. It is committed only if it completes and satisfies the table's constraints, together with a watermark
for its inputs. ``refresh`` continues incrementally from that watermark.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_now
from tillhouse.layers.gold import AGGREGATES, Aggregate
from tillhouse.layers.silver import (
    USABLE_FEEDBACK,
    clean_feedback,
    clean_sales,
    clean_sales_by_date,
)
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.merge import assign_missing_ids
from tillhouse.operators.ordering import number_rows
from tillhouse.plans.steps import Step, build_log_entries
from tillhouse.plans.translations import last_reply_id, with_saved_replies
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Transaction
from tillhouse.tables import (
    CAMPAIGN_PRODUCT,
    FEEDBACK,
    SALES,
    SILVER_FEEDBACK,
    SILVER_SALES,
    Table,
)
from tillhouse.text.scoring import Scorer
from tillhouse.text.sentiment import attach_scores

# Sentinel id watermark for an empty table, so that any future id counts as new.
NO_ID = -(2**63)


def silver_steps(scorer: Scorer) -> list[Step]:
    return [silver_sales(), silver_feedback(scorer)]


def gold_steps() -> list[Step]:
    return [gold(aggregate) for aggregate in AGGREGATES]


def silver_sales() -> Step:
    """Return a step that cleans all bronze sales and upserts the result on ``source_id``."""
    return _make_build_step(
        "silver", SILVER_SALES, lambda txn: {"inserted": rebuild_silver_sales(txn)}
    )


def silver_feedback(scorer: Scorer) -> Step:
    """Return a step that cleans and scores all bronze feedback and upserts the result on ``source_id``.

    Rows whose comment has since been withdrawn are left unchanged. Saved translation replies are used if there are any.
    """
    return _make_build_step(
        "silver",
        SILVER_FEEDBACK,
        lambda txn: {"inserted": rebuild_silver_feedback(txn, scorer)},
    )


def gold(aggregate: Aggregate) -> Step:
    """Return a step that recomputes a gold table from stored silver. Excluded silver rows are logged as skipped."""

    def build(txn: Transaction) -> dict[str, int]:
        skipped = (
            txn.read(aggregate.source).filter(f"NOT ({aggregate.counted})").count()
            if aggregate.counted
            else 0
        )
        return {"inserted": rebuild_gold(txn, aggregate), "skipped": skipped}

    return _make_build_step("gold", aggregate.table, build)


def sentiment_backfill_step(scorer: Scorer) -> Step:
    """Return a step that backfills only missing sentiment in silver feedback, scoring comments without translation."""

    def build(txn: Transaction) -> dict[str, int]:
        unscored_df = txn.read(SILVER_FEEDBACK).filter(
            "sentiment_score IS NULL AND comment IS NOT NULL"
        )
        row_count = unscored_df.count()
        if row_count:
            scores_df = scorer.scores_as_written(unscored_df)
            scored_df = attach_scores(
                unscored_df.drop("sentiment_score", "sentiment_label"), scores_df
            )
            txn.update(SILVER_FEEDBACK, unscored_df, scored_df)
        return {"updated": row_count}

    return _make_build_step("sentiment", SILVER_FEEDBACK, build)


def rebuild_silver_sales(txn: Transaction) -> int:
    bronze_df = txn.read(SALES)
    by_date = txn.splits_by_month(SILVER_SALES, bronze_df)
    cleaned_df = clean_sales_by_date(bronze_df) if by_date else clean_sales(bronze_df)
    # Bronze sales are append-only, so after the first build no older row can be missing from silver.
    source_ids = None if txn.marker(watermark_key(SILVER_SALES)) else cleaned_df
    jobs = [
        lambda: _upsert_silver(txn, SILVER_SALES, cleaned_df, source_ids, by_date),
        lambda: get_sales_watermarks(txn),
    ]
    row_count, watermarks = run_concurrently(txn.spark, jobs)
    txn.set_marker(watermark_key(SILVER_SALES), watermarks)
    return row_count


def rebuild_silver_feedback(txn: Transaction, scorer: Scorer) -> int:
    bronze_df, scorer = txn.read(FEEDBACK), with_saved_replies(txn, scorer)
    cleaned_df = clean_feedback(bronze_df, txn.read(CAMPAIGN_PRODUCT), scorer)
    source_ids = bronze_df.filter(USABLE_FEEDBACK).selectExpr("id AS source_id")
    jobs = [
        lambda: _upsert_silver(txn, SILVER_FEEDBACK, cleaned_df, source_ids),
        lambda: get_feedback_watermarks(txn, scorer),
    ]
    row_count, watermarks = run_concurrently(txn.spark, jobs)
    txn.set_marker(watermark_key(SILVER_FEEDBACK), watermarks)
    return row_count


def rebuild_gold(txn: Transaction, aggregate: Aggregate) -> int:
    """Rebuild a gold table. Existing groups keep their ids via a null-safe join, and obsolete groups are dropped."""
    table = aggregate.table
    aggregated_df = aggregate.compute(txn.read(aggregate.source))
    joined_df = null_safe_join(
        aggregated_df, txn.read(table).select("id", *table.unique), table.unique, "left"
    )
    df = assign_missing_ids(joined_df, table.unique, after=txn.last_id(table))
    txn.set_marker(watermark_key(table), txn.version(aggregate.source))
    return txn.replace(
        table, df.withColumn("aggregated_at", utc_now()), known_unique=True
    ).count


def watermark_key(table: Table) -> str:
    return f"built_from/{table.name}"


def get_sales_watermarks(txn: Transaction) -> dict[str, int]:
    return {"id": get_id_watermark(txn, SALES)}


def get_feedback_watermarks(txn: Transaction, scorer: Scorer) -> dict[str, int]:
    return {
        "id": get_id_watermark(txn, FEEDBACK),
        "version": txn.version(FEEDBACK),
        "mapping_id": get_id_watermark(txn, CAMPAIGN_PRODUCT),
        "reply_id": last_reply_id(scorer.replies, default=NO_ID),
    }


def get_id_watermark(txn: Transaction, table: Table) -> int:
    return NO_ID if txn.is_empty(table) else txn.last_id(table)


def with_new_ids(
    df: DataFrame, last_id: int, last_source_id: int, late_df: DataFrame | None
) -> DataFrame:
    """Assign ids greater than ``last_id`` to silver rows with a null ``id``, without sorting ``df``.

    ``late_df`` holds the few late-arriving rows with a ``source_id`` up to ``last_source_id``; they get sequential ids.
    The rest use their ``source_id`` plus the smallest offset needed, so silver ids grow no faster than bronze ids.
    """
    if late_df is not None and not late_df.isEmpty():
        numbered_df = number_rows(late_df.select("source_id"), ["source_id"])
        df = df.join(numbered_df, "source_id", "left").withColumn(
            "id", F.coalesce("id", F.col("row_no") + last_id)
        )
        df = df.drop("row_no")
        last_id = last_id + numbered_df.count()
    return df.withColumn(
        "id", F.coalesce("id", F.col("source_id") + max(last_id - last_source_id, 0))
    )


def _upsert_silver(
    txn: Transaction,
    table: Table,
    cleaned_df: DataFrame,
    source_ids: DataFrame | None,
    by_date: bool = False,
) -> int:
    """Upsert a full rebuild into a silver table and return the rebuild's row count.

    A rebuild replaces nearly every row, so it only needs the existing ids, and only joins those that differ from their
    ``source_id``. Existing rows missing from the rebuild are appended afterwards. ``source_ids`` provides the rebuild's
    ``source_id`` values cheaply; ``None`` means that all of them up to the highest stored one are already in the table.
    """
    cleaned_df = cleaned_df.withColumn("transformed_at", utc_now())
    target_df = txn.read(table)
    last_id = txn.last_id(table)
    if txn.is_empty(table) and not last_id:
        return txn.replace(
            table, cleaned_df.withColumn("id", F.col("source_id")), by_date=by_date
        ).count

    is_renumbered = "id <> source_id"
    target_count, renumbered_count, last_source_id = target_df.selectExpr(
        "count(*)", f"count_if({is_renumbered})", "coalesce(max(source_id), 0)"
    ).first()
    is_old = F.col("source_id") <= last_source_id
    id_overrides = target_df.filter(is_renumbered).select("source_id", "id")
    late_df = None
    if source_ids is not None:
        late_df = materialize(
            source_ids.filter(is_old)
            .select("source_id")
            .join(target_df, "source_id", "left_anti")
        )
        id_overrides = id_overrides.unionByName(late_df, allowMissingColumns=True)
    if renumbered_count or late_df is not None and not late_df.isEmpty():
        df = cleaned_df.join(
            materialize(id_overrides.withColumn("is_exception", F.lit(True))),
            "source_id",
            "left",
        )
        df = df.withColumn(
            "id",
            F.when(F.col("is_exception"), F.col("id")).when(is_old, F.col("source_id")),
        )
        by_date = False
    else:
        df = cleaned_df.withColumn("id", F.when(is_old, F.col("source_id")))
    df = with_new_ids(df, last_id, last_source_id, late_df)
    write_result = txn.replace(
        table, df, by_date=by_date, matched=F.count_if(F.col("id") <= last_id)
    )
    if write_result.measures["matched"] < target_count:
        unmatched_ids = materialize(
            target_df.select("source_id").join(
                write_result.rows, "source_id", "left_anti"
            )
        )
        txn.append(
            table,
            target_df.join(unmatched_ids, "source_id", "left_semi"),
            known_unique=True,
        )
    return write_result.count


def _make_build_step(
    log_name: str, table: Table, build: Callable[[Transaction], Mapping[str, int]]
) -> Step:
    def get_log_subject(spark: SparkSession) -> DataFrame:
        return spark.sql(f"SELECT 1L AS entry_no, '{log_name}' AS file_name")

    return Step(
        table,
        lambda txn: build_log_entries(get_log_subject(txn.spark), table, **build(txn)),
        get_log_subject,
    )
