"""Build the stored silver and gold tables and merge subsequent builds into them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.layers.gold import (
    Aggregate,
    feedback_by_campaign,
    sales_by_month,
    sales_by_product,
)
from tillhouse.operators.joins import lookup_join, null_safe_join
from tillhouse.plans import builds, loads, refresh
from tillhouse.plans.translations import save_replies
from tillhouse.queries.dataset import Dataset, run_stages, read_business_columns
from tillhouse.queries.ingestion import read_with_lineage
from tillhouse.scratch import materialize
from tillhouse.sources.drop_folder import CSV
from tillhouse.sources.store import Store
from tillhouse.tables import (
    CAMPAIGN_PRODUCT,
    FEEDBACK,
    SALES,
    SILVER_FEEDBACK,
    SILVER_SALES,
    Table,
)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver sales: drop invalid rows, deduplicate, trim strings and recompute amounts."""
    return read_business_columns(
        _build_sales_store(Dataset(spark, data_dir)), SILVER_SALES
    )


def silver_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver feedback: clean the rows and add each campaign's product and each comment's sentiment."""
    return read_business_columns(
        _build_feedback_store(Dataset(spark, data_dir)), SILVER_FEEDBACK
    )


def gold_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store revenue, quantity, mean price and transaction count per month, country and product."""
    return read_business_columns(
        _build_sales_store(Dataset(spark, data_dir), [sales_by_month]),
        sales_by_month.table,
    )


def gold_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all-time revenue, quantity, mean price and transaction count per product."""
    return read_business_columns(
        _build_sales_store(Dataset(spark, data_dir), [sales_by_product]),
        sales_by_product.table,
    )


def gold_feedback_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store feedback volume and mean sentiment per campaign and product."""
    return read_business_columns(
        _build_feedback_store(Dataset(spark, data_dir), [feedback_by_campaign]),
        feedback_by_campaign.table,
    )


def merge_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver sales, load the sales files and rebuild; return each row's lineage, merge outcome and ids."""
    dataset = Dataset(spark, data_dir)
    store = _build_sales_store(dataset)
    previous = store.read(SILVER_SALES)
    _load_and_rebuild_sales(dataset, store)
    return _diff_silver_versions(store, SILVER_SALES, previous, SALES)


def merge_silver_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver feedback, load corrections and mappings, and rebuild; return lineage, merge outcomes and ids."""
    dataset = Dataset(spark, data_dir)
    store = _build_feedback_store(dataset)
    previous = store.read(SILVER_FEEDBACK)
    _load_and_rebuild_feedback(dataset, store)
    return _diff_silver_versions(store, SILVER_FEEDBACK, previous, FEEDBACK)


def merge_gold_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold sales, load the sales files and rebuild; return each monthly group's merge outcome."""
    dataset = Dataset(spark, data_dir)
    aggregates = [sales_by_month, sales_by_product]
    store = _build_sales_store(dataset, aggregates)
    table = sales_by_month.table
    previous = store.read(table).selectExpr(
        *table.unique, "id AS earlier_id", "num_transactions AS earlier_transactions"
    )
    _load_and_rebuild_sales(dataset, store, aggregates)
    outcome = """
        CASE WHEN earlier_id IS NULL THEN 'inserted'
             WHEN earlier_transactions <> num_transactions THEN 'changed'
             ELSE 'unchanged' END AS outcome"""
    joined = store.read(table).join(previous, list(table.unique), "left")
    return joined.selectExpr(
        *read_business_columns(store, table).columns,
        "earlier_transactions",
        outcome,
        "id",
        "earlier_id",
    )


def merge_gold_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold feedback, load corrections and mappings, and rebuild; return each group's merge outcome."""
    dataset = Dataset(spark, data_dir)
    store = _build_feedback_store(dataset, [feedback_by_campaign])
    table = feedback_by_campaign.table
    previous = store.read(table).selectExpr(
        *table.unique, "id AS earlier_id", "feedback_count AS earlier_count"
    )
    _load_and_rebuild_feedback(dataset, store, [feedback_by_campaign])
    return null_safe_join(store.read(table), previous, table.unique, "full").selectExpr(
        *table.unique,
        "coalesce(feedback_count, 0) AS feedback_count",
        "avg_sentiment_score",
        "earlier_count",
        "CASE WHEN earlier_id IS NULL THEN 'inserted' WHEN id IS NULL THEN 'vanished' ELSE 'updated' END AS outcome",
        "coalesce(id, earlier_id) AS id",
        "earlier_id",
    )


def rescore_changed_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold feedback, load corrections, mappings and translation replies, and return the rescored rows."""
    dataset = Dataset(spark, data_dir)
    store = _build_feedback_store(dataset, [feedback_by_campaign])
    _load_feedback(dataset, store)
    save_replies(store, dataset.scorer(), dataset.table("new_translation_replies"))
    refresh.feedback_step(store, dataset.scorer()).run(store).or_raise()

    lineage = read_with_lineage(store, FEEDBACK).selectExpr(
        "id AS source_id", "origin", "origin_no"
    )
    rescored = store.read(refresh.RESCORED_FEEDBACK).join(lineage, "source_id")
    rescored = rescored.join(store.read(SILVER_FEEDBACK), "source_id")
    # Wrap the join key in a struct so that null products compare equal.
    join_key = F.struct(*feedback_by_campaign.groups).alias("gold_group")
    gold = store.read(feedback_by_campaign.table).select(
        join_key, "feedback_count", "avg_sentiment_score"
    )
    return lookup_join(
        rescored.select("*", join_key), gold, ["gold_group"], "left", spread_by=["id"]
    ).select(
        *("origin", "origin_no", "cause", "campaign_id", "product"),
        *(
            "earlier_score",
            "sentiment_score",
            "sentiment_label",
            "feedback_count",
            "avg_sentiment_score",
        ),
    )


def _build_sales_store(dataset: Dataset, aggregates: Sequence[Aggregate] = ()) -> Store:
    store = dataset.new_store(SALES)
    run_stages(store, [builds.silver_sales()], map(builds.gold, aggregates))
    return store


def _build_feedback_store(
    dataset: Dataset, aggregates: Sequence[Aggregate] = ()
) -> Store:
    store = dataset.new_store(FEEDBACK, CAMPAIGN_PRODUCT)
    run_stages(
        store, [builds.silver_feedback(dataset.scorer())], map(builds.gold, aggregates)
    )
    return store


def _load_and_rebuild_sales(
    dataset: Dataset, store: Store, aggregates: Sequence[Aggregate] = ()
) -> None:
    load_step = loads.sales_load_step(dataset.drop_folder(CSV).contents())
    run_stages(
        store, [load_step], [builds.silver_sales()], map(builds.gold, aggregates)
    )


def _load_feedback(dataset: Dataset, store: Store) -> None:
    csv_folder, feedback_folder = dataset.drop_folders()
    run_stages(
        store,
        [
            loads.campaign_load_step(csv_folder.contents()),
            loads.feedback_files(feedback_folder.contents()),
        ],
    )


def _load_and_rebuild_feedback(
    dataset: Dataset, store: Store, aggregates: Sequence[Aggregate] = ()
) -> None:
    _load_feedback(dataset, store)
    run_stages(
        store, [builds.silver_feedback(dataset.scorer())], map(builds.gold, aggregates)
    )


def _diff_silver_versions(
    store: Store, table: Table, previous: DataFrame, bronze_table: Table
) -> DataFrame:
    """Compare a silver table with a previous version. Rows whose ``transformed_at`` is unchanged are stale.

    Only ids and timestamps are compared. Most rows match the default case: updated, same id and no source file.
    Full rows are therefore joined only within the ``source_id`` range that contains the exceptions.
    """
    current = store.read(table)
    previous_metadata = previous.selectExpr(
        "source_id", "id AS earlier_id", "transformed_at AS earlier_at"
    )
    lineage = read_with_lineage(store, bronze_table).selectExpr(
        "id AS source_id", "origin", "origin_no"
    )
    outcome = """
        CASE WHEN earlier_id IS NULL THEN 'inserted'
             WHEN transformed_at = earlier_at THEN 'stale'
             ELSE 'updated' END AS outcome"""
    default_change = F.expr(
        "struct('stored' AS origin, source_id AS origin_no, 'updated' AS outcome, id AS earlier_id)"
    )
    joined = current.join(previous_metadata, "source_id", "left").join(
        lineage, "source_id"
    )
    joined = joined.withColumn(
        "change", F.expr(f"struct(origin, origin_no, {outcome}, earlier_id)")
    )
    overrides = materialize(
        joined.filter(F.col("change") != default_change).select("source_id", "change")
    )
    in_range = (
        F.col("source_id")
        .between(*overrides.agg(F.min("source_id"), F.max("source_id")).first())
        .eqNullSafe(True)
    )
    changes = current.filter(in_range).join(overrides, "source_id", "left")
    changes = changes.unionByName(current.filter(~in_range), allowMissingColumns=True)
    return changes.withColumn("change", F.coalesce("change", default_change)).select(
        *(
            "change.origin",
            "change.origin_no",
            "change.outcome",
            "id",
            "change.earlier_id",
        ),
        *read_business_columns(store, table).columns[1:],
    )
