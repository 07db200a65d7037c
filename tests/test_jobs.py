"""Tests for batch job failures, restarts and reruns, using synthetic files."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.awkward import VALID_SALE_LINE, make_feedback_json, make_sales_csv
from tests.support import assert_same_rows, drop_folder
from tillhouse import cli
from tillhouse.plans import builds, loads
from tillhouse.queries.dataset import Dataset
from tillhouse.sources.drop_folder import CSV, FEEDBACKS
from tillhouse.sources.pushes import validate_pushes, build_receipts
from tillhouse.sources.store import Store, Transaction
from tillhouse.tables import (
    CAMPAIGN_PRODUCT,
    FEEDBACK,
    INGESTION_LOG,
    SALES,
    SILVER_FEEDBACK,
    SILVER_SALES,
    to_ddl,
)
from tillhouse.text.translation import translate


class SimulatedCrash(BaseException):
    """Simulates an application crash that bypasses normal exception handling."""


@pytest.fixture
def folders(spark, tmp_path):
    csv_files = {
        "sales_1.csv": make_sales_csv(VALID_SALE_LINE, VALID_SALE_LINE),
        "sales_2.csv": make_sales_csv(VALID_SALE_LINE, "bo,not a date"),
        "campaign_product.csv": "campaign_id,product\nC1,Wings\nC1,Strips\nC1,Wings\n",
    }
    feedback_files = {
        "a.json": f"[{make_feedback_json(comment='bad')}, {make_feedback_json(comment='great')}]"
    }
    return (
        drop_folder(spark, tmp_path / "csv", CSV, csv_files),
        drop_folder(spark, tmp_path / "feedbacks", FEEDBACKS, feedback_files),
    )


def test_silver_ids_grow_no_faster_than_bronze_ids(spark, store):
    store.create(SALES)
    for batch_no in range(1, 4):
        sale = (
            batch_no << 60,
            "ann",
            date(2026, 1, batch_no),
            "x",
            "y",
            1,
            Decimal(1),
            None,
        )
        store.transact(
            lambda txn: txn.append(
                SALES, spark.createDataFrame([sale], to_ddl(SALES.columns))
            )
        )
        builds.silver_sales().run(store).or_raise()
    assert_same_rows(
        store.read(SILVER_SALES).select("id"), store.read(SALES).select("id")
    )


def test_load_named_files_accepts_any_file_name_and_isolates_failures(
    spark, store, tmp_path
):
    drop_folder(
        spark,
        tmp_path,
        CSV,
        {
            "old/till.bak": make_sales_csv(VALID_SALE_LINE),
            "sales.csv": make_sales_csv(VALID_SALE_LINE),
        },
    )
    report = loads.load_named_files(
        store, SALES, [f"{tmp_path}/{name}" for name in ("gone", "old", "old/till.bak")]
    )
    log_entries = [(row.file_name, row.status) for row in sorted(report.log.collect())]
    assert log_entries == [
        ("gone", "FAILED"),
        ("old", "FAILED"),
        ("till.bak", "SUCCESS"),
    ]
    assert store.read(SALES).count() == 1


def test_paths_dataframe_is_deduplicated_and_loaded_in_position_order(
    spark, store, tmp_path
):
    drop_folder(
        spark,
        tmp_path / "é 😀",
        CSV,
        dict.fromkeys(
            ("a.csv", "old/a.bak", "unnamed.csv"), make_sales_csv(VALID_SALE_LINE)
        ),
    )
    file_positions = [("a.csv", 7), ("old/a.bak", 9), ("gone", 5), ("old/a.bak", 2)]
    paths_df = spark.createDataFrame(
        [(f"{tmp_path}/é 😀/{name}", n) for name, n in file_positions],
        "path string, place int",
    )
    report = loads.load_named_files(store, SALES, paths_df)
    log_entries = [(row.file_name, row.status) for row in sorted(report.log.collect())]
    assert log_entries == [
        ("a.bak", "SUCCESS"),
        ("gone", "FAILED"),
        ("a.csv", "SUCCESS"),
    ]
    assert store.read(SALES).count() == 2


@pytest.mark.parametrize("broken", [INGESTION_LOG, SALES], ids=lambda table: table.name)
def test_load_tolerates_log_write_failure_and_logs_table_write_failure(
    store, folders, monkeypatch, broken
):
    original_append = Transaction.append

    def failing_append(self, table, *args, **kwargs):
        if table is broken:
            raise OSError("disk full")
        return original_append(self, table, *args, **kwargs)

    monkeypatch.setattr(Transaction, "append", failing_append)
    result = loads.sales_load_step(folders[0].contents()).run(store)
    log_df = store.read(INGESTION_LOG).select("file_name", "status", "error_message")
    if broken is SALES:
        assert (result.status, store.read(SALES).count()) == ("FAILED", 0)
        assert_same_rows(
            log_df, [(f"sales_{n}.csv", "FAILED", "disk full") for n in (1, 2)]
        )
    else:
        assert (result.status, store.read(SALES).count(), log_df.count()) == (
            "SUCCESS",
            2,
            0,
        )


def test_concurrent_log_commit_does_not_rerun_load(spark, store, folders, monkeypatch):
    contents = folders[0].contents()
    original_commit = Transaction.commit

    def commit_after_concurrent_load(txn):
        monkeypatch.setattr(Transaction, "commit", original_commit)
        loads.campaign_load_step(contents).run(Store(spark, store.root)).or_raise()
        original_commit(txn)

    monkeypatch.setattr(Transaction, "commit", commit_after_concurrent_load)
    loads.sales_load_step(contents).run(store).or_raise()
    logged_files = [
        row.file_name for row in sorted(store.read(INGESTION_LOG).collect())
    ]
    assert logged_files == ["campaign_product.csv", "sales_1.csv", "sales_2.csv"]
    assert [folder.split("/")[-2] for folder in store.superseded_folders()] == [
        INGESTION_LOG.name
    ]


def test_backfill_scores_only_unscored_rows_and_does_not_translate(
    spark, awkward_dir, scorer
):
    store = Dataset(spark, awkward_dir).new_store(FEEDBACK, CAMPAIGN_PRODUCT)
    builds.silver_feedback(scorer).run(store).or_raise()
    scored_df = store.read(SILVER_FEEDBACK)
    needs_backfill = F.col("comment").isin("très bon", "bad", "")
    score_columns = ("sentiment_score", "sentiment_label")
    store.save(
        SILVER_FEEDBACK,
        scored_df.withColumns(
            {name: F.when(~needs_backfill, F.col(name)) for name in score_columns}
        ),
    )

    for _ in range(2):
        builds.sentiment_backfill_step(scorer).run(store).or_raise()
    backfilled_df = store.read(SILVER_FEEDBACK)
    assert_same_rows(
        backfilled_df.filter("comment <> 'très bon'"),
        scored_df.filter("comment <> 'très bon'"),
    )
    assert_same_rows(
        backfilled_df.filter("comment = 'très bon'").select(*score_columns).distinct(),
        [(Decimal(0), "neutral")],
    )
    log_df = store.read(INGESTION_LOG).filter("file_name = 'sentiment'").orderBy("id")
    assert [row.rows_updated for row in log_df.collect()] == [
        scored_df.filter(needs_backfill).count(),
        0,
    ]


def test_cli_runs_job_and_queries_results(
    spark, store, folders, awkward_dir, tmp_path, capsys
):
    def run_cli(*args: str) -> int:
        return cli.main(["--store", store.root, *args])

    assert run_cli("gold") == 1
    assert (
        run_cli(
            "run",
            "--csv",
            folders[0].location,
            "--feedback",
            folders[1].location,
            "--models",
            awkward_dir,
        )
        == 0
    )
    assert run_cli("load", "sales", f"{folders[0].location}/sales_1.csv") == 0
    assert (
        run_cli("refresh", "--models", awkward_dir, "--translator", "builtins:list")
        == 0
    )
    assert run_cli("monthly-sales", "--country", "Brevonne") == 0
    assert "Wings" in capsys.readouterr().out
    assert (
        run_cli("--output", str(tmp_path / "ranked"), "report", "rank-campaigns") == 0
    )
    assert spark.read.parquet(
        str(tmp_path / "ranked")
    ).first().avg_sentiment_score == Decimal("0.6124")
    with pytest.raises(ValueError):
        run_cli("log", "--limit", "201")
