"""Tests for shuffle, broadcast and file rewrite behaviour, using synthetic rows and files."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward import VALID_SALE_LINE, make_feedback_json, make_sales_csv
from tests.support import NOON, assert_same_rows, drop_folder, write_dataset
from tillhouse.layers.silver import clean_feedback, clean_sales, clean_sales_by_date
from tillhouse.operators.constraints import count_unique_violations
from tillhouse.operators.joins import lookup_join, prefilter_by_keys
from tillhouse.operators.ridge import solve_ridge
from tillhouse.operators.sizing import BROADCAST_SETTING
from tillhouse.plans import builds, loads
from tillhouse.queries.dataset import Dataset
from tillhouse.queries.layers import merge_silver_sales
from tillhouse.reports.sales import dashboard_totals
from tillhouse.scratch import materialize
from tillhouse.session import settings
from tillhouse.sources.csv_files import parse_sales_files
from tillhouse.sources.drop_folder import CSV, FEEDBACKS
from tillhouse.sources.store import SMALL_PART_SETTING
from tillhouse.tables import FEEDBACK, SALES, SILVER_SALES
from tillhouse.text.translation import translate_to_english, translate


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def get_query_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffles(column_pattern: str, *plans: str) -> int:
    return sum(
        len(re.findall(rf"\) Exchange\nInput .*\b(?:{column_pattern})#", plan))
        for plan in plans
    )


def make_sales_df(spark, first_id: int, last_id: int, sale_no: str = "id % 150"):
    """Generate bronze sales over three months. Rows with the same ``sale_no`` are duplicates."""
    numbered_df = spark.range(first_id, last_id + 1).selectExpr(
        "id", f"int({sale_no}) AS n"
    )
    return numbered_df.selectExpr(
        *(
            "id",
            "'user ' || n AS username",
            "date_add(DATE '2025-01-01', n % 90) AS sale_date",
        ),
        *(
            "'land ' || n % 2 AS country",
            "'dish ' || n % 7 AS product",
            "2 AS quantity",
        ),
        *("1.5 AS unit_price", "CAST(id AS decimal(18,6)) AS total_amount"),
    )


def test_ridge_iterations_do_not_broadcast(spark, written_plans):
    design_df = spark.range(6).selectExpr(
        "id AS sample", "id % 2 AS feature", "1D value", "1D weight", "2D target"
    )
    solution = solve_ridge(design_df, penalty=1.0, tolerance=1e-6).collect()
    assert [row.coefficient for row in solution] == pytest.approx([1.5, 1.5])
    assert written_plans and not any("Broadcast" in plan for plan in written_plans)


def test_silver_build_shuffles_large_sales_once(
    spark, store, as_if_large, written_plans
):
    store.save(SALES, make_sales_df(spark, 1, 200))
    written_plans.clear()
    builds.silver_sales().run(store).or_raise()
    assert count_shuffles("username", *written_plans) == 1
    assert len(store.snapshot(SILVER_SALES).parts) == 3
    assert_same_rows(
        store.read(SILVER_SALES).drop("id", "transformed_at"),
        clean_sales(store.read(SALES)),
    )


def test_heavily_duplicated_sales_are_aggregated_before_shuffling_by_date(spark):
    sales_df = make_sales_df(spark, 1, 400_000, sale_no="least(id, 50)")
    cleaned_df = clean_sales_by_date(sales_df)
    plan = get_query_plan(cleaned_df)
    assert plan.index(") HashAggregate") < plan.index(") Exchange")
    assert_same_rows(cleaned_df, clean_sales(sales_df))


@pytest.mark.parametrize("shift", [0, 1000])
def test_rebuild_preserves_ids_and_joins_only_mismatched_ids(
    spark, store, as_if_large, written_plans, shift
):
    store.save(SALES, make_sales_df(spark, 1, 100))
    builds.silver_sales().run(store).or_raise()
    store.save(
        SILVER_SALES,
        store.read(SILVER_SALES).selectExpr(
            "* EXCEPT (id)", f"id + id % 2 * {shift} AS id"
        ),
    )
    ids_before = dict(store.read(SILVER_SALES).select("source_id", "id").collect())
    store.transact(lambda txn: txn.append(SALES, make_sales_df(spark, 101, 200)))
    written_plans.clear()
    builds.silver_sales().run(store).or_raise()

    ids_after = dict(store.read(SILVER_SALES).select("source_id", "id").collect())
    assert (
        ids_before.items() <= ids_after.items()
        and len(set(ids_after.values())) == store.read(SILVER_SALES).count() == 150
    )
    assert min(ids_after[source_id] for source_id in range(101, 151)) > max(
        ids_before.values()
    )
    assert count_shuffles("username", *written_plans) == (3 if shift else 1)


def test_dashboard_partitions_scale_with_sales_and_avoid_username_skew(spark):
    def get_partition_counts(n_sales: int) -> dict[str, int]:
        plan = get_query_plan(
            dashboard_totals(clean_sales(make_sales_df(spark, 1, n_sales)))
        )
        assert not re.search(r"hashpartitioning\(username#\d+, \d+\)", plan)
        return {
            key: int(n)
            for key, n in re.findall(
                r"hashpartitioning\(username#\d+, (\w+)#\d+, (\d+)\)", plan
            )
        }

    small_counts = get_partition_counts(10**8)
    large_counts = get_partition_counts(10**9)
    assert all(
        large_counts[key] > 9 * small_counts[key] for key in ("month_no", "product")
    )


def test_merge_report_filters_rows_before_joining_values(spark, tmp_path):
    bronze_rows = make_sales_df(spark, 1, 3).collect()
    files = [("sales.csv", NOON, make_sales_csv(VALID_SALE_LINE))]
    report_df = merge_silver_sales(
        spark, write_dataset(tmp_path, bronze_sales=bronze_rows, csv_files=files)
    )
    assert_same_rows(
        report_df.select("origin", "origin_no", "outcome", "id", "earlier_id"),
        [
            *(("stored", n, "updated", n, n) for n in (1, 2, 3)),
            ("sales.csv", 1, "inserted", 4, None),
        ],
    )
    assert re.search(r"source_id#\d+L >= 4\b", get_query_plan(report_df))


def test_large_replies_are_shuffled_once_and_joined_to_all_hot_key_rows(
    spark, scorer, as_if_large
):
    texts_df = spark.range(300).selectExpr(
        "id", "CASE WHEN id > 1 THEN 'très bon' WHEN id = 1 THEN 'good' END AS text"
    )
    expected = [(0, None), (1, "good"), *((n, "very good!") for n in range(2, 300))]
    translated_df = translate(texts_df, scorer.profiles, scorer.replies).select(
        "id", "english_text"
    )
    for english_df in (
        translated_df,
        translate_to_english(texts_df, scorer.profiles, scorer.replies).select(
            "id", "text"
        ),
    ):
        assert (
            count_shuffles(
                "english_text|valueWithExtremumOrdering", get_query_plan(english_df)
            )
            == 1
        )
        assert_same_rows(english_df, expected)


def test_stored_tables_are_compressed_with_zstd(spark, store):
    store.save(SALES, make_sales_df(spark, 1, 10))
    assert {path.split(".")[-2] for path in store.read(SALES).inputFiles()} == {"zstd"}


def test_prefilter_prunes_rows_when_hashes_exceed_broadcast_limit(spark):
    with settings(spark, {BROADCAST_SETTING: "20000"}):
        candidate_ids = [
            row.id
            for row in prefilter_by_keys(
                spark.range(100_000), spark.range(0, 100_000, 10), ["id"]
            ).collect()
        ]
    assert set(range(0, 100_000, 10)) <= set(candidate_ids)
    assert len(set(candidate_ids)) == len(candidate_ids) < 13_000


def test_feedback_scoring_adds_no_shuffle_after_replies_join(
    spark, awkward_dir, scorer, monkeypatch
):
    dataset = Dataset(spark, awkward_dir)
    unmatched_df = spark.range(10**6, 10**6 + 5000).selectExpr(
        "id", "sha(string(id)) AS source", "'x' AS reply"
    )
    large_scorer = replace(
        scorer, replies=materialize(scorer.replies.union(unmatched_df))
    )
    expected = dataset.silver_feedback().collect()
    monkeypatch.setattr("tillhouse.operators.sizing._THIN_BYTES_PER_CORE", 0)
    with settings(
        spark,
        {BROADCAST_SETTING: "50000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        cleaned_df = clean_feedback(dataset.feedback(), dataset.mapping(), large_scorer)
        assert count_shuffles("username|carried", get_query_plan(cleaned_df)) == 1
        assert_same_rows(cleaned_df, expected)


def test_update_does_not_shuffle_unchanged_rows(spark, store, written_plans):
    original_df = make_sales_df(spark, 1, 200)
    updates_df = make_sales_df(spark, 1, 50, sale_no="id + 40")
    with settings(spark, {SMALL_PART_SETTING: "0"}):
        store.save(SALES, original_df)
        store.transact(
            lambda txn: txn.update(SALES, original_df.filter("id <= 60"), updates_df)
        )
    assert ") Exchange" not in written_plans[-1].split(") Union")[1]
    assert_same_rows(store.read(SALES), original_df.filter("id > 60").union(updates_df))


def test_staged_append_repartitions_only_fragmented_months(spark, store, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.layout._FILES_PER_VALUE", 1)
    monkeypatch.setattr("tillhouse.operators.layout._ROWS_PER_FILE", 50)
    sale_date_expr = "CASE id % 100 WHEN 0 THEN NULL WHEN 1 THEN DATE '2024-12-01' ELSE DATE '2025-01-01' END AS sale_date"
    sales_df = (
        make_sales_df(spark, 1, 400)
        .selectExpr("* EXCEPT (sale_date)", sale_date_expr)
        .select(*SALES.columns)
    )
    store.create(SALES)
    with settings(spark, {SMALL_PART_SETTING: "0"}):
        assert (
            store.transact(
                lambda txn: txn.append(SALES, materialize(sales_df), staged=True).count
            )
            == 400
        )
    files_per_month = Counter(
        path.split("/")[-2] for path in store.read(SALES).inputFiles()
    )
    assert sorted(files_per_month.values()) == [1, 1, 4]
    assert_same_rows(store.read(SALES), sales_df)


def test_duplicate_ids_are_counted_exactly_without_shuffling_each_id(spark):
    ids = [
        *range(-130, 130),
        -(2**63),
        -(2**63),
        2**63 - 1,
        2**63 - 1,
        2**32,
        2**38,
        -65,
        -64,
        -1,
        0,
        0,
        31,
        63,
        64,
    ]
    df = spark.createDataFrame([(n,) for n in (*ids, None, None)], "source_id bigint")
    violations_df = count_unique_violations(df, ["source_id"])
    assert count_shuffles("source_id", get_query_plan(violations_df)) == 0
    assert_same_rows(violations_df, [("source_id", len(ids) - len(set(ids)))])


def test_large_feedback_load_joins_only_updates_to_existing_rows(
    spark, store, tmp_path, monkeypatch
):
    def load_feedback(comment: str, n_users: int) -> None:
        records = ",".join(
            make_feedback_json(username=f"user {n}", comment=comment)
            for n in range(n_users)
        )
        folder = drop_folder(
            spark, tmp_path / comment, FEEDBACKS, {"feedback.json": f"[{records}]"}
        )
        loads.feedback_files(folder.contents()).run(store).or_raise()

    def lookup_join_spy(existing_df, updates_df, *args, **kwargs):
        update_counts.append(updates_df.count())
        return lookup_join(existing_df, updates_df, *args, **kwargs)

    update_counts = []
    load_feedback("old", 3)
    monkeypatch.setattr(loads, "lookup_join", lookup_join_spy)
    with settings(spark, {BROADCAST_SETTING: "3000"}):
        load_feedback("new", 1000)
    assert update_counts == [3]
    assert_same_rows(
        store.read(FEEDBACK).select("username", "comment"),
        [(f"user {n}", "new") for n in range(1000)],
    )


def test_staged_records_are_compressed_with_zstd(spark, tmp_path):
    contents = drop_folder(
        spark, tmp_path / CSV, CSV, {"sales.csv": make_sales_csv(VALID_SALE_LINE)}
    ).contents()
    assert {
        path.split(".")[-2]
        for path in parse_sales_files(contents).staged().rows.inputFiles()
    } == {"zstd"}
