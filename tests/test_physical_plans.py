"""Tests for the physical plan properties that keep the main queries efficient at scale."""

import re
from dataclasses import replace

import pytest

from tillhouse.layers import silver
from tillhouse.operators.joins import hot_keys
from tillhouse.operators.sizing import BROADCAST_SETTING
from tillhouse.queries import marketing, pages, sales
from tillhouse.queries.dataset import Dataset
from tillhouse.scratch import materialize
from tillhouse.session import settings


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_sales_reports_prune_columns_push_down_filters_and_aggregate_before_shuffling(
    spark, awkward_dir, plan_of
):
    plan = plan_of(sales.revenue_by_country(spark, awkward_dir))
    assert "GreaterThan(quantity,0)" in re.search(r"PushedFilters: .*", plan)[0]
    assert "total_amount" not in re.search(r"ReadSchema: .*", plan)[0]
    assert not re.search("SortAggregate|Window", plan)


def test_scoring_stays_in_the_jvm(spark, awkward_dir, plan_of):
    plan = plan_of(Dataset(spark, awkward_dir).silver_feedback())
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian|SinglePartition", plan
    )


def test_large_feedback_is_scanned_twice_and_shuffled_twice(
    spark, awkward_dir, scorer, plan_of, monkeypatch
):
    lookup_df = materialize(
        spark.range(20_000).selectExpr("id", "sha(string(id)) AS key", "'x' AS value")
    )
    large_scorer = replace(scorer, replies=lookup_df.toDF(*scorer.replies.columns))
    feedback_df = Dataset(spark, awkward_dir).feedback()
    hot_key_calls = []
    monkeypatch.setattr(
        silver, "hot_keys", lambda *args: hot_key_calls.append(1) or hot_keys(*args)
    )
    monkeypatch.setattr("tillhouse.operators.sizing._THIN_BYTES_PER_CORE", 0)
    with settings(
        spark,
        {BROADCAST_SETTING: "50000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        plan = plan_of(
            silver.clean_feedback(
                feedback_df,
                lookup_df.toDF("id", "campaign_id", "product"),
                large_scorer,
            )
        )
    shuffles = re.findall(r"\) Exchange\nInput .*(?:username|carried)", plan)
    assert (
        len(hot_key_calls),
        len(re.findall("ReadSchema: .*comment", plan)),
        len(shuffles),
    ) == (1, 1, 2)


def test_dashboard_totals_scan_sales_once(spark, awkward_dir, plan_of):
    assert (
        plan_of(sales.sales_dashboard_totals(spark, awkward_dir)).count("ReadSchema")
        == 1
    )


def test_large_inputs_are_not_broadcast(spark, awkward_dir, as_if_large, plan_of):
    assert "Broadcast" not in plan_of(marketing.sentiment_by_market(spark, awkward_dir))


def test_pagination_uses_top_k_instead_of_global_sort(spark, awkward_dir, plan_of):
    plan = plan_of(pages.page_bronze_sales(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_per_group_ranking_applies_limit_before_shuffle(spark, awkward_dir, plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial",
        plan_of(marketing.campaign_worst_comments(spark, awkward_dir)),
    )
