import math
from fractions import Fraction
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillhouse.operators import paging
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join, prefilter_by_keys
from tillhouse.operators.merge import assign_missing_ids, filter_new_rows, upsert
from tillhouse.operators.ordering import exact_quantile, number_rows, running_total
from tillhouse.operators.ridge import solve_ridge
from tillhouse.operators.sizing import BROADCAST_SETTING, fits_broadcast
from tillhouse.scratch import materialize
from tillhouse.session import settings


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key and a third have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE WHEN id < 2000 THEN 1 WHEN id < 4000 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, skewed, how):
    lookup_df = spark.range(3000).selectExpr("id AS key", "id * 2 AS value")
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how, ["id"]),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_lookup_spreads_hot_and_null_keys(spark, as_if_large, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup_join(
            skewed,
            spark.range(3000).selectExpr("id AS key", "1 AS one"),
            ["key"],
            "left",
            ["id"],
        )
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("size"), F.sum("one"))
            .collect()
        )
    assert max(row.size for row in partition_sizes) < 1000


def test_only_inputs_known_to_be_small_are_broadcastable(spark, skewed):
    materialized_df = materialize(skewed)
    assert fits_broadcast(materialized_df.groupBy("key").count())
    assert not fits_broadcast(skewed.rdd.toDF(skewed.schema))
    with settings(spark, {BROADCAST_SETTING: "100"}):
        assert not fits_broadcast(materialized_df)


@pytest.mark.parametrize(
    ("limit", "kept"),
    [(1 << 20, 50), (4000, 50), (0, 60_000)],
    ids=["keys", "hashes", "none"],
)
def test_prefilter_drops_unmatched_rows_without_shuffle(spark, capsys, limit, kept):
    table_df = materialize(
        spark.range(60_000).selectExpr("id", "sha2(string(id), 512) AS text")
    )
    batch_df = materialize(table_df.filter("id % 1200 = 0").coalesce(1))
    with settings(spark, {BROADCAST_SETTING: str(limit)}):
        filtered_df = prefilter_by_keys(table_df, batch_df, ["id", "text"])
    filtered_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert (filtered_df.count(), batch_df.subtract(filtered_df).count()) == (kept, 0)


def test_number_rows_is_consecutive_across_partitions(as_if_large, skewed):
    numbered_df = number_rows(skewed, [F.desc("id")])
    assert_same_rows(
        numbered_df.select("row_no", "id"), [(6000 - n, n) for n in range(6000)]
    )
    assert number_rows(skewed.filter("id < 0"), ["id"]).count() == 0


def test_running_total_accumulates_hot_and_null_keys_across_partitions(
    as_if_large, skewed
):
    expected = [
        *enumerate(accumulate(range(2000))),
        *((n, n) for n in range(2000, 4000)),
    ]
    expected += enumerate(accumulate(range(4000, 6000)), 4000)
    assert_same_rows(
        running_total(skewed, ["key"], ["id"], "id", "total").select("id", "total"),
        expected,
    )


@pytest.mark.parametrize("share", [Fraction(1, 2), Fraction(95, 100), Fraction(1)])
def test_exact_quantile(spark, as_if_large, share):
    rng = Random(5)
    groups = {
        size: sorted(rng.randrange(300) for _ in range(size))
        for size in (1, 2, 3, 20, 21, 1000)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    quantiles_df = exact_quantile(
        spark.createDataFrame(rows, "size int, value int"),
        ["size"],
        "value",
        share,
        "found",
    )
    assert_same_rows(
        quantiles_df,
        [
            (size, values[math.ceil(share * size) - 1])
            for size, values in groups.items()
        ],
    )


def test_pages_are_contiguous_across_deep_offset_threshold(spark):
    df = spark.range(paging.DEEP_OFFSET + 70)
    pages = [
        paging.page(df, ["id"], offset=paging.DEEP_OFFSET + shift).collect()
        for shift in (-50, 0, 50, 100)
    ]
    assert [len(page) for page in pages] == [50, 50, 20, 0]
    assert [tuple(row) for page in pages for row in page] == [
        (n + 1, n) for n in range(9950, 10070)
    ]
    assert paging.page(df, ["id"], limit=0).count() == 0


def test_deep_pagination_over_skewed_ids_avoids_materialization(spark, monkeypatch):
    monkeypatch.setattr(paging, "number_rows", None)
    df = spark.range(90_000).selectExpr(
        "if(id < 5, (id - 5) * 1000000000000000L, id * id) AS id"
    )
    expected = [(n + 1, n * n) for n in range(89_980, 90_000)]
    assert [
        tuple(row) for row in paging.page(df, ["id"], offset=89_980).collect()
    ] == expected


@pytest.mark.parametrize("request_", [{"limit": 501}, {"limit": -1}, {"offset": -1}])
def test_page_rejects_out_of_range_limit_or_offset(spark, request_):
    with pytest.raises(ValueError):
        paging.page(spark.range(3), ["id"], **request_)


def test_filter_new_rows_keeps_first_row_per_key_and_all_null_keys(spark):
    incoming_df = spark.createDataFrame(
        [(1, "old"), (3, "new"), (2, "new"), (4, None), (5, None)], "n int, key string"
    )
    existing_df = spark.createDataFrame([("old",), ("old",), (None,)], "key string")
    assert sorted(
        row.n
        for row in filter_new_rows(
            incoming_df, existing_df, ["key"], order=["n"]
        ).collect()
    ) == [2, 4, 5]


def test_upsert_overwrites_with_nulls_and_new_rows_get_ids(spark):
    existing_df = spark.createDataFrame(
        [(7, "a", "x"), (9, "b", "y")], "id bigint, key string, value string"
    )
    incoming_df = spark.createDataFrame(
        [("a", None), *((str(n), "z") for n in range(200))], "key string, value string"
    )
    rows_by_key = {
        row.key: row
        for row in assign_missing_ids(
            upsert(existing_df, incoming_df, ["key"]), ["key"], after=9
        ).collect()
    }
    assert (rows_by_key.pop("a"), rows_by_key.pop("b")) == (
        (7, "a", None),
        (9, "b", "y"),
    )
    assert len({row.id for row in rows_by_key.values() if row.id > 9}) == 200


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = range(300)
    star = range(1000, 1100)
    pair = (2000, 2001)
    edges = (
        [(n, n + 1) for n in chain[:-1]]
        + [(star[0], n) for n in star]
        + [pair, pair[::-1], (3000, 3000)]
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "node int, neighbour int")
    )
    members = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(row[1] for row in members) == [list(chain), list(star), list(pair)]


def test_ridge_matches_dense_solution(spark):
    rng = np.random.default_rng(2)
    matrix = rng.random((40, 6)) * (rng.random((40, 6)) < 0.4)
    weights = rng.integers(1, 10**6, 40)
    targets = rng.normal(size=40)
    entries = [
        (int(i), int(j), float(matrix[i, j]), float(weights[i]), float(targets[i]))
        for i, j in zip(*matrix.nonzero(), strict=True)
    ]
    design_df = spark.createDataFrame(
        entries, "sample int, feature int, value double, weight double, target double"
    )
    coefficients = [
        row.coefficient
        for row in sorted(solve_ridge(design_df, penalty=2.0, tolerance=1e-4).collect())
    ]
    expected = np.linalg.solve(
        matrix.T * weights @ matrix + 2 * np.eye(6), matrix.T @ (weights * targets)
    )
    assert coefficients == pytest.approx(expected, abs=1e-4)
