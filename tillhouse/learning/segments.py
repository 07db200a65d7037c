"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import to_money, alias_expressions
from tillhouse.scratch import materialize
from tillhouse.tables import Table, to_ddl

RFM_FEATURES = ("recency_days", "num_transactions", "total_spend")

# Features are standardized as (ln(1 + feature) - ``means``) / ``scales``; customers are assigned the nearest centroid.
SEGMENT_MODEL = Table(
    "segment_model",
    "model",
    {
        "segment": "int",
        "centre": "array<double>",
        "means": "array<double>",
        "scales": "array<double>",
    },
)

_NUM_INITIALIZATIONS = 6
_MAX_ITERATIONS = 100
_TOLERANCE = 0.005
# Coordinates are summed as integer multiples of this step, so centroids do not depend on summation order.
_QUANTIZATION_STEP = 1e-6


def compute_rfm_features(sales: DataFrame) -> DataFrame:
    """Compute each customer's recency (days before the latest silver sale), transaction count and total spend."""
    customers = materialize(
        sales.groupBy("username").agg(
            *alias_expressions(
                last_sale="max(sale_date)",
                num_transactions="count(*)",
                total_spend=to_money("sum(total_amount_calc)"),
            )
        )
    )
    latest_day = customers.selectExpr("coalesce(unix_date(max(last_sale)), 0)").first()[
        0
    ]
    return customers.selectExpr(
        "username",
        f"{latest_day} - unix_date(last_sale) AS recency_days",
        *RFM_FEATURES[1:],
    )


def fit_segments(customers: DataFrame, n_segments: int = 4) -> DataFrame:
    """Fit a model with segments numbered by ascending mean spend. Too few distinct customers yield fewer segments."""
    log_features = [f"log1p({feature})" for feature in RFM_FEATURES]
    # Round so that the result does not depend on floating-point summation order.
    count, means, scales = customers.selectExpr(
        "count(*)",
        f"array({', '.join(f'round(avg({expr}), 9)' for expr in log_features)})",
        f"array({', '.join(f'coalesce(nullif(round(stddev_pop({expr}), 9), 0), 1)' for expr in log_features)})",
    ).first()
    centroids = (
        _fit_centroids(customers, _standardize_features(means, scales), n_segments)
        if count
        else []
    )
    if centroids:
        segment_spend = (
            customers.groupBy(
                F.expr(
                    _nearest_centroid(_standardize_features(means, scales), centroids)
                )
            )
            .agg(F.avg("total_spend"))
            .collect()
        )
        centroids = [
            centroid
            for _, centroid in sorted(
                (mean_spend, centroids[index]) for index, mean_spend in segment_spend
            )
        ]

    vectors = {
        "centre": centroids,
        "means": [means] * len(centroids),
        "scales": [scales] * len(centroids),
    }
    columns = {
        name: pa.array(values, pa.list_(pa.float64()))
        for name, values in vectors.items()
    }
    model = pa.table(
        {"segment": pa.array(range(len(centroids)), pa.int32()), **columns}
    )
    return customers.sparkSession.createDataFrame(
        model, to_ddl(SEGMENT_MODEL.columns)
    ).coalesce(1)


def assign_segments(customers: DataFrame, model: DataFrame) -> DataFrame:
    """Add each customer's ``segment``. The customers need not have been in the training data."""
    rows = sorted(model.collect())
    if not rows:
        return customers.withColumn("segment", F.lit(None).cast("int"))
    feature_exprs = _standardize_features(rows[0].means, rows[0].scales)
    return customers.withColumn(
        "segment",
        F.expr(_nearest_centroid(feature_exprs, [row.centre for row in rows])),
    )


def _standardize_features(means: list[float], scales: list[float]) -> list[str]:
    feature_stats = zip(RFM_FEATURES, means, scales, strict=True)
    return [
        f"(log1p({feature}) - {mean!r}D) / {scale!r}D"
        for feature, mean, scale in feature_stats
    ]


def _nearest_centroid(feature_exprs: list[str], centroids: list[list[float]]) -> str:
    def squared_distance(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({expr} - ({coordinate!r}D), 2)"
            for expr, coordinate in zip(feature_exprs, centroid, strict=True)
        )

    distances = ", ".join(
        f"struct({squared_distance(centroid)} AS distance, {index} AS index)"
        for index, centroid in enumerate(centroids)
    )
    return f"array_min(array({distances})).index"


def _fit_centroids(
    customers: DataFrame, feature_exprs: list[str], n_segments: int
) -> list[list[float]]:
    """Return the best centroids from several runs of Lloyd's algorithm, preferring runs with no empty clusters.

    Initial centroids are the distinct points with the lowest hashes, so results do not depend on partitioning.
    Distance-based seeding would tend to waste a cluster on one shared account. All runs share each pass over the data.
    """
    points = materialize(
        customers.groupBy(*RFM_FEATURES)
        .agg(*alias_expressions(weight="count(*)"))
        .selectExpr(
            "weight",
            f"xxhash64({', '.join(RFM_FEATURES)}) AS draw",
            f"array({', '.join(feature_exprs)}) AS point",
        )
    )
    initial_points = [
        row.point
        for row in points.orderBy("draw", "point").take(
            _NUM_INITIALIZATIONS * n_segments
        )
    ]
    if len(initial_points) <= n_segments:
        return initial_points
    centroids = np.resize(
        initial_points, (_NUM_INITIALIZATIONS, n_segments, len(RFM_FEATURES))
    )
    for _ in range(_MAX_ITERATIONS):
        sizes, sums = _aggregate_by_centroid(points, centroids)
        previous = centroids
        centroids = np.where(
            sizes[..., None] > 0, sums / np.maximum(sizes, 1)[..., None], centroids
        )
        # The points have mean 0, so the run with the largest size-weighted squared centroid norms has the lowest inertia.
        best_run = np.lexsort(
            (-(sizes * (centroids**2).sum(2)).sum(1), (sizes == 0).sum(1))
        )[0]
        if np.abs(centroids[best_run] - previous[best_run]).max() < _TOLERANCE:
            break
    return centroids[best_run].tolist()


def _aggregate_by_centroid(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and coordinate sums of the customers nearest to each centroid, for each run."""
    n_runs, n_segments, n_features = centroids.shape

    def squared_distance(centroid_index: int) -> str:
        coordinates = (
            f"centres[(run * {n_segments} + {centroid_index}) * {n_features} + {axis}]"
            for axis in range(n_features)
        )
        return " + ".join(
            f"pow(point[{axis}] - {value}, 2)" for axis, value in enumerate(coordinates)
        )

    cluster_stats = (
        points.withColumns(
            {
                "centres": F.lit(centroids.ravel()),
                "run": F.expr(f"explode(sequence(0, {n_runs - 1}))"),
            }
        )
        .withColumn(
            "distances",
            F.expr(f"array({', '.join(map(squared_distance, range(n_segments)))})"),
        )
        .groupBy("run", F.expr("array_position(distances, array_min(distances)) - 1"))
        .agg(
            F.sum("weight"),
            *(
                F.expr(f"sum(weight * bigint(point[{axis}] / {_QUANTIZATION_STEP}D))")
                for axis in range(n_features)
            ),
        )
    )
    sizes = np.zeros((n_runs, n_segments))
    sums = np.zeros(centroids.shape)
    for run, centroid_index, size, *coordinate_sums in cluster_stats.collect():
        sizes[run, centroid_index], sums[run, centroid_index] = (
            size,
            np.array(coordinate_sums) * _QUANTIZATION_STEP,
        )
    return sizes, sums
