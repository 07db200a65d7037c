"""Sparse ridge regression that keeps both the design matrix and the coefficients distributed."""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.numbers import alias_expressions
from tillhouse.scratch import materialize


def solve_ridge(
    design_df: DataFrame, penalty: float, tolerance: float, max_iterations: int = 1000
) -> DataFrame:
    """Return the ``coefficient`` per ``feature`` that minimises weighted squared error with an L2 ``penalty``.

    ``design_df`` has one row per non-zero entry: ``sample``, ``feature``, ``value``, and that sample's ``weight`` and
    ``target``. The normal equations are solved by Jacobi-preconditioned conjugate gradients, using the Chronopoulos
    and Gear (1989) variant that needs a single reduction per iteration. Building the normal matrix would require every
    feature pair of each sample, so the solver is matrix-free: each product takes two joins and two aggregations.

    Every eigenvalue of the normal matrix is at least ``penalty``, so once the residual norm is at most
    ``tolerance * penalty``, every coefficient is within ``tolerance`` of the exact solution.
    """
    design_df = materialize(design_df)
    state_df = materialize(
        design_df.groupBy("feature")
        .agg(
            *alias_expressions(
                diagonal=f"sum(weight * value * value) + {penalty!r}D",
                residual="sum(weight * value * target)",
            )
        )
        .selectExpr(
            "*", "0D AS coefficient", "0D AS direction", "0D AS direction_image"
        )
    )
    alpha = gamma = None
    for _ in range(max_iterations):
        matvec_df, metrics = _apply_normal_matrix(state_df, design_df, penalty)
        if math.sqrt(metrics["squared_residual"] or 0) <= tolerance * penalty:
            return matvec_df.select("feature", "coefficient")
        beta = metrics["energy"] / gamma if gamma else 0.0
        gamma = metrics["energy"]
        alpha = gamma / (
            metrics["curvature"] - (beta * gamma / alpha if alpha else 0.0)
        )
        state_df = matvec_df.selectExpr(
            "* EXCEPT (direction, direction_image, image)",
            f"residual / diagonal + {beta!r}D * direction AS direction",
            f"image + {beta!r}D * direction_image AS direction_image",
        ).selectExpr(
            "* EXCEPT (coefficient, residual)",
            f"coefficient + {alpha!r}D * direction AS coefficient",
            f"residual - {alpha!r}D * direction_image AS residual",
        )
    raise ArithmeticError(
        f"ridge regression did not converge in {max_iterations} iterations"
    )


def _apply_normal_matrix(
    state_df: DataFrame, design_df: DataFrame, penalty: float
) -> tuple[DataFrame, dict[str, float]]:
    """Add ``image``, the normal matrix times the preconditioned residual, and compute the next step's inner products.

    Even small vectors are not broadcast, as they would pass through the driver on every iteration. Each join feeds
    an aggregation on a different key, so Spark can split the skewed partition of a hot feature or sample.
    """
    preconditioned_df = state_df.selectExpr("feature", "residual / diagonal AS scaled")
    per_sample_df = (
        design_df.join(preconditioned_df.hint("shuffle_hash"), "feature")
        .groupBy("sample")
        .agg(F.expr("sum(value * scaled) AS fitted"))
    )
    per_feature_df = (
        design_df.join(per_sample_df.hint("shuffle_hash"), "sample")
        .groupBy("feature")
        .agg(F.expr("sum(weight * value * fitted) AS pull"))
    )
    matvec_df = state_df.join(
        per_feature_df.hint("shuffle_hash"), "feature"
    ).selectExpr(
        "* EXCEPT (pull)", f"pull + {penalty!r}D * residual / diagonal AS image"
    )
    observation = Observation()
    metric_exprs = alias_expressions(
        squared_residual="sum(residual * residual)",
        energy="sum(residual * residual / diagonal)",
        curvature="sum(image * residual / diagonal)",
    )
    return materialize(matvec_df.observe(observation, *metric_exprs)), observation.get
