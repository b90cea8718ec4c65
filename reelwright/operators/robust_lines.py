"""Fit an outlier-robust linear regression to each group using the Huber loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    posexplode,
    struct,
    try_divide,
)

from reelwright.operators.joins import SkewedLookupJoin
from reelwright.sources.scratch import store

# Weights for the outliers' contribution to the Hessian. A weight of 1 gives the reweighted least-squares step, which
# never increases the loss; a weight near 0 gives the Newton step, which converges in a few passes near the optimum.
_CURVATURE_WEIGHTS = (1.0, 0.1, 0.001)


def fit_huber_lines(
    points: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    tolerance: float = 1e-7,
    max_passes: int = 200,
) -> DataFrame:
    """Return each group's ``row_count`` and the ``slope``, ``intercept`` and ``mean_loss`` of its Huber regression.

    The loss of a residual r is r^2/2 for |r| <= 1 and |r| - 1/2 otherwise. All groups are fitted together: each pass
    evaluates a few candidate steps per group and sums the loss, gradient and Hessian in one aggregation, so a group's
    points are never collected.

    Args:
        points: Rows with the ``keys``, ``x`` and ``y``. They are read in every pass, so materialize them.
        groups: The groups to fit, with an initial ``slope`` and ``intercept`` and the mean of their x as ``centre``.
        keys: The grouping columns.
        tolerance: A fit has converged when the Newton step's predicted decrease is below this fraction of the loss.
        max_passes: The iteration limit. Raises ``RuntimeError`` if any fit has not converged by then.
    """
    group_join = SkewedLookupJoin(points, keys)
    initial_line = struct(
        (col("intercept") + col("slope") * col("centre")).alias("level"), "slope"
    )
    lines = store(groups.select(*keys, "centre", array(initial_line).alias("trials")))
    aggregates, candidates, predicted_decrease = (
        _loss_aggregates(),
        *_propose_candidates(),
    )
    is_unconverged = predicted_decrease > tolerance * col("loss") + 1e-20 * col("n")

    for _ in range(max_passes):
        candidate_losses = (
            group_join.attach(lines.select(*keys, "centre", "trials"))
            .select(
                *keys,
                "centre",
                (col("x") - col("centre")).alias("x"),
                "y",
                posexplode("trials"),
            )
            .withColumn(
                "residual", col("y") - col("col.level") - col("col.slope") * col("x")
            )
            .groupBy(*keys, "centre", "pos", "col.level", "col.slope")
            .agg(*aggregates)
        )
        best_lines = (
            candidate_losses.groupBy(*keys)
            .agg(min_by(struct("*"), "loss").alias("best"))
            .select("best.*")
        )
        lines = store(
            best_lines.withColumn("trials", candidates), rough=count_if(is_unconverged)
        )
        if not lines.metrics["rough"]:
            return lines.rows.select(
                *keys,
                col("n").alias("row_count"),
                "slope",
                (col("level") - col("slope") * col("centre")).alias("intercept"),
                (col("loss") / col("n")).alias("mean_loss"),
            )
    raise RuntimeError(f"the Huber fit did not settle in {max_passes} passes")


def _loss_aggregates() -> list[Column]:
    """Build aggregates for the row count, the loss, and the gradient and Hessian sums over x^0, x^1 and x^2."""
    residual, x = col("residual"), col("x")
    weight = 1 / greatest(F.abs(residual), lit(1.0))
    clipped_residual = residual * weight
    is_inlier = (F.abs(residual) <= 1).cast("double")
    factors = {
        "pull": (clipped_residual, 2),
        "near": (is_inlier, 3),
        "far": (weight * (1 - is_inlier), 3),
    }
    sums = [
        F.sum(factor * power).alias(f"{name}_{degree}")
        for name, (factor, num_powers) in factors.items()
        for degree, power in enumerate([lit(1.0), x, x * x][:num_powers])
    ]
    return [
        count("*").alias("n"),
        F.sum(clipped_residual * (residual - clipped_residual / 2)).alias("loss"),
        *sums,
    ]


def _propose_candidates() -> tuple[Column, Column]:
    """Return the next candidate lines and the predicted loss decrease of the least damped step."""
    neg_gradient_0 = col("pull_0")
    neg_gradient_1 = col("pull_1")
    candidates = []
    for outlier_weight in _CURVATURE_WEIGHTS:
        h0, h1, h2 = (
            col(f"near_{degree}") + outlier_weight * col(f"far_{degree}")
            for degree in range(3)
        )
        slope_step = coalesce(
            try_divide(h0 * neg_gradient_1 - h1 * neg_gradient_0, h0 * h2 - h1 * h1),
            lit(0.0),
        )
        level_step = (neg_gradient_0 - h1 * slope_step) / h0
        candidates.append(
            struct(
                (col("level") + level_step).alias("level"),
                (col("slope") + slope_step).alias("slope"),
            )
        )
    return (
        array(*candidates),
        (level_step * neg_gradient_0 + slope_step * neg_gradient_1) / 2,
    )
