"""Ridge regression on indicator features, solved by conjugate gradients with the coefficients kept in a DataFrame."""

from math import isfinite, nan

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from reelwright.operators.joins import SkewedLookupJoin
from reelwright.sources.scratch import Stored, materialize, store

INTERCEPT = ""


def fit_indicator_ridge(
    groups: DataFrame, penalty: float, tolerance: float = 1e-12, max_steps: int = 1000
) -> DataFrame:
    """Minimise the squared error plus ``penalty`` times the squared coefficients, excluding the intercept.

    Each row of ``groups`` represents ``size`` observations with the same distinct, non-empty ``terms`` and an average
    value of ``mean``. Returns one row per ``term``, including :data:`INTERCEPT`, with its ``size`` and ``coefficient``.
    Raises ``RuntimeError`` if the relative residual does not reach ``tolerance`` within ``max_steps`` iterations.

    An infinite input value makes the terms' coefficients NaN.

    Uses the preconditioned Chronopoulos-Gear variant, which needs a single pass over the groups per iteration.
    """
    size, residual, diagonal = map(col, ("size", "residual", "diagonal"))
    indexed_groups = store(
        groups.select(
            monotonically_increasing_id().alias("group"), "terms", size, "mean"
        ),
        centre=F.sum(size * col("mean")) / F.sum(size),
    )
    global_mean = indexed_groups.metrics["centre"] or 0.0
    group_terms = materialize(
        indexed_groups.rows.withColumn(
            "term", explode(array_append("terms", INTERCEPT))
        ).drop("terms")
    )
    term_join = SkewedLookupJoin(group_terms.drop("mean"), ["term"])
    term_penalty = when(col("term") == INTERCEPT, 0.0).otherwise(penalty)
    initial_state = group_terms.groupBy("term").agg(
        F.sum(size).alias("size"),
        F.sum(size * (col("mean") - global_mean)).alias("residual"),
    )
    zeros = dict.fromkeys(["coefficient", "direction", "change"], lit(0.0))
    state = store(initial_state.withColumns({"diagonal": size + term_penalty} | zeros))

    initial_error = previous_error = step_size = 0.0
    for step in range(max_steps):
        preconditioned = residual / diagonal
        state = store(
            _with_matrix_product(term_join, state),
            error=F.sum(preconditioned * residual),
            curvature=F.sum(preconditioned * col("product")),
        )
        error = state.metrics["error"] or 0.0
        curvature = state.metrics["curvature"]
        initial_error = initial_error or error
        if error <= tolerance**2 * initial_error or not isfinite(error):
            offset = when(col("term") == INTERCEPT, global_mean).otherwise(
                0.0 if isfinite(error) else nan
            )
            return state.rows.select(
                "term", size, (col("coefficient") + offset).alias("coefficient")
            )
        beta = error / previous_error if step else 0.0
        previous_error = error
        step_size = error / (curvature - (beta * error / step_size if step else 0.0))
        direction = preconditioned + beta * col("direction")
        direction_product = col("product") + beta * col("change")
        state = state.select(
            "term",
            size,
            diagonal,
            direction.alias("direction"),
            direction_product.alias("change"),
            (col("coefficient") + step_size * direction).alias("coefficient"),
            (residual - step_size * direction_product).alias("residual"),
        )
    raise RuntimeError(
        f"the regression did not come within {tolerance} in {max_steps} steps"
    )


def _with_matrix_product(term_join: SkewedLookupJoin, state: Stored) -> DataFrame:
    """Add a ``product`` column: the normal equations' matrix times the preconditioned residual."""
    preconditioned = col("residual") / col("diagonal")
    by_group = term_join.attach(
        state.select("term", preconditioned.alias("guess"))
    ).groupBy("group", "size")
    group_products = by_group.agg(
        (col("size") * F.sum("guess")).alias("product"),
        collect_list("term").alias("terms"),
    )
    penalty_products = state.rows.withColumn(
        "product", (col("diagonal") - col("size")) * preconditioned
    )
    contributions = penalty_products.unionByName(
        group_products.select(explode("terms").alias("term"), "product"),
        allowMissingColumns=True,
    )
    return contributions.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in contributions.columns if name != "term")
    )
