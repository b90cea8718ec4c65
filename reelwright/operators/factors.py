"""Compute the leading factors of the within-stratum word correlation matrix by subspace iteration.

The correlation matrix is never materialised. Each word has a low-dimensional vector, and each iteration sums these by
document and then aggregates the sums by word. Each stratum is added as a pseudo-document with a negative sign, which
subtracts its mean. Only aggregates over all words are collected to the driver, and their size depends only on the
number of factors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    avg,
    col,
    collect_list,
    concat,
    count_distinct,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from reelwright.operators.joins import SkewedLookupJoin, attach
from reelwright.sources.scratch import Stored, materialize, store

_OVERSAMPLING_VECTORS = 6
_STEPS_PER_CYCLE = 4
_ROTATION_STEPS = 100


def compute_word_factors(
    tokens_df: DataFrame, num_factors: int, num_cycles: int = 3
) -> tuple[Stored, list[float]]:
    """Return each ``word`` with its ``vector`` of loadings, and each factor's explained variance in descending order.

    ``tokens_df`` has one row per document (``text``) and ``word``, with the document's ``stratum`` and the token's
    ``weight``. Factors are varimax-rotated for sparsity and oriented so that their dominant loadings are positive.
    Fewer than ``num_factors`` are returned if the data does not support that many.
    """
    tokens_df = materialize(tokens_df.select("text", "stratum", "word", "weight"))
    strata = store(
        tokens_df.groupBy("stratum").agg(count_distinct("text").alias("texts")),
        texts=F.sum("texts"),
    )
    stratum_means = attach(tokens_df, strata, ["stratum"]).groupBy(
        col("stratum").alias("text"), "word"
    )
    stratum_means = stratum_means.agg(
        F.sum(col("weight") / sqrt("texts")).alias("weight"), lit(-1).alias("sign")
    )
    doc_term_df = materialize(
        tokens_df.select("text", "word", "weight", lit(1).alias("sign")).union(
            stratum_means
        )
    )

    dim = num_factors + _OVERSAMPLING_VECTORS
    word_stats_df = doc_term_df.groupBy("word").agg(
        F.sum(expr("sign * weight * weight")).alias("scatter"),
        F.sum(when(col("sign") > 0, col("weight"))).alias("total"),
        array(*(xxhash64("word", lit(i)) / 2.0**63 for i in range(dim))).alias(
            "vector"
        ),
    )
    word_vectors = store(
        word_stats_df.filter(col("scatter") > 1e-9), typical=avg("scatter")
    )
    if word_vectors.row_count < 2:
        return word_vectors, []
    # Regularise the scale so that a chance co-occurrence of two rare words does not become a factor.
    word_vectors = word_vectors.select(
        "*",
        F.pow(col("scatter") + word_vectors.metrics["typical"] / 4, -0.5).alias(
            "scale"
        ),
    )

    word_join = SkewedLookupJoin(doc_term_df, ["word"])
    for _ in range(num_cycles):
        for _ in range(_STEPS_PER_CYCLE):
            word_vectors = store(
                _multiply_by_correlations(word_join, word_vectors, dim)
            )
        gram_eigenvalues, eigenvectors = np.linalg.eigh(
            _sum_over_words(word_vectors, lambda v: v.T @ v, (dim, dim))
        )
        is_nonzero = gram_eigenvalues > max(1e-13 * gram_eigenvalues[-1], 1e-60)
        word_vectors = _transform_vectors(
            word_vectors,
            eigenvectors * np.where(is_nonzero, gram_eigenvalues, np.inf) ** -0.5,
        )

    products_df = _multiply_by_correlations(word_join, word_vectors, dim).select(
        "word", col("vector").alias("product")
    )
    concatenated = store(
        word_vectors.rows.join(products_df, "word").select(
            concat("vector", "product").alias("vector")
        )
    )
    projected = _sum_over_words(
        concatenated, lambda v: v[:, :dim].T @ v[:, dim:], (dim, dim)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(projected)
    if not (num_retained := min(num_factors, int((eigenvalues > 1e-6).sum()))):
        return word_vectors, []
    loadings = _transform_vectors(
        word_vectors,
        eigenvectors[:, -num_retained:] * np.sqrt(eigenvalues[-num_retained:]),
    )
    # k mutually exclusive themes span only k - 1 dimensions. Append word frequency as the missing dimension for the
    # rotation, then drop it.
    frequency = col("total") * col("scale") / strata.metrics["texts"] ** 0.5
    rotation = _varimax(
        loadings.select(array_append("vector", frequency).alias("vector")),
        num_retained + 1,
    )[:num_retained]
    skew = _sum_over_words(
        loadings, lambda v: ((v @ rotation) ** 3).sum(0), (num_retained + 1,)
    )
    explained_variance = eigenvalues[-num_retained:] @ rotation**2
    order = np.argsort(-explained_variance)[:num_retained]
    return (
        _transform_vectors(loadings, (rotation * np.where(skew < 0, -1, 1))[:, order]),
        explained_variance[order].tolist(),
    )


def vector_sum(column: str, dim: int, weight: str = "1") -> Column:
    """Build an aggregate that sums arrays of length ``dim`` element-wise, weighted by the SQL expression ``weight``."""
    return expr(
        f"array({', '.join(f'sum({column}[{i}] * {weight})' for i in range(dim))})"
    )


def _multiply_by_correlations(
    word_join: SkewedLookupJoin, word_vectors: Stored, dim: int
) -> DataFrame:
    """Multiply the word vectors by the correlation matrix with its diagonal removed."""
    by_document = word_join.attach(
        word_vectors.select("word", "scale", "vector")
    ).groupBy("text", "sign")
    entries = collect_list(struct("word", "weight")).alias("entries")
    documents_df = by_document.agg(
        vector_sum("vector", dim, "sign * weight * scale").alias("sum"), entries
    )
    diagonal_df = word_vectors.rows.selectExpr(
        "*", "vector AS sum", "-scatter * scale AS weight"
    )
    contributions_df = diagonal_df.unionByName(
        documents_df.select("sum", inline("entries")), allowMissingColumns=True
    )
    passthrough_columns = (
        F.max(name).alias(name) for name in ("scatter", "total", "scale")
    )
    summed_df = contributions_df.groupBy("word").agg(
        *passthrough_columns, vector_sum("sum", dim, "weight").alias("vector")
    )
    return summed_df.withColumn(
        "vector", transform("vector", lambda value: value * col("scale"))
    )


def _transform_vectors(word_vectors: Stored, matrix: np.ndarray) -> Stored:
    @arrow_udf("array<double>")
    def multiply_by_matrix(vectors: pa.Array) -> pa.Array:
        result = vectors.flatten().to_numpy().reshape(-1, len(matrix)) @ matrix
        return pa.FixedSizeListArray.from_arrays(result.ravel(), result.shape[1]).cast(
            pa.list_(pa.float64())
        )

    return store(word_vectors.rows.withColumn("vector", multiply_by_matrix("vector")))


def _sum_over_words(
    word_vectors: Stored, batch_func, shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``batch_func`` to each batch's matrix of word vectors and sum the resulting arrays."""

    def sum_partition(batches):
        total = np.zeros(shape)
        for batch in filter(len, batches):
            total += batch_func(
                batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            ).reshape(shape)
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    totals_df = (
        word_vectors.rows.select("vector")
        .mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    return totals_df.toArrow().sort_by("cell")[1].to_numpy().reshape(shape)


def _varimax(loadings: Stored, dim: int) -> np.ndarray:
    """Compute the varimax rotation matrix, using only the second and fourth moments of the loadings."""

    def compute_fourth_moments(vectors: np.ndarray) -> np.ndarray:
        outer_products = (vectors[:, :, None] * vectors[:, None, :]).reshape(
            len(vectors), -1
        )
        return outer_products.T @ outer_products

    second_moments = _sum_over_words(loadings, lambda v: v.T @ v, (dim,) * 2)
    fourth_moments = _sum_over_words(loadings, compute_fourth_moments, (dim,) * 4)
    rotation = np.eye(dim)
    for _ in range(_ROTATION_STEPS):
        cubic_term = np.einsum(
            "abcj,bj,cj->aj", fourth_moments @ rotation, rotation, rotation
        )
        mean_squares = (
            np.diag(rotation.T @ second_moments @ rotation) / loadings.row_count
        )
        u, _, vh = np.linalg.svd(cubic_term - second_moments @ rotation * mean_squares)
        rotation = u @ vh
    return rotation
