"""Cluster movies into market segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    least,
    lit,
    log,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from reelwright.functions.measures import has_multiple_values
from reelwright.plans.cleaning import deduplicate_movies
from reelwright.sources.scratch import store

_FEATURE_COLUMNS = ("budget", "revenue", "vote_count", "vote_average")


def market_segments(
    movies: DataFrame, num_segments: int = 8, seed: int = 7
) -> DataFrame:
    """Return each movie's k-means ``segment`` and ``distance`` to its centroid, skipping movies with missing features.

    The features are the rating and the logarithms of budget, revenue and vote count, standardised to unit variance.
    """
    is_reported = (
        least(*(coalesce(name, lit(0)) for name in _FEATURE_COLUMNS)) > 0
    ) & (col("vote_average") <= 10)
    unscaled = store(
        deduplicate_movies(movies, _FEATURE_COLUMNS)
        .filter(is_reported)
        .withColumns({name: log(name) for name in _FEATURE_COLUMNS[:3]}),
        **{
            name: when(has_multiple_values(name), struct(avg(name), stddev_samp(name)))
            for name in _FEATURE_COLUMNS
        },
    )
    if not any(unscaled.metrics.values()):
        return unscaled.rows.select(
            "id", lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    z_scores = {
        name: (col(name) - stats[0]) / stats[1] if stats else lit(0.0)
        for name, stats in unscaled.metrics.items()
    }
    features_df = VectorAssembler(
        inputCols=list(_FEATURE_COLUMNS), outputCol="features"
    ).transform(unscaled.rows.withColumns(z_scores))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    clustered_df = model.transform(features_df)
    # Safe to broadcast: there is only one row per segment.
    centroids_df = broadcast(
        clustered_df.groupBy("segment").agg(
            *(avg(name).alias(f"mean_{name}") for name in _FEATURE_COLUMNS)
        )
    )
    distance = sqrt(
        sum(F.pow(col(name) - col(f"mean_{name}"), 2) for name in _FEATURE_COLUMNS)
    )
    return clustered_df.join(centroids_df, "segment").select(
        "id", "segment", distance.alias("distance")
    )
