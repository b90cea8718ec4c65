"""Sketches and samples, for charts that do not need exact values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log,
    map_from_arrays,
    percentile,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    year,
)

from reelwright.functions.lists import tidy_items
from reelwright.operators.dedup import top_per_group
from reelwright.operators.imputation import zero_to_null
from reelwright.operators.statistics import stack_measures
from reelwright.plans.cleaning import (
    get_eligible_movies,
    explode_genres,
    deduplicate_movies,
)
from reelwright.plans.finance import get_movies_with_financials
from reelwright.rules import DEFAULT_RULES, Rules
from reelwright.sources.scratch import store

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_DISTINCT_LOG_REGISTERS = 15
# With this many buckets, the width of a bootstrap interval has a relative error of about 3%.
_BOOTSTRAP_BUCKETS = 512


def genre_quantiles(
    movies: DataFrame,
    measures: Sequence[str] = ("budget", "revenue", "runtime", "vote_average"),
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute approximate percentiles of each measure's reported values per genre."""
    eligible = zero_to_null(
        get_eligible_movies(movies, ["genres", *measures], rules), measures
    )
    estimates = percentile_approx(
        "value", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), estimates)
    return (
        stack_measures(explode_genres(eligible), measures, keep=["genre"])
        .groupBy("genre", "measure")
        .agg(F.count("*").alias("value_count"), percentile_map.alias("by_point"))
        .select(
            "genre",
            "measure",
            "value_count",
            explode("by_point").alias("percent_point", "estimate"),
        )
        .select("genre", "measure", "percent_point", "value_count", "estimate")
    )


def distinct_movies(movies: DataFrame) -> DataFrame:
    """Count loaded rows and approximate distinct ids per genre and release year, with a null year for genre totals.

    The input needs no deduplication, and only HyperLogLog sketches are shuffled. Totals merge the yearly sketches.
    """
    yearly_sketches = (
        explode_genres(movies.filter(col("release_date").isNotNull()))
        .groupBy("genre", year("release_date").alias("year"))
        .agg(
            F.count("*").alias("row_count"),
            hll_sketch_agg("id", _DISTINCT_LOG_REGISTERS).alias("ids"),
        )
    )
    return (
        yearly_sketches.withColumn("year", explode(array("year", lit(None))))
        .groupBy("genre", "year")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("approx_movies"),
        )
    )


def frequent_companies(movies: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` production companies by number of movies.

    The counts are exact. Map-side aggregation makes them far cheaper than the preceding deduplication.
    """
    credits = deduplicate_movies(movies, ["production_companies"]).select(
        explode(tidy_items("production_companies")).alias("company")
    )
    counts = store(credits.groupBy("company").count(), total=F.sum("count"))
    sort_order = [desc("count"), "company"]
    top_companies = counts.rows.orderBy(*sort_order).limit(count)
    return top_companies.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"),
        "company",
        col("count").alias("approx_movies"),
        lit(counts.metrics["total"]).cast("long").alias("total_credits"),
    )


def scatter_sample(
    movies: DataFrame, size: int = 200, seed: int = 0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sample movies with financials uniformly per genre, with a ``weight`` that scales the sample to the full genre.

    Rows are selected by a hash of the seed, genre and id, so the sample is deterministic across runs and retries.
    """
    exploded = explode_genres(get_movies_with_financials(movies, rules=rules))
    sample = top_per_group(
        exploded,
        ["genre"],
        [xxhash64(lit(seed), "genre", "id"), "id"],
        size,
        place="draw_no",
    )
    weights = exploded.groupBy("genre").agg(
        greatest(F.count("*") / size, lit(1.0)).alias("weight")
    )
    return sample.join(weights, "genre").select(
        "genre", "draw_no", "id", "budget", "revenue", "weight"
    )


def return_confidence(
    movies: DataFrame,
    confidence: float = 0.9,
    replicates: int = 400,
    seed: int = 0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute pooled ROI per genre, with a bootstrap confidence interval showing its sensitivity to a few top earners.

    All movies with financials are aggregated into random buckets, which each replicate reweights (Bayesian
    bootstrap). Movies are aggregated only once, so the resampling cost is independent of their number.
    """
    buckets = (
        explode_genres(get_movies_with_financials(movies, rules=rules))
        .groupBy(
            "genre",
            pmod(xxhash64(lit(seed), "id"), lit(_BOOTSTRAP_BUCKETS)).alias("bucket"),
        )
        .agg(
            F.count("*").alias("n"),
            *(F.sum(col(name) * 1.0).alias(name) for name in ("budget", "revenue")),
        )
    )
    is_observed = col("replicate") == 0
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "bucket", "replicate"), 11) + 1
    ) / 2.0**53
    weight = when(is_observed, 1.0).otherwise(-log(uniform))
    pooled_roi = (
        try_divide(F.sum(weight * col("revenue")), F.sum(weight * col("budget"))) - 1
    )
    resampled_roi = when(~is_observed, col("roi"))
    return (
        buckets.withColumn("replicate", explode(sequence(lit(0), lit(replicates))))
        .groupBy("genre", "replicate")
        .agg(F.sum("n").alias("n"), pooled_roi.alias("roi"))
        .groupBy("genre")
        .agg(
            F.max("n").alias("movie_count"),
            F.max(when(is_observed, col("roi"))).alias("pooled_roi"),
            percentile(resampled_roi, (1 - confidence) / 2).alias("roi_low"),
            percentile(resampled_roi, (1 + confidence) / 2).alias("roi_high"),
        )
    )
