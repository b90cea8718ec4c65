"""Budget, revenue and ROI analysis by genre."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    regr_intercept,
    regr_slope,
    when,
)

from reelwright.functions.measures import (
    correlation,
    has_budget_and_revenue,
    return_on_investment,
    has_multiple_values,
    widen_to_decimal,
    null_outside_range,
)
from reelwright.operators.dedup import top_per_group
from reelwright.operators.distributions import (
    concentration,
    pairwise_correlations,
    quantile_of,
    with_quantile_band,
)
from reelwright.operators.imputation import zero_to_null
from reelwright.operators.ordered import running_totals
from reelwright.plans.cleaning import get_eligible_movies, explode_genres
from reelwright.plans.summaries import tagged_movies
from reelwright.rules import DEFAULT_RULES, Rules
from reelwright.schema import MEASURES
from reelwright.sources.scratch import materialize


def get_movies_with_financials(
    movies: DataFrame, columns: Sequence[str] = (), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return eligible movies with a positive budget and reported revenue, without imputation or outlier removal."""
    return get_eligible_movies(
        movies, ["genres", "budget", "revenue", *columns], rules
    ).filter(has_budget_and_revenue())


def budget_revenue_line(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the least-squares regression of revenue on budget and their correlation per tag, using cleaned movies."""
    return (
        tagged_movies(movies, rules)
        .groupBy(rules.tag_name)
        .agg(
            F.count("*").alias("movie_count"),
            when(has_multiple_values("budget"), regr_slope("revenue", "budget")).alias(
                "slope"
            ),
            when(
                has_multiple_values("budget"), regr_intercept("revenue", "budget")
            ).alias("intercept"),
            correlation("budget", "revenue").alias("correlation"),
        )
    )


def return_spread(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute exact ROI quartiles, pooled ROI and the share of profitable movies per genre, using reported values."""
    totals_by_roi = (
        explode_genres(get_movies_with_financials(movies, rules=rules))
        .groupBy("genre", return_on_investment().alias("roi"))
        .agg(
            F.count("*").alias("n"),
            count_if(col("revenue") > col("budget")).alias("profitable"),
            *(
                F.sum(widen_to_decimal(col(name))).alias(name)
                for name in ("budget", "revenue")
            ),
        )
    )
    return (
        running_totals(totals_by_roi, ["genre"], ["roi"], ["n"])
        .groupBy("genre")
        .agg(
            F.sum("n").alias("movie_count"),
            quantile_of("roi", 0.25).alias("roi_p25"),
            quantile_of("roi", 0.5).alias("roi_median"),
            quantile_of("roi", 0.75).alias("roi_p75"),
            (
                (F.sum("revenue") - F.sum("budget")).cast("double") / F.sum("budget")
            ).alias("pooled_roi"),
            (F.sum("profitable") / F.sum("n")).alias("profitable_share"),
        )
    )


def returns_by_budget_decile(
    movies: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the budget range, mean revenue and mean in-range ROI per genre and catalog-wide budget decile."""
    financials = materialize(
        get_movies_with_financials(movies, rules=rules).select(
            "genres", "budget", "revenue"
        )
    )
    return (
        explode_genres(with_quantile_band(financials, "budget", 10, "decile"))
        .groupBy("genre", "decile")
        .agg(
            F.count("*").alias("movie_count"),
            F.min("budget").alias("min_budget"),
            F.max("budget").alias("max_budget"),
            avg("revenue").alias("average_revenue"),
            avg(null_outside_range(return_on_investment(), rules.roi_range)).alias(
                "average_ROI"
            ),
        )
    )


def _revenue_movies_by_genre(
    movies: DataFrame, columns: Sequence[str], rules: Rules
) -> DataFrame:
    return explode_genres(
        get_eligible_movies(movies, ["genres", "revenue", *columns], rules).filter(
            col("revenue") > 0
        )
    )


def revenue_concentration(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Measure how concentrated each genre's positive revenue is among its highest-grossing movies."""
    return concentration(
        _revenue_movies_by_genre(movies, [], rules), ["genre"], "revenue"
    ).withColumnsRenamed(
        {
            "row_count": "movie_count",
            "total": "total_revenue",
            "rows_for_half": "movies_for_half",
        }
    )


def top_earners(
    movies: DataFrame, count: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the highest-grossing movies per genre and release year, breaking ties by lowest id."""
    candidates = _revenue_movies_by_genre(movies, ["title"], rules)
    top_movies = top_per_group(
        candidates, ["genre", "year"], [desc("revenue"), "id"], count
    )
    return top_movies.select("genre", "year", "place", "id", "title", "revenue")


def measure_correlations(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute linear and rank correlations for each pair of measures, over eligible movies that report both."""
    eligible = zero_to_null(get_eligible_movies(movies, MEASURES, rules), MEASURES)
    return pairwise_correlations(eligible, "id", MEASURES).withColumnRenamed(
        "row_count", "movie_count"
    )
