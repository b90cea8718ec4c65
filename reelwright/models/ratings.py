"""Estimate each genre's effect on ratings, controlling for co-occurring genres."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, size, sort_array

from reelwright.functions.lists import tidy_items
from reelwright.operators.least_squares import INTERCEPT, fit_indicator_ridge
from reelwright.plans.cleaning import get_eligible_movies
from reelwright.rules import DEFAULT_RULES, Rules


def genre_effects(
    movies: DataFrame, penalty: float = 1.0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit a ridge regression of ratings on genres, returning each genre's ``effect`` and an unpenalised ``baseline``.

    Minimises the sum of squared errors plus ``penalty`` times the sum of squared effects. Movies with the same genres
    are aggregated into one weighted row with their mean rating, which yields the same solution.
    """
    genre_sets_df = (
        get_eligible_movies(movies, ["genres", "vote_average"], rules)
        .filter(col("vote_average") > 0)
        .groupBy(sort_array(tidy_items("genres")).alias("terms"))
        .agg(count("*").alias("size"), avg("vote_average").alias("mean"))
        .filter(size("terms") > 0)
    )
    coefficients_df = fit_indicator_ridge(genre_sets_df, penalty)
    is_genre = col("term") != INTERCEPT
    baseline = coefficients_df.filter(~is_genre).select("coefficient").scalar()
    return (
        coefficients_df.filter(is_genre)
        .toDF("genre", "movie_count", "effect")
        .withColumn("baseline", baseline)
    )
