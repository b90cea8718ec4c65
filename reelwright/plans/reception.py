"""Audience rating metrics by genre and movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc

from reelwright.functions.dates import decade_of
from reelwright.operators.dedup import top_per_group
from reelwright.operators.distributions import quantile_of
from reelwright.operators.joins import attach
from reelwright.operators.ordered import running_totals
from reelwright.plans.cleaning import get_eligible_movies, explode_genres
from reelwright.rules import DEFAULT_RULES, Rules
from reelwright.sources.scratch import materialize, store


def _rated_by_genre(movies: DataFrame, rules: Rules) -> DataFrame:
    eligible = get_eligible_movies(
        movies, ["genres", "vote_count", "vote_average"], rules
    )
    return explode_genres(
        eligible.filter((col("vote_count") > 0) & (col("vote_average") > 0))
    )


def ratings_by_decade(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the mean, vote-weighted mean and exact median rating of rated movies per genre and decade."""
    rating = col("vote_average")
    rating_counts = (
        _rated_by_genre(movies, rules)
        .groupBy("genre", decade_of("year").alias("decade"), rating)
        .agg(F.count("*").alias("n"), F.sum("vote_count").alias("votes"))
    )
    return (
        running_totals(rating_counts, ["genre", "decade"], ["vote_average"], ["n"])
        .groupBy("genre", "decade")
        .agg(
            F.sum("n").alias("movie_count"),
            F.sum("votes").alias("total_votes"),
            (F.sum(rating * col("n")) / F.sum("n")).alias("average_rating"),
            (F.sum(rating * col("votes")) / F.sum("votes")).alias("weighted_rating"),
            quantile_of("vote_average", 0.5).alias("median_rating"),
        )
    )


def best_rated(
    movies: DataFrame,
    count: int = 10,
    prior_votes: int = 50,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each genre's top movies by Bayesian average rating, breaking ties by lowest id.

    Each rating is smoothed with ``prior_votes`` extra votes at the genre mean, so a movie with a single perfect vote
    does not rank first. Ratings above 10 are ignored.
    """
    rating = col("vote_average")
    votes = col("vote_count").cast("double")
    valid = _rated_by_genre(movies, rules).filter(rating <= 10)
    rated = materialize(valid.select("genre", "id", "vote_count", "vote_average"))
    genre_means = store(rated.groupBy("genre").agg(avg(rating).alias("genre_mean")))
    adjusted_rating = (rating * votes + col("genre_mean") * prior_votes) / (
        votes + prior_votes
    )
    scored = attach(rated, genre_means, ["genre"]).withColumn(
        "adjusted_rating", adjusted_rating
    )
    top_movies = top_per_group(
        scored, ["genre"], [desc("adjusted_rating"), "id"], count
    )
    return top_movies.select(
        "genre", "place", "id", "vote_count", "vote_average", "adjusted_rating"
    )
