"""Entity resolution for movies listed under multiple ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, length, lit, lower, nullif, trim

from reelwright.functions.measures import reported, sum_or_zero
from reelwright.operators.components import group_by_shared_keys
from reelwright.operators.near_matches import find_nearest_matches
from reelwright.plans.cleaning import (
    get_eligible_movies,
    explode_genres,
    deduplicate_movies,
)
from reelwright.rules import DEFAULT_RULES, Rules


def _normalize_text(column: str) -> Column:
    """Trim and lowercase a column, returning null if the result is empty."""
    return nullif(lower(trim(column)), lit(""))


def similar_titles(movies: DataFrame, min_length: int = 8) -> DataFrame:
    """Find each movie's closest title match with the same release date, within an edit distance of two.

    Titles shorter than ``min_length`` are excluded because they produce too many false matches.
    """
    normalized = deduplicate_movies(movies, ["release_date", "title"]).withColumn(
        "title", _normalize_text("title")
    )
    candidates = normalized.filter(
        col("release_date").isNotNull() & (length("title") >= min_length)
    )
    return find_nearest_matches(
        candidates, key="id", group="release_date", text="title"
    )


def listing_groups(movies: DataFrame) -> DataFrame:
    """Group ids into connected components linked by a shared IMDb id, or by a shared title and release date."""
    deduplicated = deduplicate_movies(movies, ["release_date", "title", "imdb_id"])
    date_title_key = concat(
        col("release_date").cast("string"), lit(" "), _normalize_text("title")
    )
    return group_by_shared_keys(
        deduplicated, "id", [_normalize_text("imdb_id"), date_title_key]
    )


def relisting_impact(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare each genre's eligible movie count and revenue before and after deduplicating by listing group.

    Each group contributes the maximum revenue reported by its listings in that genre.
    """
    listings = get_eligible_movies(movies, ["genres", "revenue"], rules).join(
        listing_groups(movies), "id"
    )
    revenue = reported("revenue")
    return (
        explode_genres(listings)
        .groupBy("genre", "group_id")
        .agg(
            count("*").alias("listings"),
            F.sum(revenue).alias("listed"),
            F.max(revenue).alias("once"),
        )
        .groupBy("genre")
        .agg(
            F.sum("listings").alias("listing_count"),
            count("*").alias("movie_count"),
            sum_or_zero("listed").alias("listed_revenue"),
            sum_or_zero("once").alias("movie_revenue"),
        )
    )
