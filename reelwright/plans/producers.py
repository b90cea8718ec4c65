"""Metrics by production country and company."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log10,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from reelwright.functions.lists import tidy_items
from reelwright.functions.measures import (
    reported,
    return_on_investment,
    sum_or_zero,
    null_outside_range,
)
from reelwright.operators.networks import rank_partners
from reelwright.operators.ordered import running_totals
from reelwright.plans.cleaning import get_eligible_movies, deduplicate_movies
from reelwright.plans.finance import get_movies_with_financials
from reelwright.plans.summaries import mean_return
from reelwright.rules import DEFAULT_RULES, Rules


def _explode_producers_and_genres(
    movies: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Explode to one row per movie, producer and genre.

    ``is_lead`` flags the first row per movie and producer, including for movies with no genres.
    """
    credits = movies.withColumn("genres", tidy_items("genres")).withColumn(
        output_col, explode(tidy_items(input_col))
    )
    exploded = credits.select("*", posexplode_outer("genres").alias("place", "genre"))
    return exploded.withColumn("is_lead", coalesce("place", lit(0)) == 0)


def _when_lead_row(value: Column) -> Column:
    return when(col("is_lead"), value)


def country_genre_mix(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute movie count, genre share and revenue per production country and genre.

    The share is relative to the country's movies that have at least one genre.
    """
    eligible = get_eligible_movies(
        movies, ["genres", "revenue", "production_countries"], rules
    )
    genre_totals = (
        _explode_producers_and_genres(eligible, "production_countries", "country")
        .filter(col("genre").isNotNull())
        .groupBy("country", "genre")
        .agg(
            count("*").alias("movie_count"),
            count_if("is_lead").alias("led"),
            sum_or_zero("revenue").alias("total_revenue"),
        )
    )
    share = col("movie_count") / F.sum("led").over(Window.partitionBy("country"))
    return genre_totals.select(
        "country", "genre", "movie_count", share.alias("genre_share"), "total_revenue"
    )


def company_performance(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each company's movie count, active years, mean reported rating, revenue and most frequent genre."""
    eligible = get_eligible_movies(
        movies, ["genres", "revenue", "vote_average", "production_companies"], rules
    )
    genre_totals = (
        _explode_producers_and_genres(eligible, "production_companies", "company")
        .groupBy("company", "genre")
        .agg(
            count("*").alias("with_genre"),
            count_if("is_lead").alias("movie_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum(_when_lead_row(reported("vote_average"))).alias("rating_sum"),
            count(_when_lead_row(reported("vote_average"))).alias("rating_count"),
            F.sum(_when_lead_row(col("revenue"))).alias("revenue"),
        )
    )
    genre_sort_key = when(col("genre").isNotNull(), struct(-col("with_genre"), "genre"))
    return genre_totals.groupBy("company").agg(
        F.sum("movie_count").alias("movie_count"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("average_rating"),
        sum_or_zero("revenue").alias("total_revenue"),
        F.min(genre_sort_key)["genre"].alias("main_genre"),
    )


def track_records(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate movie profitability by each credited company's track record as of the day before release.

    Only movies with financials are used. ``experience`` is the company's number of prior movies, rounded down to 0, 1,
    10, 100 and so on, and ``record`` indicates whether most of them were profitable. Movies released on the same day or
    later are excluded from both. Running counts are sliced to handle skew, because one studio can account for a large
    share of all credits.
    """
    roi = null_outside_range(return_on_investment(), rules.roi_range)
    releases = (
        get_movies_with_financials(movies, ["production_companies"], rules)
        .withColumn("company", explode(tidy_items("production_companies")))
        .groupBy("company", "release_date")
        .agg(
            count("*").alias("n"),
            count_if(col("revenue") > col("budget")).alias("hits"),
            F.sum(roi).alias("roi_sum"),
            count(roi).alias("roi_count"),
        )
    )
    prior_count = col("n_before")
    experience = coalesce(F.pow(10, floor(log10(prior_count))), lit(0)).cast("long")
    track_record = (
        when(prior_count == 0, "none")
        .when(col("hits_before") * 2 > prior_count, "good")
        .otherwise("poor")
    )
    return (
        running_totals(releases, ["company"], ["release_date"], ["n", "hits"])
        .groupBy(experience.alias("experience"), track_record.alias("record"))
        .agg(
            F.sum("n").alias("credit_count"),
            (F.sum("hits") / F.sum("n")).alias("profitable_share"),
            mean_return(),
        )
    )


def company_influence(movies: DataFrame) -> DataFrame:
    """Compute each co-producing company's partner count and PageRank, with edges weighted by shared movies."""
    movie_companies = deduplicate_movies(movies, ["production_companies"]).select(
        col("id").alias("team"), tidy_items("production_companies").alias("members")
    )
    return rank_partners(movie_companies).withColumnsRenamed(
        {"member": "company", "score": "influence"}
    )
