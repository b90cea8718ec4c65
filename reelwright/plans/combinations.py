"""Genre co-occurrence and frequent itemset analysis."""

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    posexplode,
    size,
    sort_array,
    when,
)

from reelwright.functions.lists import tidy_items
from reelwright.operators.joins import attach
from reelwright.plans.cleaning import clean_movies, get_eligible_movies
from reelwright.plans.summaries import partial_aggregates, merge_partial_aggregates
from reelwright.rules import DEFAULT_RULES, Rules
from reelwright.sources.scratch import store


def genre_pairs(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute summary metrics and ``lift`` for each pair of genres that co-occur in the cleaned movies.

    Movies are pre-aggregated by distinct genre list and pairs are generated once per list, so the number of exploded
    rows scales with the number of distinct lists rather than the size of the catalog.
    """
    genre_lists = store(
        clean_movies(movies, ["genres", "revenue", "vote_average"], rules)
        .groupBy(sort_array(tidy_items("genres")).alias("genres"))
        .agg(*partial_aggregates()),
        movies=F.sum(when(size("genres") > 0, col("movie_count"))),
    )
    exploded = genre_lists.rows.select(
        "*", posexplode("genres").alias("place", "genre_a")
    )
    counts_a = store(
        exploded.groupBy("genre_a").agg(F.sum("movie_count").alias("size_a"))
    )
    pairs = (
        exploded.withColumn(
            "genre_b", explode(F.slice("genres", col("place") + 2, size("genres")))
        )
        .groupBy("genre_a", "genre_b")
        .agg(*merge_partial_aggregates())
    )
    counts_b = counts_a.select(
        col("genre_a").alias("genre_b"), col("size_a").alias("size_b")
    )
    lift = (
        col("movie_count")
        / col("size_a")
        * (genre_lists.metrics["movies"] or 0)
        / col("size_b")
    )
    return attach(attach(pairs, counts_a, ["genre_a"]), counts_b, ["genre_b"]).select(
        "genre_a",
        "genre_b",
        "movie_count",
        lift.alias("lift"),
        "average_rating",
        "total_revenue",
    )


def frequent_genre_sets(
    movies: DataFrame,
    min_movies: int = 3,
    support_divisor: int = 200,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find frequent genre sets with FP-growth.

    A set must occur in at least ``min_movies`` movies and in at least ``1 / support_divisor`` of those with a genre.
    """
    genre_lists = get_eligible_movies(movies, ["genres"], rules).select(
        tidy_items("genres").alias("items")
    )
    transactions = store(genre_lists.filter(size("items") > 0))
    transaction_count = max(transactions.row_count, 1)
    min_count = max(min_movies, ceil(transaction_count / support_divisor))
    # Subtract 0.5 so that rounding cannot shift the threshold when the count is converted to a fraction and back.
    fp_growth = FPGrowth(minSupport=min(1.0, (min_count - 0.5) / transaction_count))
    return (
        fp_growth.fit(transactions.rows)
        .freqItemsets.filter(col("freq") >= min_count)
        .select(
            array_join(sort_array("items"), ",").alias("genre_set"),
            size("items").alias("set_size"),
            col("freq").alias("movie_count"),
            (col("freq") / transaction_count).alias("support"),
        )
    )
