"""Genre trends: growth, market share, popularity, seasonality and competition.

Window functions in this module run over aggregated rows, never over individual movies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    dayofyear,
    desc,
    explode,
    inline,
    lag,
    lit,
    map_from_entries,
    month,
    posexplode,
    rank,
    sequence,
    size,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from reelwright.functions.dates import decade_of
from reelwright.functions.lists import tidy_items
from reelwright.functions.measures import (
    has_budget_and_revenue,
    reported,
    return_on_investment,
    widen_to_decimal,
    null_outside_range,
)
from reelwright.plans.cleaning import (
    clean_movies,
    get_eligible_movies,
    explode_genres,
    explode_tags,
)
from reelwright.plans.summaries import (
    partial_aggregates,
    merge_partial_aggregates,
    mean_return,
    tag_trend,
    yearly_totals,
)
from reelwright.rules import DEFAULT_RULES, Rules

_HALF_YEAR = 182


def gap_filled_trend(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return yearly ``movie_count`` and ``total_revenue`` for each tag in the trend, filling missing years with 0."""
    trend = tag_trend(yearly_totals(movies, rules), rules)
    by_year = map_from_entries(
        collect_list(struct("year", struct("movie_count", "total_revenue")))
    )
    years = sequence(lit(rules.first_trend_year), lit(rules.latest_year))
    series = (
        trend.groupBy(rules.tag_name)
        .agg(by_year.alias("by_year"))
        .withColumn("year", explode(years))
    )
    metrics = try_element_at("by_year", "year")
    return series.select(
        "year",
        rules.tag_name,
        *(
            coalesce(metrics[name], lit(0)).alias(name)
            for name in ("movie_count", "total_revenue")
        ),
    )


def year_over_year(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the gap-filled trend with yearly growth, a three-year moving average and each tag's rank per year."""
    tag_window = Window.partitionBy(rules.tag_name).orderBy("year")

    def growth_rate(column: str) -> Column:
        previous = lag(column).over(tag_window)
        return when(previous > 0, (col(column).cast("double") - previous) / previous)

    return gap_filled_trend(movies, rules).withColumns(
        {
            "count_growth": growth_rate("movie_count"),
            "revenue_growth": growth_rate("total_revenue"),
            "count_3y_mean": avg("movie_count").over(tag_window.rowsBetween(-2, 0)),
            "count_rank": rank().over(
                Window.partitionBy("year").orderBy(desc("movie_count"))
            ),
        }
    )


def popularity_trend(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the mean popularity score of clean movies per release year and tag, including scores of 0."""
    return (
        explode_tags(clean_movies(movies, ["popularity"], rules), rules)
        .groupBy("year", rules.tag_name)
        .agg(
            count("*").alias("movie_count"),
            avg("popularity").alias("average_popularity"),
        )
    )


def market_shares(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each genre's yearly share of clean movies and revenue, allocating movies evenly across their genres."""
    revenue = coalesce("revenue", lit(0))
    allocations = (
        clean_movies(movies, ["genres", "revenue"], rules)
        .select("year", revenue.alias("revenue"), tidy_items("genres").alias("genres"))
        .groupBy("year", "genres")
        .agg(
            count("*").alias("movie_count"),
            F.sum(widen_to_decimal(col("revenue"))).alias("revenue"),
        )
        .select(
            "*",
            size("genres").alias("parts"),
            posexplode("genres").alias("place", "genre"),
        )
        .groupBy("year", "genre")
        .agg(
            F.sum(col("movie_count") / col("parts")).alias("movie_credit"),
            F.sum(col("revenue").cast("double") / col("parts")).alias("revenue_credit"),
            # Sum the undivided amounts to keep the yearly total exact, so rounding error cannot mask a total of 0.
            F.sum(when(col("place") == 0, col("revenue"))).alias("revenue_as_lead"),
        )
    )
    year_window = Window.partitionBy("year")
    shares = {
        "movie_share": col("movie_credit") / F.sum("movie_credit").over(year_window),
        "revenue_share": try_divide(
            "revenue_credit", F.sum("revenue_as_lead").over(year_window).cast("double")
        ),
    }
    return allocations.withColumns(shares).drop("revenue_as_lead")


def period_rollup(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Roll up summary metrics of clean movies per genre by year, decade and all time.

    Rows with a null genre are all-genre totals that count each movie once.
    """
    starts = {
        "year": col("year"),
        "decade": decade_of("year"),
        "all": lit(None).cast("int"),
    }
    periods = (
        struct(lit(grain).alias("period_type"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return (
        clean_movies(movies, ["genres", "revenue", "vote_average"], rules)
        .withColumn("genre", explode(array_append(tidy_items("genres"), None)))
        .groupBy("year", "genre")
        .agg(*partial_aggregates())
        .select("*", inline(array(*periods)))
        .groupBy("period_type", "period_start", "genre")
        .agg(*merge_partial_aggregates())
    )


def seasonality(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute release share and mean reported revenue relative to the genre mean, per genre and calendar month."""
    monthly = (
        explode_genres(get_eligible_movies(movies, ["genres", "revenue"], rules))
        .groupBy("genre", month("release_date").alias("release_month"))
        .agg(
            count("*").alias("movie_count"),
            F.sum(widen_to_decimal(reported("revenue"))).alias("revenue"),
            count(reported("revenue")).alias("earners"),
        )
    )
    window = Window.partitionBy("genre")
    month_mean = try_divide(col("revenue").cast("double"), "earners")
    genre_mean = try_divide(
        F.sum("revenue").over(window).cast("double"), F.sum("earners").over(window)
    )
    return monthly.select(
        "genre",
        "release_month",
        "movie_count",
        (col("movie_count") / F.sum("movie_count").over(window)).alias("release_share"),
        month_mean.alias("average_revenue"),
        try_divide(month_mean, genre_mean).alias("revenue_index"),
    )


def release_crowding(
    movies: DataFrame, days: int = 7, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ROI per genre for movies released in ``quiet``, ``usual`` and ``crowded`` weeks.

    A movie's competitors share its genre and are released within ``days`` days of it. Their release rate is compared
    with a baseline of six months on either side, so that catalog growth is not mistaken for crowding: below 75% of the
    baseline is quiet, above 125% is crowded. 1 January is excluded, as it is usually a placeholder for an unknown date.
    """
    eligible = get_eligible_movies(movies, ["genres", "budget", "revenue"], rules)
    roi = when(
        has_budget_and_revenue(),
        null_outside_range(return_on_investment(), rules.roi_range),
    )
    daily = (
        explode_genres(eligible.filter(dayofyear("release_date") > 1))
        .groupBy("genre", unix_date("release_date").alias("day"))
        .agg(
            count("*").alias("n"),
            F.sum(roi).alias("roi_sum"),
            count(roi).alias("roi_count"),
        )
    )

    def count_competitors(max_days: int) -> Column:
        return (
            F.sum("n").over(
                Window.partitionBy("genre")
                .orderBy("day")
                .rangeBetween(-max_days, max_days)
            )
            - 1
        )

    actual = col("rivals") * (2 * _HALF_YEAR + 1)
    baseline = col("around") * (2 * days + 1)
    crowding = (
        when(4 * actual < 3 * baseline, "quiet")
        .when(4 * actual > 5 * baseline, "crowded")
        .otherwise("usual")
    )
    return (
        daily.withColumns(
            {"rivals": count_competitors(days), "around": count_competitors(_HALF_YEAR)}
        )
        .groupBy("genre", crowding.alias("crowding"))
        .agg(
            F.sum("n").alias("movie_count"),
            (F.sum(col("rivals").cast("double") * col("n")) / F.sum("n")).alias(
                "average_rivals"
            ),
            F.sum("roi_count").alias("roi_count"),
            mean_return(),
        )
    )


def revenue_growth_sources(
    movies: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Decompose each genre's year-over-year change in reported revenue into three additive effects.

    The effects are attributed in order: number of releases, share of releases reporting revenue, and revenue per
    reporting movie. A trend year is included only if both it and the previous year have reported revenue.
    """
    yearly = (
        explode_genres(get_eligible_movies(movies, ["genres", "revenue"], rules))
        .groupBy("genre", "year")
        .agg(
            count("*").alias("movies"),
            count(reported("revenue")).alias("earners"),
            F.sum("revenue").alias("sum"),
        )
        .filter(col("earners") > 0)
    )
    prev_year = lag(struct("year", "movies", "earners", "sum")).over(
        Window.partitionBy("genre").orderBy("year")
    )
    volume_growth = (col("movies") - col("last.movies")) / col("last.movies")
    expected_reporting_count = (
        col("last.earners").cast("double") * col("movies") / col("last.movies")
    )
    mean_revenue = col("sum") / col("earners")
    prev_mean_revenue = col("last.sum") / col("last.earners")
    return (
        yearly.withColumn("last", prev_year)
        .filter(
            (col("last.year") == col("year") - 1)
            & (col("year") >= rules.first_trend_year)
        )
        .select(
            "year",
            "genre",
            (col("sum") - col("last.sum")).alias("revenue_change"),
            (volume_growth * col("last.sum")).alias("volume_effect"),
            ((col("earners") - expected_reporting_count) * prev_mean_revenue).alias(
                "reporting_effect"
            ),
            (col("earners") * (mean_revenue - prev_mean_revenue)).alias(
                "earnings_effect"
            ),
        )
    )
