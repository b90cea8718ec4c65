"""Historical catalog state, reconstructed from the update feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    equal_null,
    explode,
    inline,
    lag,
    lit,
    struct,
    when,
)

from reelwright.functions.dates import utc_date
from reelwright.functions.lists import matching_condition_names
from reelwright.operators.dedup import deduplicate_by_max
from reelwright.operators.ordered import SlicedWindow
from reelwright.plans.cleaning import explode_genres, deduplicate_movies
from reelwright.schema import UPDATE_ORDER
from reelwright.sources.scratch import materialize

TRACKED_COLUMNS = ("release_date", "genres", "budget", "revenue")


def _detect_changes(
    updates: DataFrame, columns: Sequence[str]
) -> tuple[SlicedWindow, DataFrame]:
    """Return a per-movie window and the updates whose tracked ``values`` differ from the ``previous`` ones.

    A null struct means the movie is not in the catalog. The window is sliced to handle skew, because one frequently
    updated movie can account for much of the feed.
    """
    window = SlicedWindow(["id"], ["updated_at"], many_groups=True)
    values = when(~col("is_removed"), struct(*columns)).alias("values")
    states = deduplicate_by_max(
        updates.select("id", *UPDATE_ORDER, values), ["id", "updated_at"], ["update_id"]
    )
    with_previous = window.lag(
        window.slice(states.drop("update_id")), "values", "previous"
    )
    return window, materialize(with_previous.filter(~equal_null("values", "previous")))


def movie_history(
    updates: DataFrame, columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history of ``columns``, with one row per movie version from ``valid_from`` to ``valid_to``.

    A removal closes the current version without opening a new one.
    """
    window, changes = _detect_changes(updates, columns)
    changes = changes.withColumn("opened", col("values").isNotNull().cast("int"))
    periods = window.running_totals(
        window.lead(changes, "updated_at", "valid_to"), ["opened"]
    )
    return periods.filter(col("opened") == 1).select(
        "id",
        (col("opened_before") + 1).cast("int").alias("version_no"),
        col("updated_at").alias("valid_from"),
        "valid_to",
        "values.*",
    )


def reverted_edits(
    updates: DataFrame, columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Find edits and removals exactly reverted by the movie's next change, which can indicate vandalism or edit wars.

    ``changed_columns`` lists the columns the edit modified, and is null for a removal.
    """
    window, changes = _detect_changes(updates, columns)
    with_next = window.lead(
        changes.withColumn("change", struct("updated_at", "values")), "change", "next"
    )
    changed = matching_condition_names(
        {name: ~equal_null(f"values.{name}", f"previous.{name}") for name in columns}
    )
    return with_next.filter(col("next.values") == col("previous")).select(
        "id",
        col("updated_at").alias("made_at"),
        col("next.updated_at").alias("undone_at"),
        col("values").isNull().alias("was_removal"),
        when(col("values").isNotNull(), array_join(changed, ",")).alias(
            "changed_columns"
        ),
    )


def daily_genre_totals(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each genre's movie count, votes and revenue as of the end of every UTC day with an update.

    Totals are running sums of signed deltas, which avoids rebuilding the catalog for each day. A movie's state is added
    to its genres on its start date and subtracted on its end date. A movie has at most one state per day.
    """
    columns = ["genres", "vote_count", "revenue"]
    dated = updates.withColumn("as_of_date", utc_date("updated_at"))
    masked = dated.withColumn("genres", when(~col("is_removed"), col("genres")))
    daily_latest = deduplicate_by_max(
        masked.select("id", "as_of_date", *UPDATE_ORDER, *columns), ["id", "as_of_date"]
    )
    # The initial snapshot has a null date, so it sorts before all updates.
    states = daily_latest.drop(*UPDATE_ORDER).unionByName(
        deduplicate_movies(movies, columns), allowMissingColumns=True
    )
    previous = lag(struct(*columns, lit(-1).alias("sign"))).over(
        Window.partitionBy("id").orderBy("as_of_date")
    )
    signed_states = states.withColumn("previous", previous).select(
        "as_of_date", inline(array(struct(*columns, lit(1).alias("sign")), "previous"))
    )

    sign = col("sign")
    metrics = {
        "movie_count": sign,
        "total_votes": sign * col("vote_count"),
        "total_revenue": sign * col("revenue"),
    }
    sums = (F.sum(expr).alias(name) for name, expr in metrics.items())
    deltas = materialize(
        explode_genres(signed_states).groupBy("genre", "as_of_date").agg(*sums)
    )
    day = explode(dated.agg(collect_set("as_of_date")).scalar()).alias("as_of_date")
    date_spine = (
        deltas.select("genre")
        .distinct()
        .select("genre", day, lit(True).alias("is_shown"))
    )
    cumulative_window = Window.partitionBy("genre").orderBy("as_of_date")
    return (
        date_spine.unionByName(deltas, allowMissingColumns=True)
        .withColumns(
            {
                name: coalesce(F.sum(name).over(cumulative_window), lit(0))
                for name in metrics
            }
        )
        .filter(col("is_shown") & (col("movie_count") > 0))
        .select("as_of_date", "genre", *metrics)
    )
