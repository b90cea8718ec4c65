"""Batch processing of catalog changes from new snapshots and the change feed."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.jobs import updates
from reelwright.jobs.star_schema import StarSchema
from reelwright.plans import deliveries, history, snapshots
from reelwright.sources.scratch import new_folder
from reelwright.sources.tables import read_table
from reelwright.sources.warehouse import Warehouse


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies added, removed or changed in the new snapshot relative to the movie table.

    Both sides are deduplicated first. For a ``changed`` movie, ``changed_columns`` lists the columns that differ and
    ``vote_change`` is the change in vote count.
    """
    snapshot = read_table(spark, data_dir, "movie_snapshot")
    return snapshots.diff_snapshot(read_table(spark, data_dir, "movie"), snapshot)


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's distribution drift between the movie table and the new snapshot.

    One row per measure, based on reported values after deduplicating both sides. ``ks_distance`` is the exact
    Kolmogorov-Smirnov distance, ranging from 0 (identical distributions) to 1.
    """
    snapshot = read_table(spark, data_dir, "movie_snapshot")
    return snapshots.snapshot_drift(read_table(spark, data_dir, "movie"), snapshot)


def upsert_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new snapshot into a stored table with one row per movie, instead of appending another full copy.

    The deduplicated snapshot row overwrites the entire stored row, even if it has fewer votes. Movies missing from the
    snapshot are retained.
    """
    table = updates.MergedSnapshots(spark, new_folder(spark, "movies"))
    table.merge(read_table(spark, data_dir, "movie"))
    table.merge(read_table(spark, data_dir, "movie_snapshot"))
    return table.read()


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movie, dimension and bridge tables, refresh them from the snapshot, and return them joined.

    Each ``dimension`` is one of the four list columns, and new members are assigned surrogate keys in alphabetical
    order. One row per member and movie; a member with no remaining movies keeps its key and has one row with null
    movie columns.
    """
    star = StarSchema(Warehouse.temporary(spark))
    star.refresh(read_table(spark, data_dir, "movie"))
    star.refresh(read_table(spark, data_dir, "movie_snapshot"))
    return star.read().select(
        "dimension", "member_key", "member", "id", "release_date", "revenue"
    )


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply weekly batches of updates and deletes to a stored table with one row per movie.

    The table is initialized from the deduplicated movies. The latest update by event time takes precedence, regardless
    of arrival order. ``updated_at`` is null for movies that were never updated.
    """
    catalog = updates.LiveCatalog(spark, new_folder(spark, "movies"))
    catalog.start_from(read_table(spark, data_dir, "movie"))
    for batch in updates.weekly_batches(read_table(spark, data_dir, "movie_updates")):
        catalog.apply(batch)
    return catalog.read().drop("update_id")


def incremental_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain a stored year-by-genre summary from weekly batches of updates.

    One row per trend year and genre in the final catalog state. Imputation and outlier filtering are skipped, because
    either would make every row depend on all the others.
    """
    trend = updates.LiveGenreTrend(spark, new_folder(spark, "trend"))
    trend.start_from(read_table(spark, data_dir, "movie"))
    feed = read_table(spark, data_dir, "movie_updates").select(
        "received_at", *trend.input_columns
    )
    for batch in updates.weekly_batches(feed):
        trend.apply(batch)
    return trend.read()


def movie_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of each movie's release date, genres, budget and revenue.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), the time of the next change or
    delete. ``valid_to`` is null for current versions. Updates that change no tracked column create no new version.
    """
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(
        "movie_history",
        history.movie_history(read_table(spark, data_dir, "movie_updates")),
    )
    return warehouse.read("movie_history")


def genre_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time totals per genre as of the end of each day.

    One row per genre and UTC day on which an update was made. All movies in the catalog are included, with or without
    a release date, and late-arriving updates take effect from their event time.
    """
    feed = read_table(spark, data_dir, "movie_updates")
    return history.daily_genre_totals(read_table(spark, data_dir, "movie"), feed)


def snapshot_summary_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each published genre metric would change if the new snapshot were loaded.

    One row per tag and metric (``figure``). Genres with no changes in the snapshot can also be affected, through the
    imputed values and outlier bounds.
    """
    snapshot = read_table(spark, data_dir, "movie_snapshot")
    return snapshots.summary_impact(read_table(spark, data_dir, "movie"), snapshot)


def reverted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits and deletes reverted by the movie's next change, which may indicate vandalism or edit wars.

    One row per delete or change to release date, genres, budget or revenue, in effect from ``made_at`` to
    ``undone_at``.
    """
    return history.reverted_edits(read_table(spark, data_dir, "movie_updates"))


def update_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late and out-of-order updates per day.

    One row per UTC arrival date. An update is out of order if it arrives after a newer one for the same movie. The
    delays show how long a day's metrics take to stabilize.
    """
    return deliveries.feed_health(read_table(spark, data_dir, "movie_updates"))
