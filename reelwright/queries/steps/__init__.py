"""Individual steps of the ingest and analysis jobs, for tracing the lineage of a published metric."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count_if, size, struct
from pyspark.sql.types import BooleanType, DataType, DateType, DoubleType, LongType

from reelwright.functions import lists
from reelwright.jobs import ingest, publishing
from reelwright.operators import imputation, outliers, statistics
from reelwright.operators.conform import conform_to_schema, require_non_null
from reelwright.plans import cleaning, summaries
from reelwright.rules import DEFAULT_RULES
from reelwright.schema import MOVIE_COLUMNS, MOVIE_SCHEMA, MOVIE_TABLE
from reelwright.sources.extracts import parse_records
from reelwright.sources.scratch import new_folder
from reelwright.sources.tables import read_table, table_path
from reelwright.sources.warehouse import Warehouse

_FILLED = DEFAULT_RULES.filled
_SCREENED = DEFAULT_RULES.screened


def _select_raw_and_typed(
    spark: SparkSession, data_dir: str, data_type: DataType
) -> DataFrame:
    columns = [field.name for field in MOVIE_SCHEMA if field.dataType == data_type]
    raw_df = read_table(spark, data_dir, "movie_extract").withColumns(
        {f"raw_{name}": col(name) for name in columns}
    )
    return ingest.cast_movie_columns(raw_df).select(
        *(column for name in columns for column in (f"raw_{name}", name))
    )


def coerce_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived CSV files into typed rows. The undeclared ``file_name`` column passes through unchanged."""
    return ingest.cast_movie_columns(
        parse_records(read_table(spark, data_dir, "extract_files"), MOVIE_COLUMNS)
    )


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cast values of each integer column."""
    return _select_raw_and_typed(spark, data_dir, LongType())


def coerce_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cast values of the rating and popularity columns."""
    return _select_raw_and_typed(spark, data_dir, DoubleType())


def coerce_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cast values of each boolean column."""
    return _select_raw_and_typed(spark, data_dir, BooleanType())


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cast values of the release date column."""
    return _select_raw_and_typed(spark, data_dir, DateType())


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the snapshot to the declared schema, failing if any id is null."""
    movies_df = conform_to_schema(
        read_table(spark, data_dir, "movie_snapshot"), MOVIE_SCHEMA
    )
    require_non_null(movies_df, MOVIE_SCHEMA)
    return movies_df


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw records, write them as a Parquet snapshot and read them back."""
    snapshot_path = new_folder(spark, "snapshot")
    ingest.publish_snapshot(
        ingest.cast_movie_columns(read_table(spark, data_dir, "movie_extract")),
        snapshot_path,
    )
    return spark.read.parquet(snapshot_path)


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an existing snapshot with the typed extract and read back the result."""
    snapshot_path = new_folder(spark, "snapshot")
    ingest.publish_snapshot(
        read_table(spark, data_dir, "movie_snapshot"), snapshot_path
    )
    ingest.publish_snapshot(
        ingest.cast_movie_columns(read_table(spark, data_dir, "movie_extract")),
        snapshot_path,
    )
    return spark.read.parquet(snapshot_path)


def ensure_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot into a new database and list its tables with their row counts."""
    warehouse = Warehouse.temporary(spark)
    warehouse.ensure_database()
    ingest.append_movies(warehouse, read_table(spark, data_dir, "movie_snapshot"))
    table_names = [
        table.name
        for table in spark.catalog.listTables(warehouse.database)
        if not table.isTemporary
    ]
    row_counts = [(name, warehouse.read(name).count()) for name in table_names]
    return spark.createDataFrame(row_counts, "table_name string, row_count long")


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the movie table, load the snapshot and rerun the idempotent table creation, which preserves its rows."""
    warehouse = Warehouse.temporary(spark)
    ingest.append_movies(warehouse, read_table(spark, data_dir, "movie_snapshot"))
    warehouse.ensure_table(MOVIE_TABLE, MOVIE_SCHEMA)
    return warehouse.read(MOVIE_TABLE)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie table after appending the typed extract and then the snapshot."""
    warehouse = Warehouse.temporary(spark)
    ingest.append_movies(
        warehouse,
        ingest.cast_movie_columns(read_table(spark, data_dir, "movie_extract")),
    )
    ingest.append_movies(warehouse, read_table(spark, data_dir, "movie_snapshot"))
    return warehouse.read(MOVIE_TABLE)


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot and return the reported counts of rows read and rows loaded."""
    report = ingest.load_snapshot(
        Warehouse.temporary(spark), table_path(data_dir, "movie_snapshot")
    )
    return spark.createDataFrame([astuple(report)], "rows_read long, rows_loaded long")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie table through the catalog."""
    warehouse = Warehouse.temporary(spark)
    warehouse.ensure_table(
        MOVIE_TABLE, MOVIE_SCHEMA, location=table_path(data_dir, "movie")
    )
    return warehouse.read(MOVIE_TABLE)


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the movie table's genre summary, overwrite it with the snapshot's, and read it back."""
    warehouse = Warehouse.temporary(spark)
    for source_table in ("movie", "movie_snapshot"):
        movies_df = conform_to_schema(
            read_table(spark, data_dir, source_table), MOVIE_SCHEMA
        )
        publishing.publish_summary(warehouse, movies_df, "genre_distribution")
    return warehouse.read("genre_distribution")


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate movies by id and return the columns used in the analysis."""
    return cleaning.deduplicate_movies(
        read_table(spark, data_dir, "movie"), ["release_date", "genres", *_FILLED]
    )


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated movies with their release year."""
    return cleaning.deduplicate_with_year(read_table(spark, data_dir, "movie"))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated movies that have both a release date and genres."""
    return release_year(spark, data_dir).filter(cleaning.is_complete())


def year_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, deduplicated movies released in or before 2023."""
    return cleaning.get_eligible_movies(read_table(spark, data_dir, "movie"))


def zero_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures of eligible movies, with zeros replaced by null."""
    eligible_df = cleaning.get_eligible_movies(
        read_table(spark, data_dir, "movie"), _FILLED
    )
    return imputation.zero_to_null(eligible_df, _FILLED).select("id", *_FILLED)


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's imputation value: the mean of its non-null values, cast to the column's type."""
    return imputation.column_means(zero_to_null(spark, data_dir), _FILLED)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures of eligible movies after mean imputation."""
    return imputation.impute(zero_to_null(spark, data_dir), _FILLED)


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post-imputation mean and sample standard deviation of each measure checked for outliers."""
    return statistics.unpivot_summary(
        statistics.column_moments(impute_mean(spark, data_dir), _SCREENED)
    )


def sigma_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lower and upper bounds of each measure checked for outliers."""
    low, high = outliers.sigma_bounds(struct("mean", "stddev"), DEFAULT_RULES.sigmas)
    return column_moments(spark, data_dir).select(
        "measure", low.alias("lower_bound"), high.alias("upper_bound")
    )


def sigma_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed measures of the movies that are within all outlier bounds."""
    return outliers.drop_outliers(
        impute_mean(spark, data_dir), _SCREENED, DEFAULT_RULES.sigmas
    )


def normalize_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible movie's original and normalized genre list."""
    return year_cutoff(spark, data_dir).select(
        "id", "genres", lists.normalize_tags("genres").alias("normalized")
    )


def split_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each eligible movie's genre list and return the pipe-delimited tokens and their count."""
    tags = lists.split_tags("genres")
    joined_tags = array_join(tags, "|").alias("tags")
    return year_cutoff(spark, data_dir).select(
        "id", joined_tags, size(tags).alias("tag_count")
    )


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per eligible movie and genre token, including outliers."""
    return cleaning.explode_tags(year_cutoff(spark, data_dir)).select(
        "id", "year", "token_no", "genre"
    )


def roi_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return on investment (ROI) for each clean movie and genre, before range filtering."""
    return summaries.tagged_returns(read_table(spark, data_dir, "movie"))


def roi_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ROI values below, within and above the plausible range for each genre."""
    roi, (low, high) = col("ROI"), DEFAULT_RULES.roi_range
    conditions = {
        "below_count": roi < low,
        "kept_count": roi.between(low, high),
        "above_count": roi > high,
    }
    by_genre = roi_projection(spark, data_dir).groupBy("genre")
    return by_genre.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )


def trend_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly totals within the trend's year range, without publishing them."""
    return summaries.tag_trend(
        summaries.yearly_totals(read_table(spark, data_dir, "movie"))
    )
