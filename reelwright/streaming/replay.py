"""Replay existing data through a streaming job, for example for a backfill or a restart test.

Jobs in this package return a ``DataStreamWriter``. Start it with any trigger to keep it running, or pass it to
:func:`drain` to process the available data and stop.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, unix_micros, xxhash64
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from reelwright.session import limit_listing_parallelism
from reelwright.sources.scratch import new_folder


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that includes old files. By default, Spark skips files a week older than the newest."""
    limit_listing_parallelism(spark)
    return spark.readStream.option("maxFileAge", "36500d")


def drain(writer: DataStreamWriter) -> None:
    """Resume a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    batches: Iterable[DataFrame],
    build_writer: Callable[[DataFrame], DataStreamWriter],
    columns: Sequence[str] = ("*",),
) -> None:
    """Append each batch's ``columns`` to a Parquet source, running the streaming query to completion after each."""
    source_dir = None
    for batch_df in batches:
        spark = batch_df.sparkSession
        selected_df = batch_df.select(*columns)
        source_dir = source_dir or new_folder(spark, "feed")
        selected_df.write.mode("append").parquet(source_dir)
        drain(
            build_writer(
                file_stream(spark).schema(selected_df.schema).parquet(source_dir)
            )
        )


def split_into_batches(df: DataFrame) -> list[DataFrame]:
    """Split rows by hash into two roughly equal batches, for data with no arrival order."""
    return _split(df, xxhash64(*df.columns) < 0)


def split_by_arrival(updates: DataFrame) -> list[DataFrame]:
    """Split updates into two batches at the approximate median ``received_at``, earlier batch first."""
    received_micros = unix_micros("received_at")
    return _split(
        updates,
        received_micros
        <= (updates.agg(percentile_approx(received_micros, 0.5)).first()[0] or 0),
    )


def _split(df: DataFrame, in_first_batch: Column) -> list[DataFrame]:
    return [df.filter(in_first_batch), df.filter(~in_first_batch)]
