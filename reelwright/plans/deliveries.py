"""Upstream delivery metrics: churn between daily extracts and latency of the update feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    element_at,
    equal_null,
    inline,
    lag,
    lead,
    lit,
    struct,
    sum_distinct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

from reelwright.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from reelwright.functions.measures import sum_or_zero, widen_to_decimal
from reelwright.operators.ordered import SlicedWindow
from reelwright.operators.statistics import group_by_with_empty_groups
from reelwright.schema import MOVIE_COLUMNS, UPDATE_ORDER

_CHANGE_TYPES = ("added", "changed", "unchanged", "dropped")


def daily_churn(records: DataFrame, days: Sequence[date]) -> DataFrame:
    """Count added, changed, unchanged and dropped ids for each of ``days``, relative to the previous extract.

    ``records`` contains typed movie rows with an ``extract_date``. An id is changed if its set of distinct records
    differs. Only a 64-bit hash of each record is shuffled, and each id's window partition has one row per day.
    """
    calendar = lit(sorted(days)).cast("array<date>")
    record_hash = widen_to_decimal(xxhash64(to_json(struct(*MOVIE_COLUMNS))))
    snapshots = records.groupBy(
        "id", array_position(calendar, col("extract_date")).alias("day")
    ).agg(count("*").alias("records"), sum_distinct(record_hash).alias("content"))

    day = col("day")
    id_window = Window.partitionBy("id").orderBy("day")
    change_type = (
        when(~equal_null(lag(day).over(id_window), day - 1), "added")
        .when(lag("content").over(id_window) != col("content"), "changed")
        .otherwise("unchanged")
    )
    event = struct(day, change_type.alias("fate"), "records")
    drop_event = struct(
        (day + 1).alias("day"), lit("dropped").alias("fate"), lit(0).alias("records")
    )
    is_dropped = ~equal_null(lead(day).over(id_window), day + 1)
    events = snapshots.withColumn(
        "fates", array(event, when(is_dropped, drop_event))
    ).select(inline("fates"))

    dated = events.filter(day <= len(days)).withColumn(
        "extract_date", element_at(calendar, day.cast("int"))
    )
    return group_by_with_empty_groups(dated, "extract_date", days).agg(
        sum_or_zero("records").alias("record_count"),
        *(count_if(col("fate") == name).alias(f"{name}_ids") for name in _CHANGE_TYPES),
    )


def feed_health(updates: DataFrame) -> DataFrame:
    """Count updates, redeliveries, late arrivals and stale updates per UTC arrival date.

    An update is stale if it arrives after a newer update for the same movie. These are the out-of-order updates that
    would overwrite newer data if a consumer applied the feed in arrival order.
    """
    window = SlicedWindow(["id"], ["received_at", "stamp"], many_groups=True)
    delivery_counts = updates.groupBy(
        "id", "received_at", struct(*UPDATE_ORDER).alias("stamp")
    ).count()
    delay_micros = unix_micros("received_at") - unix_micros("stamp.updated_at")
    return (
        window.running_maxima(window.slice(delivery_counts), ["stamp"])
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(
            count("*").alias("update_count"),
            F.sum(col("count") - 1).alias("redelivery_count"),
            count_if(delay_micros > MICROS_PER_HOUR).alias("over_hour_count"),
            count_if(delay_micros > MICROS_PER_DAY).alias("over_day_count"),
            count_if(col("stamp_before") > col("stamp")).alias("stale_count"),
            (F.max(delay_micros) / MICROS_PER_HOUR).alias("max_delay_hours"),
        )
    )
