"""Column expressions for text spans: arrays of zero-based, half-open ``(start, end)`` intervals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    get,
    length,
    lit,
    sort_array,
    struct,
    zip_with,
)

from reelwright.functions.planning import let


def span(start: Column, end: Column) -> Column:
    """Build a ``(start, end)`` span struct."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in order. Null input produces an empty array.

    Starts and ends are sorted independently, and a merged span ends wherever the next start exceeds the current end.
    """

    def merge_intervals(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return coalesce(let(bounds, merge_intervals), array())


def total_span_length(merged_spans: Column) -> Column:
    """Return the total length of the merged spans."""
    return aggregate(
        merged_spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def parts_outside_spans(value: Column, merged_spans: Column) -> Column:
    """Return the possibly empty parts of a string or binary value before, between and after the merged spans."""

    def extract_parts(args: Column) -> Column:
        full_value = args["whole"]
        starts = args["runs"]["start"]
        ends = args["runs"]["end"]
        return zip_with(
            array_prepend(ends, 0),
            array_append(starts, length(full_value)),
            lambda start, end: full_value.substr(start + 1, end - start),
        )

    return let(struct(value.alias("whole"), merged_spans.alias("runs")), extract_parts)
