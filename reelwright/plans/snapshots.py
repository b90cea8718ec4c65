"""Compare a newly published snapshot with the warehouse table before loading it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    equal_null,
    struct,
    try_divide,
    try_subtract,
    when,
)

from reelwright.functions.lists import matching_condition_names
from reelwright.operators.conform import conform_to_schema
from reelwright.operators.distributions import distribution_shift
from reelwright.operators.imputation import zero_to_null
from reelwright.plans.cleaning import (
    clean_deduplicated_movies,
    get_tiebreak_columns,
    deduplicate_movies,
)
from reelwright.plans.summaries import (
    SUMMARY_MEASURES,
    merge_partial_aggregates,
    mean_return,
    yearly_totals_of_clean,
)
from reelwright.rules import DEFAULT_RULES, Rules
from reelwright.schema import MEASURES, MOVIE_COLUMNS, MOVIE_SCHEMA
from reelwright.sources.scratch import materialize

_ATTRIBUTES = tuple(name for name in MOVIE_COLUMNS if name != "id")


def conform_and_deduplicate(
    df: DataFrame, columns: Sequence[str] = _ATTRIBUTES
) -> DataFrame:
    """Conform a table or snapshot to the movie schema and deduplicate it by id."""
    return deduplicate_movies(conform_to_schema(df, MOVIE_SCHEMA), columns)


def diff_snapshot(movies: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the ids added, removed or changed in the snapshot.

    Deduplication leaves both sides already partitioned by the join key.
    """
    old = conform_and_deduplicate(movies).select(
        "id", struct(*_ATTRIBUTES).alias("old")
    )
    new = conform_and_deduplicate(snapshot).select(
        "id", struct(*_ATTRIBUTES).alias("new")
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    changed = matching_condition_names(
        {name: ~equal_null(f"old.{name}", f"new.{name}") for name in _ATTRIBUTES}
    )
    return (
        old.join(new, "id", "full")
        .filter(~equal_null("old", "new"))
        .select(
            "id",
            change_type.alias("change_type"),
            when(change_type == "changed", array_join(changed, ",")).alias(
                "changed_columns"
            ),
            try_subtract("new.vote_count", "old.vote_count").alias("vote_change"),
        )
    )


def snapshot_drift(movies: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compute the distribution drift of each measure between the table and the snapshot, ignoring nulls and zeros."""
    old, new = (
        zero_to_null(conform_and_deduplicate(df, MEASURES), MEASURES)
        for df in (movies, snapshot)
    )
    return distribution_shift(old, new, MEASURES)


def summary_impact(
    movies: DataFrame, snapshot: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each tag's current published metrics with their values after loading the snapshot.

    The table is scanned once: deduplicating the snapshot against the already deduplicated rows gives the same result
    as deduplicating it against the full table.
    """
    columns = get_tiebreak_columns(
        ["release_date", rules.tag_column, *SUMMARY_MEASURES, *rules.screened]
    )
    old = materialize(deduplicate_movies(movies, columns))
    new = deduplicate_movies(
        old.union(conform_to_schema(snapshot, MOVIE_SCHEMA).select(*old.columns)),
        columns,
    )

    def get_metrics(deduplicated: DataFrame, value_column: str) -> DataFrame:
        totals = yearly_totals_of_clean(
            clean_deduplicated_movies(deduplicated, rules), rules
        )
        per_tag = totals.groupBy(rules.tag_name).agg(
            *merge_partial_aggregates(), mean_return()
        )
        return per_tag.unpivot(rules.tag_name, None, "figure", value_column)

    compared = get_metrics(old, "old_value").join(
        get_metrics(new, "new_value"), [rules.tag_name, "figure"], "full"
    )
    relative_change = try_divide(
        col("new_value") - col("old_value"), F.abs("old_value")
    )
    return compared.withColumn("relative_change", relative_change)
