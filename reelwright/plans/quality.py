"""Data quality reports on raw data, loaded data and the effects of cleaning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_join,
    avg,
    coalesce,
    col,
    count_if,
    dense_rank,
    explode,
    inline,
    length,
    lit,
    map_from_arrays,
    size,
    spark_partition_id,
    struct,
    trim,
    try_element_at,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
)

from reelwright.functions.coercion import has_fraction, is_missing, parse_as
from reelwright.functions.lists import matching_condition_names, split_tags
from reelwright.functions.measures import (
    return_on_investment,
    sum_or_zero,
    has_multiple_values,
    null_outside_range,
)
from reelwright.operators.conform import non_string_fields
from reelwright.operators.imputation import zero_to_null
from reelwright.operators.outliers import is_outlier, sigma_bounds
from reelwright.operators.skew import split_hot_keys
from reelwright.operators.statistics import (
    group_by_with_empty_groups,
    mean_filled_moments,
    unpivot_summary,
    with_summary,
)
from reelwright.plans import cleaning
from reelwright.plans.cleaning import STATISTICS, is_complete, is_eligible, is_inlier
from reelwright.plans.summaries import SUMMARY_MEASURES
from reelwright.rules import DEFAULT_RULES, Rules
from reelwright.schema import MEASURES, MOVIE_COLUMNS, MOVIE_SCHEMA

_COERCION_OUTCOMES = ("missing", "unreadable", "truncated", "zero", "kept")


def count_coercion_outcomes(raw: DataFrame) -> DataFrame:
    """Count missing, unreadable, truncated, zero and kept raw values per non-string column.

    Each value is counted under the first outcome that applies.
    """
    text = col("text")
    fields = non_string_fields(MOVIE_SCHEMA)

    def classify_outcome(data_type: DataType) -> Column:
        value = parse_as(text, data_type)
        outcome = when(is_missing(text), "missing").when(value.isNull(), "unreadable")
        if isinstance(data_type, LongType):
            outcome = outcome.when(has_fraction(text), "truncated")
        if isinstance(data_type, NumericType):
            outcome = outcome.when(value == 0, "zero")
        has_type = col("column_name").isin(
            [field.name for field in fields if field.dataType == data_type]
        )
        return when(has_type, outcome.otherwise("kept"))

    names = [field.name for field in fields]
    data_types = dict.fromkeys(field.dataType for field in fields)
    outcome_counts = (
        raw.unpivot([], names, "column_name", "text")
        .groupBy(
            "column_name", coalesce(*map(classify_outcome, data_types)).alias("outcome")
        )
        .count()
    )
    count_exprs = {
        f"{kind}_count": when(col("outcome") == kind, col("count"))
        for kind in _COERCION_OUTCOMES
    }
    return group_by_with_empty_groups(outcome_counts, "column_name", names).agg(
        *(sum_or_zero(n).alias(name) for name, n in count_exprs.items())
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts, min/max values and max length for all columns in one scan."""
    type_mapping = {
        StringType(): ("text", lambda value: value),
        LongType(): ("whole", lambda value: value),
        DoubleType(): ("real", lambda value: value),
        DateType(): ("code", unix_date),
        BooleanType(): ("code", lambda value: value.cast("int")),
    }
    value_columns = {"text": "string", "whole": "long", "real": "double", "code": "int"}
    null_columns = {
        name: lit(None).cast(data_type).alias(name)
        for name, data_type in value_columns.items()
    }

    def to_value_struct(field: StructField) -> Column:
        value_column, convert = type_mapping[field.dataType]
        struct_fields = null_columns | {
            value_column: convert(col(field.name)).alias(value_column)
        }
        return struct(lit(field.name).alias("column_name"), *struct_fields.values())

    # A zero-weight null row ensures every column gets an output row even when the input is empty.
    placeholder = df.sparkSession.range(1).select(lit(0).alias("_weight"))
    value_counts = (
        df.withColumn("_weight", lit(1))
        .unionByName(placeholder, allowMissingColumns=True)
        .select("_weight", inline(array(*map(to_value_struct, df.schema))))
        .groupBy("column_name", *value_columns)
        .agg(F.sum("_weight").alias("n"))
    )
    numeric_value = coalesce("real", col("whole").cast("double"))
    is_null = col("text").isNull() & numeric_value.isNull() & col("code").isNull()
    return value_counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        sum_or_zero(when(is_null, col("n"))).alias("null_count"),
        sum_or_zero(when((numeric_value == 0) | (trim("text") == ""), col("n"))).alias(
            "blank_count"
        ),
        count_if(~is_null).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        F.max(length("text")).alias("max_length"),
    )


def implausible_values(movies: DataFrame) -> DataFrame:
    """Count the loaded rows that violate each plausibility rule, per id."""
    violated_rules = matching_condition_names(
        {
            "negative_budget": col("budget") < 0,
            "negative_revenue": col("revenue") < 0,
            "negative_runtime": col("runtime") < 0,
            "rating_out_of_range": ~col("vote_average").between(0, 10),
            "rating_without_votes": (col("vote_average") != 0)
            & (col("vote_count") == 0),
        }
    )
    violations = movies.select("id", explode(violated_rules).alias("rule_name"))
    return violations.groupBy("id", "rule_name").agg(F.count("*").alias("row_count"))


def _is_mostly_duplicates(movies: DataFrame) -> bool:
    """Return whether pre-aggregating exact duplicates is estimated to shuffle less data than shuffling every row.

    That plan shuffles each partition's distinct rows, then a minimum and maximum per version. Versions are estimated
    from the measure columns, which are cheap to read. This only selects the query plan and does not affect results.
    """
    hashed = movies.select(
        xxhash64("id", *MEASURES).alias("version"), spark_partition_id().alias("task")
    )
    shuffle_cost = approx_count_distinct(
        xxhash64("version", "task")
    ) + 2 * approx_count_distinct("version")
    return hashed.agg(shuffle_cost < F.count("*")).first()[0]


def duplicate_conflicts(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report ids with conflicting duplicates, the columns that differ, and whether their eligibility differs.

    Full rows are shuffled once. Regular keys are partitioned by id, so one task counts and compares an id's versions.
    Hot keys are pre-aggregated and partitioned by all columns, so only partial aggregates are shuffled by id. If the
    table is mostly duplicates, all rows are handled that way, because pre-aggregation leaves little to shuffle.
    """
    value_columns = [name for name in MOVIE_COLUMNS if name != "id"]

    def has_conflict(name: str) -> Column:
        return has_multiple_values(name) | F.count(name).between(1, F.count("*") - 1)

    conflict_aggs = (
        array_join(
            matching_condition_names(
                {name: has_conflict(name) for name in value_columns}
            ),
            ",",
        ).alias("differing_columns"),
        has_multiple_values(is_eligible(rules)).alias("eligibility_differs"),
    )

    def aggregate_conflicts(df: DataFrame) -> DataFrame:
        versions = df.groupBy(*MOVIE_COLUMNS).agg(F.count("*").alias("copies"))
        counts = F.sum("copies").alias("row_count"), F.count("*").alias("version_count")
        return (
            versions.groupBy("id")
            .agg(*counts, *conflict_aggs)
            .filter(col("version_count") > 1)
        )

    if _is_mostly_duplicates(movies):
        return aggregate_conflicts(movies)
    regular_rows, hot_key_rows = split_hot_keys(movies.select(*MOVIE_COLUMNS), "id")
    id_window = Window.partitionBy("id")
    regular_conflicts = (
        regular_rows.withColumn(
            "version", dense_rank().over(id_window.orderBy(*value_columns))
        )
        .withColumn("version_count", F.max("version").over(id_window).cast("long"))
        .filter(col("version_count") > 1)
        .groupBy("id")
        .agg(
            F.count("*").alias("row_count"),
            F.max("version_count").alias("version_count"),
            *conflict_aggs,
        )
    )
    return regular_conflicts.unionByName(aggregate_conflicts(hot_key_rows))


def cleaning_statistics(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report each measure's mean imputation value, post-imputation moments, outlier bounds and outlier count."""
    eligible = zero_to_null(
        cleaning.get_eligible_movies(movies, rules.filled, rules), rules.filled
    )
    statistics = mean_filled_moments(eligible, rules.filled)

    def count_outliers(name: str) -> Column:
        column_stats = col(f"{STATISTICS}.{name}")
        return count_if(
            is_outlier(
                coalesce(name, column_stats["fill_value"]), column_stats, rules.sigmas
            )
        )

    count_map = map_from_arrays(
        lit(list(rules.screened)), array(*map(count_outliers, rules.screened))
    )
    outlier_counts = (
        with_summary(eligible, statistics, STATISTICS).agg(count_map).scalar()
    )
    is_screened = col("measure").isin(*rules.screened)
    lower_bound, upper_bound = sigma_bounds(struct("mean", "stddev"), rules.sigmas)
    return unpivot_summary(statistics).select(
        "measure",
        "known_count",
        "filled_count",
        "known_mean",
        col("fill_value").cast("double"),
        col("mean").alias("filled_mean"),
        col("stddev").alias("filled_stddev"),
        when(is_screened, lower_bound).alias("lower_bound"),
        when(is_screened, upper_bound).alias("upper_bound"),
        coalesce(try_element_at(outlier_counts, "measure"), lit(0)).alias(
            "outside_count"
        ),
    )


def cleaning_funnel(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the rows remaining after each stage of the analysis, in one pass over the deduplicated movies."""
    deduplicated = cleaning.deduplicate_with_year(
        movies, ["budget", "revenue", *rules.screened], rules
    )
    with_stats = cleaning.with_fill_statistics(deduplicated, rules)
    is_clean = is_eligible(rules) & is_inlier(rules)
    with_tag_count = with_stats.withColumn(
        "tag_count", when(is_clean, size(split_tags(rules.tag_column)))
    )

    def count_pairs_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("tag_count")))

    stages = {
        "deduplicated": F.count("*"),
        "complete": count_if(is_complete(rules)),
        f"up_to_{rules.latest_year}": count_if(is_eligible(rules)),
        "inliers": F.count("tag_count"),
        "pairs": sum_or_zero("tag_count"),
        "trend_pairs": count_pairs_where(col("year") >= rules.first_trend_year),
        "roi_pairs": count_pairs_where(
            return_on_investment().between(*rules.roi_range)
        ),
    }
    totals = with_tag_count.agg(
        *(count.alias(stage) for stage, count in stages.items())
    )
    totals = totals.select(movies.agg(F.count("*")).scalar().alias("loaded"), "*")
    stage_rows = (
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            col(stage).alias("row_count"),
        )
        for stage_no, stage in enumerate(totals.columns, start=1)
    )
    return totals.select(inline(array(*stage_rows)))


def rejected_movies(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each id rejected during cleaning, with the first ``reason`` that applies."""
    with_stats = cleaning.with_fill_statistics(
        cleaning.deduplicate_with_year(movies, rules.screened, rules), rules
    )
    reason = (
        when(col("release_date").isNull(), "no_release_date")
        .when(col(rules.tag_column).isNull(), f"no_{rules.tag_column}")
        .when(col("year") > rules.latest_year, f"after_{rules.latest_year}")
    )
    for name in rules.screened:
        reason = reason.when(
            is_outlier(col(name), col(f"{STATISTICS}.{name}"), rules.sigmas),
            f"{name}_outlier",
        )
    return with_stats.select("id", reason.alias("reason")).filter(
        col("reason").isNotNull()
    )


def imputation_impact(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare each tag's published metrics with the same metrics computed without imputed values."""
    cleaned = cleaning.impute_movies(movies, SUMMARY_MEASURES, rules).filter(
        is_inlier(rules)
    )

    def count_imputed(name: str) -> Column:
        return count_if(col(f"reported.{name}").isNull())

    reported_roi = return_on_investment("reported.revenue", "reported.budget")
    return (
        cleaning.explode_tags(cleaned, rules)
        .groupBy(rules.tag_name)
        .agg(
            F.count("*").alias("movie_count"),
            count_imputed("budget").alias("filled_budgets"),
            count_imputed("revenue").alias("filled_revenues"),
            count_imputed("vote_average").alias("filled_ratings"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("reported.revenue").alias("reported_revenue"),
            avg("vote_average").alias("average_rating"),
            avg("reported.vote_average").alias("reported_rating"),
            avg(null_outside_range(return_on_investment(), rules.roi_range)).alias(
                "average_ROI"
            ),
            avg(null_outside_range(reported_roi, rules.roi_range)).alias(
                "reported_ROI"
            ),
        )
    )
