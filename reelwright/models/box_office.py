"""Predict movie revenue and profitability."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    get,
    lit,
    log,
    month,
    signum,
    when,
)

from reelwright.functions.lists import tidy_items
from reelwright.models.features import (
    FIRST_TEST_YEAR,
    clipped,
    log_scale,
    terms,
    with_features,
)
from reelwright.operators.joins import attach
from reelwright.plans.cleaning import get_eligible_movies
from reelwright.plans.finance import get_movies_with_financials
from reelwright.rules import DEFAULT_RULES, Rules
from reelwright.schema import MEASURES
from reelwright.sources.scratch import store

# Shrink each category toward the mean with this pseudo-count of movies, limiting the influence of rare categories.
_PRIOR_MOVIES = 5
# Budgets below this are treated as data entry errors.
_MIN_PLAUSIBLE_BUDGET = 1_000
# For training, the revenue-to-budget ratio is clipped between this value and its reciprocal.
_EXTREME_MULTIPLE = 20
# Scale parameter of a logistic distribution with a standard deviation of 1.
_LOGISTIC_SCALE = 0.5513


def _budget_features() -> list[Column]:
    has_budget = (
        clipped("budget", 0, _MIN_PLAUSIBLE_BUDGET) == _MIN_PLAUSIBLE_BUDGET
    ).cast("double")
    return [has_budget, has_budget * (log_scale("budget") - log(lit(1e6)))]


def _fit_ridge(df: DataFrame, train_count: int) -> LinearRegressionModel:
    """Fit a ridge regression on the ``train_count`` labelled rows in one pass, using the normal equations."""
    regression = LinearRegression(
        regParam=_PRIOR_MOVIES / train_count, standardization=False, solver="normal"
    )
    return regression.fit(df.filter(col("label").isNotNull()))


def predict_revenue(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Predict each eligible movie's revenue with a ridge regression of log revenue, fitted in one pass.

    ``role`` is ``train`` or ``test``, split by release year, for movies with positive revenue; otherwise ``unknown``.
    Audience features are more predictive when the budget is missing, so each has an interaction term for that case.
    """
    split_role = when(col("year") < FIRST_TEST_YEAR, "train").otherwise("test")
    label = when(col("role") == "train", log("revenue"))
    prepared = store(
        get_eligible_movies(movies, ["genres", *MEASURES], rules).withColumns(
            {
                "role": when(col("revenue") > 0, split_role).otherwise("unknown"),
                "genres": tidy_items("genres"),
            }
        ),
        size=count(label),
        lowest=F.min(label),
        highest=F.max(label),
    )
    train_stats = prepared.metrics
    if not train_stats["size"]:
        return prepared.rows.select(
            "id", "role", "revenue", lit(1.0).alias("predicted_revenue")
        )

    has_budget, log_budget = _budget_features()
    audience_features = [
        *(log_scale(name) for name in ("vote_count", "popularity", "runtime")),
        *(signum(log_scale(name)) for name in ("vote_count", "runtime")),
        clipped("vote_average", 0, 10),
        (clipped("year", 1900, 2100) - 2000) / 20,
    ]
    numeric_features = [
        has_budget,
        log_budget,
        *audience_features,
        *(has_budget * feature for feature in audience_features),
    ]
    features_df = with_features(
        prepared.rows, numeric_features, [terms("genre", col("genres"))], slots=256
    )
    model = _fit_ridge(features_df.withColumn("label", label), train_stats["size"])
    predicted_revenue = exp(
        clipped("prediction", train_stats["lowest"], train_stats["highest"])
    )
    return model.transform(features_df).select(
        "id", "role", "revenue", predicted_revenue.alias("predicted_revenue")
    )


def predict_profitability(movies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Predict the probability that revenue exceeds budget for each movie with financials, from pre-release features.

    Regresses log(revenue / budget) on the budget, genres, release month and target-encoded lead production company.
    This target is more informative than a binary profit label and can be fitted in one pass. The probability is
    derived from the predicted margin above break-even, scaled by the regression's RMSE.
    """
    is_train = col("year") < FIRST_TEST_YEAR
    revenue_ratio = clipped(
        col("revenue") / col("budget"), 1 / _EXTREME_MULTIPLE, _EXTREME_MULTIPLE
    )
    prepared = store(
        get_movies_with_financials(movies, ["production_companies"], rules).select(
            "id",
            when(is_train, "train").otherwise("test").alias("role"),
            (col("revenue") > col("budget")).alias("profitable"),
            when(is_train, log(revenue_ratio)).alias("label"),
            "budget",
            month("release_date").alias("month"),
            tidy_items("genres").alias("genres"),
            get(tidy_items("production_companies"), 0).alias("company"),
        ),
        size=count("label"),
        mean=avg("label"),
        hits=count_if(col("label") > 0),
    )
    train_count = prepared.metrics["size"]
    profitable_count = prepared.metrics["hits"]
    if profitable_count in (0, train_count):
        return prepared.rows.select(
            "id",
            "role",
            "profitable",
            lit((profitable_count + 1) / (train_count + 2)).alias("probability"),
        )

    numeric_features = [*_budget_features(), col("company_record")]
    categorical_features = [
        terms("genre", col("genres")),
        terms("lead genre", F.slice("genres", 1, 1)),
        terms("month", array("month")),
    ]
    features_df = with_features(
        _with_company_target_encoding(prepared.rows, prepared.metrics["mean"]),
        numeric_features,
        categorical_features,
        slots=512,
    )
    model = _fit_ridge(features_df, train_count)
    margin = col("prediction") / (model.summary.rootMeanSquaredError * _LOGISTIC_SCALE)
    return model.transform(features_df).select(
        "id", "role", "profitable", (1 / (1 + exp(-margin))).alias("probability")
    )


def _with_company_target_encoding(movies: DataFrame, mean_label: float) -> DataFrame:
    """Add ``company_record``, a smoothed leave-one-out target encoding relative to the mean; 0 for unknown companies.

    A single feature replaces one coefficient per company, so the model does not grow with the long tail of companies.
    """
    residual = col("label") - mean_label
    company_stats = store(
        movies.groupBy("company").agg(
            F.sum(residual).alias("excess"), count("label").alias("known")
        )
    )
    leave_one_out_sum = col("excess") - coalesce(residual, lit(0))
    leave_one_out_count = col("known") - col("label").isNotNull().cast("int")
    encoding = coalesce(
        leave_one_out_sum / (leave_one_out_count + _PRIOR_MOVIES), lit(0)
    )
    return attach(movies, company_stats, ["company"], "left").withColumn(
        "company_record", encoding
    )
