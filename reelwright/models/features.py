"""Feature engineering helpers that never produce null, NaN or infinity, regardless of the input data."""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    concat,
    concat_ws,
    greatest,
    least,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    transform,
    upper,
)

# Models are trained on movies released before this year and evaluated on the rest.
FIRST_TEST_YEAR = 2018


def clipped(value: Column | str, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``, mapping null to ``low``."""
    return least(greatest(value, lit(float(low))), lit(float(high)))


def log_scale(col_name: str) -> Column:
    """Apply ``log1p`` to a long-tailed column, mapping null and negative values to 0."""
    return log1p(clipped(col_name, 0, 1e12))


def words(text: Column | str) -> Column:
    """Extract the distinct case-folded words from the full text, in any script."""
    return array_distinct(
        regexp_extract_all(lower(upper(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def terms(prefix: str, values: Column) -> Column:
    """Format an array of categorical values as ``prefix=value`` terms, keeping different features' terms distinct."""
    return transform(values, lambda value: concat_ws("=", lit(prefix), value))


def with_features(
    df: DataFrame,
    numeric_features: Sequence[Column],
    categorical_features: Sequence[Column],
    slots: int,
) -> DataFrame:
    """Add a ``features`` vector: the numeric features, then the categorical terms hashed into ``slots`` indicators.

    Feature hashing needs no vocabulary, so there is nothing to fit and unseen values need no special handling.
    """
    numeric_cols = {
        f"_number_{i}": feature.cast("double")
        for i, feature in enumerate(numeric_features)
    }
    inputs = df.withColumns(numeric_cols | {"_terms": concat(*categorical_features)})
    hashed = HashingTF(
        inputCol="_terms", outputCol="_hashed", numFeatures=slots, binary=True
    ).transform(inputs)
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "_hashed"], outputCol="features"
    )
    return assembler.transform(hashed).select(*df.columns, "features")
