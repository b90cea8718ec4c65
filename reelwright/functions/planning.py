"""Expressions that affect Spark's query plan without changing the result."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so Spark does not inline it into later filters or projections."""
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return transform(array(value), lambda x: body(x))[0]
