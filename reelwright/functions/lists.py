"""Expressions for comma-separated list columns, such as ``"Drama, Crime"``.

Lists are parsed in two ways. *Tags*, which the published summaries count, are split on commas with empty and duplicate
entries retained. *Items* are trimmed and deduplicated, so each non-empty entry counts exactly once.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    split,
    trim,
    when,
)

# Tag delimiter: a comma followed by optional whitespace.
TAG_SEPARATOR = r",\s*"

_ITEM_PATTERN = r"[^,\s](?:[^,]*[^,\s])?"


def normalize_tags(text: Column | str) -> Column:
    """Lowercase the list and trim leading and trailing spaces. Tabs and line breaks are preserved."""
    return lower(trim(text))


def split_tags(text: Column | str) -> Column:
    """Split a list into tags, keeping empty and duplicate ones: ``"A ,B,"`` becomes ``["a ", "b", ""]``."""
    return split(normalize_tags(text), TAG_SEPARATOR)


def tidy_items(text: Column | str) -> Column:
    """Return the distinct lowercased, trimmed items in order of appearance, or an empty array for null."""
    items = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_ITEM_PATTERN), 0)
    return array_distinct(items)


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return array_remove(
        array(*(when(cond, name).otherwise("") for name, cond in conditions.items())),
        "",
    )
