"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory contains up to five tables, each stored as ``<name>.parquet``:

* ``movie``: the warehouse table, with one row per movie and load.
* ``movie_snapshot``: a later full snapshot of the catalog, typed but not yet loaded.
* ``movie_extract``: raw records, parsed into string fields.
* ``extract_files``: delivered CSV files, as ``file_name``, ``extract_date`` and ``csv_text``.
* ``movie_updates``: the change feed of upstream updates and deletes.

The directory is never modified. A query that writes data uses a new temporary warehouse and returns the result read
back from it.

The query docstrings use these terms:

* A *deduplicated* movie is the surviving row for an id: the one with the most votes.
* An *eligible* movie is a deduplicated movie with a genre list and a release date in or before 2023.
* A *clean* movie is an eligible movie, with missing measures imputed, and not an outlier in budget, revenue or votes.
* A *reported* value is neither null nor 0. A *financed* movie is eligible, with a positive budget and reported revenue.
* A *tag* is a raw token from the genre list, which may be empty or duplicated. A *genre* is a normalized tag.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

GROUPS = (
    "ingest",
    "summaries",
    "cleaning",
    "quality",
    "genres",
    "finance",
    "changes",
    "streams",
    "estimates",
    "models",
    "steps",
)


def get_group_queries(group: str) -> dict[str, Query]:
    """Return the queries of one of the :data:`GROUPS`, keyed by name: the public functions defined in its package."""
    package = import_module(f"{__name__}.{group}")
    return {
        name: member
        for name, member in vars(package).items()
        if inspect.isfunction(member)
        and member.__module__ == package.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for group in GROUPS
        for name, query in get_group_queries(group).items()
    }
