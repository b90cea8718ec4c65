"""Track which load each row came from, so that a bad load can be rolled back."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelwright.operators.conform import (
    SchemaViolation,
    conform_to_schema,
    require_non_null,
)
from reelwright.schema import MOVIE_SCHEMA, MOVIE_TABLE
from reelwright.sources.scratch import materialize, short_lived
from reelwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOAD_NAME = "load_name"


class NamedLoads:
    """A movie table partitioned by load. Withdrawing a load removes it from the table but retains its files."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        warehouse.ensure_table(
            MOVIE_TABLE,
            StructType(list(MOVIE_SCHEMA)).add(LOAD_NAME, "string"),
            [LOAD_NAME],
        )
        if LOAD_NAME not in warehouse.read(MOVIE_TABLE).columns:
            raise SchemaViolation(
                f"the loads of the existing table {MOVIE_TABLE} have no names"
            )

    def append(self, name: str, df: DataFrame) -> int:
        """Write ``df`` to the named load's partition, overwriting any earlier attempt, and return the row count."""
        if name in self.warehouse.retired_partitions(MOVIE_TABLE):
            raise ValueError(
                f"a load named {name} has been withdrawn; choose another name"
            )
        with short_lived(self.warehouse.spark):
            movies = materialize(conform_to_schema(df, MOVIE_SCHEMA))
            require_non_null(movies, MOVIE_SCHEMA)
            row_count = self.warehouse.replace_partition(
                MOVIE_TABLE, movies, LOAD_NAME, name
            )
        logger.info("Loaded %d rows into table %s as %s", row_count, MOVIE_TABLE, name)
        return row_count

    def withdraw(self, name: str) -> None:
        """Roll back the named load. Identical rows from other loads are unaffected. Idempotent."""
        self.warehouse.retire_partition(MOVIE_TABLE, LOAD_NAME, name)
        logger.info("Withdrew %s from table %s", name, MOVIE_TABLE)
