"""Star schema for dashboards: a movie table, a dimension table of list-column members, and a bridge table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
)
from pyspark.sql.types import StructType

from reelwright.functions.lists import tidy_items
from reelwright.operators.conform import require_non_null
from reelwright.operators.joins import attach
from reelwright.operators.ordered import running_totals
from reelwright.plans.snapshots import conform_and_deduplicate
from reelwright.schema import MOVIE_SCHEMA
from reelwright.sources.scratch import materialize, short_lived, store
from reelwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DIMENSIONS = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
)
MOVIES = "star_movie"
MEMBERS = "star_member"
LINKS = "star_link"
_MEMBER_KEY_COLUMNS = ["dimension", "member"]


class StarSchema:
    """Maintain the movie, dimension and bridge tables. Surrogate keys are stable, even for unreferenced members.

    Members and movies are never deleted and are written before the bridge table. This preserves referential integrity,
    and a refresh interrupted between table writes is safe to rerun.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        warehouse.ensure_table(MOVIES, MOVIE_SCHEMA)
        warehouse.ensure_table(
            MEMBERS,
            StructType.fromDDL("dimension string, member_key long, member string"),
        )
        warehouse.ensure_table(
            LINKS,
            StructType.fromDDL("id long, member_key long, dimension string"),
            ["dimension"],
        )

    def refresh(self, snapshot_df: DataFrame) -> None:
        """Upsert movies from a snapshot or warehouse table, add new members and rebuild the bridge table."""
        require_non_null(snapshot_df, MOVIE_SCHEMA)
        with short_lived(self.warehouse.spark):
            incoming_df = conform_and_deduplicate(snapshot_df)
            unchanged_df = self.warehouse.read(MOVIES).join(
                snapshot_df.select("id").distinct(), "id", "left_anti"
            )
            self.warehouse.replace(MOVIES, unchanged_df.unionByName(incoming_df))

            members_by_dimension = map_from_arrays(
                lit(list(DIMENSIONS)), array(*map(tidy_items, DIMENSIONS))
            )
            exploded_df = self.warehouse.read(MOVIES).select(
                "id", explode(members_by_dimension).alias("dimension", "members")
            )
            exploded_df = materialize(
                exploded_df.select(
                    "id", "dimension", explode("members").alias("member")
                )
            )
            new_member_count = self._number_new_members(exploded_df)
            links_df = attach(
                exploded_df, store(self.warehouse.read(MEMBERS)), _MEMBER_KEY_COLUMNS
            ).drop("member")
            self.warehouse.replace(LINKS, links_df, partition_by=["dimension"])
        logger.info("Refreshed the star schema, with %d new members", new_member_count)

    def read(self) -> DataFrame:
        """Return one row per member and linked movie. Members with no movies have null movie columns."""
        members_df = self.warehouse.read(MEMBERS)
        links_df = self.warehouse.read(LINKS)
        join_keys = ["dimension", "member_key"]
        matched_df = attach(links_df, store(members_df), join_keys).join(
            self.warehouse.read(MOVIES), "id"
        )
        unmatched_df = members_df.join(
            links_df.select(*join_keys).distinct(), join_keys, "left_anti"
        )
        return unmatched_df.unionByName(matched_df, allowMissingColumns=True)

    def _number_new_members(self, exploded_df: DataFrame) -> int:
        existing_df = self.warehouse.read(MEMBERS)
        new_df = (
            exploded_df.select(*_MEMBER_KEY_COLUMNS)
            .distinct()
            .join(existing_df, _MEMBER_KEY_COLUMNS, "left_anti")
            .withColumn("new", lit(1))
        )
        max_keys_df = broadcast(
            existing_df.groupBy("dimension").agg(F.max("member_key").alias("last_key"))
        )
        numbered_df = running_totals(new_df, ["dimension"], ["member"], ["new"]).join(
            max_keys_df, "dimension", "left"
        )
        member_key = coalesce("last_key", lit(0)) + col("new_before") + 1
        return self.warehouse.append(
            MEMBERS, numbered_df.withColumn("member_key", member_key)
        )
