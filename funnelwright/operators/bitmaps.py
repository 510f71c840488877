"""Exact, mergeable distinct counts of people, backed by bitmaps.

Distinct counts are not additive, but their underlying sets can be unioned. A dictionary assigns each person a stable
position, made up of a ``page`` and a ``bit`` within it, so a set of people is stored as one bitmap per page. Sets are
unioned page by page, so no row or task has to hold an entire set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.operators.joins import join_dimension
from funnelwright.sources.versioned_table import VersionedTable
from funnelwright.sources.workspace import materialize


class PersonDictionary:
    """A persistent mapping from ``person`` to bitmap position. Positions are never changed or reused.

    Only one job at a time may add people.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path)

    def places(self, people: DataFrame) -> DataFrame:
        """Return the ``page`` and ``bit`` of each distinct, non-null ``person``, assigning positions to new people.

        New people are numbered in the sort order of the other columns. Include the columns that counts will be
        grouped by, so that people in the same group are clustered on a few pages.
        """
        if not self.table.exists():
            return self._enrol(people)
        existing = materialize(
            join_dimension(
                self.table.read(), people.select("person"), "person", "left_semi"
            ),
            "places",
        )
        return existing.unionByName(
            self._enrol(people.join(existing, "person", "left_anti"))
        )

    def _enrol(self, people: DataFrame) -> DataFrame:
        """Assign and store new positions. Each sorted partition gets its own pages, so tasks need no coordination."""
        batch_id = (self.table.progress() or 0) + 1
        row_id = F.col("number")
        sorted_people = people.orderBy(*people.drop("person").columns, "person")
        numbered = sorted_people.select(
            "person", (F.monotonically_increasing_id() + 1).alias("number")
        )
        page = F.struct(
            F.lit(batch_id).alias("intake"),
            F.bitmap_bucket_number(row_id).alias("number"),
        )
        positions = materialize(
            numbered.select(
                "person", page.alias("page"), F.bitmap_bit_position(row_id).alias("bit")
            ),
            "places",
        )
        self.table.append(positions, progress=batch_id, rebalance=False)
        return positions


def build_bitmaps(positions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a ``members`` bitmap per group and ``page`` from rows that have a ``page`` and ``bit``."""
    return positions.groupBy(*group_cols, "page").agg(
        F.bitmap_construct_agg("bit").alias("members")
    )


def union_bitmaps(bitmaps: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll bitmaps up to coarser groups. Union is idempotent, so duplicate rows do not affect the result."""
    return bitmaps.groupBy(*group_cols, "page").agg(
        F.bitmap_or_agg("members").alias("members")
    )


def count_members(
    bitmaps: DataFrame, group_cols: Sequence[str], output_col: str = "people"
) -> DataFrame:
    """Return the exact distinct count of people across each group's bitmaps."""
    return (
        union_bitmaps(bitmaps, group_cols)
        .groupBy(*group_cols)
        .agg(F.sum(F.bitmap_count("members")).alias(output_col))
    )
