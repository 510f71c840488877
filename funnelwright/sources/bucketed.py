"""Bucketed storage for shuffle-free per-key processing, even when one skewed key has a third of the rows."""

from collections.abc import Callable
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.sources.files import Folder
from funnelwright.sources.versions import Version, VersionLog
from funnelwright.sources.workspace import run_concurrently, materialize, releasing

ROWS_PER_BUCKET = 4_000_000

_ORDINARY, _CROWDED = "ordinary", "crowded"


class BucketedStore:
    """A pair of bucketed tables, one for skewed keys and one for all other keys.

    A non-skewed key has all its rows in one bucket. Skewed keys (those exceeding half an average bucket) and the null
    key are also bucketed by a secondary column, which spreads them over all buckets. The layout is stored alongside
    the data files, so any session can open the store without a persistent catalog.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._log = VersionLog(spark, f"{path}/versions")

    @releasing
    def load(
        self, df: DataFrame, key: str, secondary_key: str, buckets: int | None = None
    ) -> None:
        """Atomically overwrite the stored data, writing one sorted file per bucket.

        ``buckets`` defaults to one per ``ROWS_PER_BUCKET`` rows, with at least one per core.
        """
        if buckets is not None and buckets < 1:
            raise ValueError("there must be at least one bucket")
        row_count = df.count()
        buckets = buckets or self._bucket_count(row_count)
        # Fewer than 2 * buckets keys can exceed half an average bucket, which bounds the broadcast size.
        key_counts = df.groupBy(F.col(key).alias("crowded_key")).count()
        skewed_keys = materialize(
            key_counts.filter(F.col("count") > row_count / (2 * buckets)).drop("count"),
            "crowds",
        )
        flagged_df = df.join(
            F.broadcast(skewed_keys), F.col(key) == F.col("crowded_key"), "left"
        )
        is_skewed = F.col("crowded_key").isNotNull() | F.col(key).isNull()

        folder = f"data/{uuid4().hex}"
        bucket_keys = {_ORDINARY: [key], _CROWDED: [key, secondary_key]}
        layout = {
            "folder": folder,
            "columns": df.schema.toDDL(),
            "buckets": buckets,
            "keys": bucket_keys,
        }
        run_concurrently(
            self._spark,
            lambda: self._write(
                flagged_df.filter(~is_skewed).select(df.columns), layout, _ORDINARY
            ),
            lambda: self._write(
                flagged_df.filter(is_skewed).select(df.columns), layout, _CROWDED
            ),
        )
        self._log.commit(lambda _: layout)

    def per_key(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to both tables and union the results. It must process each key independently.

        Grouping by the key, with or without other columns, does not shuffle non-skewed keys. Skewed keys also avoid
        a shuffle if ``transform`` first groups by both bucketing columns.
        """
        layout = self._log.current()
        if not layout:
            raise FileNotFoundError(f"nothing has been stored in {self._path} yet")
        return transform(self._table(layout, _ORDINARY)).unionByName(
            transform(self._table(layout, _CROWDED))
        )

    def read(self) -> DataFrame:
        return self.per_key(lambda df: df)

    def _bucket_count(self, row_count: int) -> int:
        target_buckets = max(
            ceil(row_count / ROWS_PER_BUCKET),
            self._spark.sparkContext.defaultParallelism,
        )
        return min(
            target_buckets,
            int(self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )

    def _write(self, df: DataFrame, layout: Version, part: str) -> None:
        """Write one table through the catalog, as bucketing requires. It is external, so dropping it keeps the data."""
        bucket_keys = layout["keys"][part]
        name = _generate_table_name()
        writer = df.repartition(layout["buckets"], *bucket_keys).write.bucketBy(
            layout["buckets"], *bucket_keys
        )
        writer.sortBy(*layout["keys"][_CROWDED]).saveAsTable(
            name, "parquet", path=self._location(layout, part)
        )
        self._spark.sql(f"DROP TABLE {name}")

    def _table(self, layout: Version, part: str) -> DataFrame:
        """Read one table through a temporary catalog entry. The DataFrame keeps its bucket spec after the drop."""
        name = _generate_table_name()
        location = self._location(layout, part).replace("\\", r"\\").replace("'", r"\'")
        bucket_keys, sort_keys = (
            ", ".join(f"`{key}`" for key in layout["keys"][kind])
            for kind in (part, _CROWDED)
        )
        self._spark.sql(
            f"CREATE TABLE {name} ({layout['columns']}) USING parquet "
            f"CLUSTERED BY ({bucket_keys}) SORTED BY ({sort_keys}) INTO {layout['buckets']} BUCKETS LOCATION '{location}'"
        )
        try:
            return self._spark.table(name)
        finally:
            self._spark.sql(f"DROP TABLE {name}")

    def _location(self, layout: Version, part: str) -> str:
        return Folder(self._spark, f"{self._path}/{layout['folder']}/{part}").uri()


def _generate_table_name() -> str:
    return f"funnelwright_buckets_{uuid4().hex}"
