"""An append-only table for streaming micro-batches."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.sources.versioned_table import VersionedTable


class BatchLog(VersionedTable):
    """Tags rows with their ``batch_id`` and appends idempotently, skipping a batch replayed after a restart."""

    def log(self, df: DataFrame, batch_id: int, rebalance: bool = True) -> None:
        if self.progress() != batch_id:
            tagged_df = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            self.append(tagged_df, progress=batch_id, rebalance=rebalance)

    def before(
        self, batch_id: int, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the rows appended before ``batch_id``, optionally limited to the given partitions."""
        return (
            self.read(partitions).filter(F.col("batch_id") < batch_id).drop("batch_id")
        )
