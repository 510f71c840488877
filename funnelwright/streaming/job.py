"""Base class for streaming jobs: file source reading, checkpointing and backlog processing."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.session import clone_session
from funnelwright.sources.dataset import DatasetLike, as_dataset, with_derived_columns
from funnelwright.sources.files import Folder
from funnelwright.sources.schemas import SCHEMAS, conform_to_schema
from funnelwright.sources.versioned_table import VersionedTable
from funnelwright.sources.workspace import OutputPath, resolve_output_folder
from funnelwright.streaming.replay import TableReplay

# Split a backlog into several bounded micro-batches so that an interruption loses little work.
CATCH_UP_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# Compact a partition's small files once this many batches have appended to it.
COMPACTION_MIN_FOLDERS = 8

Table = TypeVar("Table", bound=VersionedTable)


class StreamJob(ABC):
    """Incrementally updates a stored result as one table's Parquet files arrive in a source folder (the feed).

    Conversions and cost corrections arrive months late and must still count, so no job uses a watermark. On
    restart Spark replays the uncommitted micro-batch, so ``store`` must be idempotent.

    After each batch the job compacts its tables and deletes superseded versions, which keeps the number of folders
    bounded for long-running streams.
    """

    name: str
    table: str
    columns: Sequence[str]
    output_mode = "append"
    settings: Mapping[str, int | str] = {}

    def __init__(
        self, spark: SparkSession, out: OutputPath = None, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.rules = rules
        self.folder = f"{resolve_output_folder(spark, out)}/{self.name}"
        self.schema = StructType([SCHEMAS[self.table][name] for name in self.columns])
        self._tables: list[VersionedTable] = []

    def maintained(self, table: Table) -> Table:
        """Register a table for compaction and version cleanup after each batch, and return it."""
        self._tables.append(table)
        return table

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the typed feed rows."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored result with one micro-batch of transformed rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last stored batch."""

    def start(
        self,
        feed_path: str,
        files_per_batch: int | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the query or resume from its checkpoint. The feed needs at least one file and may be partitioned.

        If ``every`` is a trigger interval such as ``"5 minutes"``, the query keeps running; otherwise it stops
        after processing the currently available files.
        """
        self._check_columns(feed_path)
        return self._start(feed_path, files_per_batch, every)

    def catch_up(self, data: DatasetLike, feed_path: str | None = None) -> DataFrame:
        """Process all available feed files, then stop and return the result.

        If no feed is given, rows added to the dataset's table since the last run are copied into a replay feed.
        """
        if feed_path is None:
            replay = TableReplay(
                self.spark, f"{self.folder}/replay", self.table, self.columns
            )
            replay.deliver(as_dataset(data))
            feed_path = replay.feed
        else:
            self._check_columns(feed_path)
        backlog_df = (
            self.spark.read.schema(self.schema)
            .options(**self._layout(feed_path))
            .parquet(feed_path)
        )
        self._start(
            feed_path, _files_per_batch(len(backlog_df.inputFiles()))
        ).awaitTermination()
        return self.result()

    def _start(
        self, feed_path: str, files_per_batch: int | None, every: str | None = None
    ) -> StreamingQuery:
        # Raise maxFileAge: by default Spark skips files more than a week older than the newest one it has seen.
        reader = (
            self._session()
            .readStream.schema(self.schema)
            .options(**self._layout(feed_path), maxFileAge="36500d")
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = self.transform(
            with_derived_columns(
                reader.parquet(feed_path).select(*self.columns), self.table
            )
        ).writeStream
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        writer = writer.outputMode(self.output_mode).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.foreachBatch(self._apply).start()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, batch_id)
        for table in self._tables:
            table.maintain(least_folders=COMPACTION_MIN_FOLDERS)

    def _layout(self, feed_path: str) -> dict[str, bool]:
        """Return the feed's reader options. Partition discovery and recursive file lookup are mutually exclusive."""
        partition_flags = {
            "=" in name
            for name in Folder(self.spark, feed_path).names()
            if not name.startswith(("_", "."))
        }
        if len(partition_flags) > 1:
            raise ValueError(
                f"feed {feed_path} mixes partition folders with other entries, which would not be read"
            )
        return {"recursiveFileLookup": partition_flags != {True}}

    def _check_columns(self, feed_path: str) -> None:
        """Raise unless every declared column is in the files or is a partition column that the stream will read."""
        files_df = self.spark.read.parquet(feed_path, recursiveFileLookup=True)
        feed_df = (
            self.spark.read.schema(files_df.schema)
            .options(**self._layout(feed_path))
            .parquet(feed_path)
        )
        partition_fields = [
            field
            for field in SCHEMAS[self.table]
            if field.name in {*feed_df.columns} - {*files_df.columns}
        ]
        conform_to_schema(
            files_df.withColumns(
                {
                    field.name: F.lit(None).cast(field.dataType)
                    for field in partition_fields
                }
            ),
            self.table,
        )

    def _session(self) -> SparkSession:
        """Return the caller's session, or a clone with the job's ``settings`` applied if it has any."""
        return clone_session(self.spark, self.settings) if self.settings else self.spark


def _files_per_batch(file_count: int) -> int:
    """Return a bounded batch size that splits the files evenly, leaving at least one for the last batch."""
    batch_size = min(
        math.ceil(file_count / CATCH_UP_BATCHES),
        (file_count - 1) // (CATCH_UP_BATCHES - 1),
    )
    return min(max(batch_size, 1), MAX_FILES_PER_BATCH)
