"""Replay a stored table as a streaming file source."""

import json
import math
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from funnelwright.sources.dataset import Dataset
from funnelwright.sources.files import Folder

# Split each delivery into roughly this many files or more, so that it can be processed in several micro-batches.
FILES_PER_DELIVERY = 24

_SOURCE_MANIFEST = "_source_files.json"


class TableReplay:
    """Copies each row of a table into a feed exactly once, regardless of how it is stored or when it is added.

    Each delivery is an atomically published folder with a manifest of the source files processed so far.
    """

    def __init__(
        self, spark: SparkSession, path: str, table_name: str, columns: Sequence[str]
    ) -> None:
        self._spark = spark
        self._path = path
        self._table = table_name
        self._columns = list(columns)
        self._folder = Folder(spark, path)
        self.feed = f"{path}/feed"

    def deliver(self, dataset: Dataset) -> None:
        """Append the rows that are not yet in the feed."""
        source_files = dataset.files(self._spark, self._table)
        deliveries = self._folder.names("feed")
        if deliveries:
            processed_files = json.loads(
                self._folder.read_text(f"feed/{deliveries[-1]}/{_SOURCE_MANIFEST}")
            )
            if source_files is not None and source_files == processed_files:
                return
            new_df = self._unfed_rows(dataset, source_files, processed_files)
        else:
            new_df = dataset.open(self._spark, self._table, source_files).select(
                self._columns
            )

        staging_dir = f"drafts/{uuid4().hex}"
        writer = new_df.write.option(
            "maxRecordsPerFile", math.ceil(new_df.count() / FILES_PER_DELIVERY)
        )
        writer.parquet(f"{self._path}/{staging_dir}")
        self._folder.publish_text(
            f"{staging_dir}/{_SOURCE_MANIFEST}", json.dumps(source_files)
        )
        Folder(self._spark, self.feed).create()
        self._folder.publish(staging_dir, f"feed/{len(deliveries):012d}")

    def _unfed_rows(
        self,
        dataset: Dataset,
        source_files: dict[str, str] | None,
        processed_files: dict[str, str] | None,
    ) -> DataFrame:
        """Return rows from new files. Fall back to a row-level diff if files were rewritten or the table has none."""
        if (
            source_files is not None
            and processed_files is not None
            and processed_files.items() <= source_files.items()
        ):
            return dataset.open(
                self._spark, self._table, source_files.keys() - processed_files.keys()
            ).select(self._columns)
        source_df = dataset.open(self._spark, self._table, source_files).select(
            self._columns
        )
        return source_df.exceptAll(
            self._spark.read.schema(source_df.schema).parquet(
                self.feed, recursiveFileLookup=True
            )
        )
