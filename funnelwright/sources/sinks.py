"""Idempotent table and report writers: a rerun overwrites only its own previous output."""

from collections.abc import Callable, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelwright.functions.columns import all_of
from funnelwright.sources.files import Folder

# The partition values that a run overwrites: a list of values, or a predicate on the stored value as a string.
PartitionSelector = Sequence[Any] | Callable[[str], bool]

# CSV options that round-trip nulls, empty strings, leading and trailing whitespace, and line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _options(file_format: str) -> dict[str, str]:
    return _CSV_OPTIONS if file_format == "csv" else {}


def export(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write ``df`` to ``path``, failing if the path already exists."""
    df.write.save(path, file_format, mode="errorifexists", **_options(file_format))


def save_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite an entire Parquet table and read it back. Null partition values are preserved."""
    if partition_by is None:
        df.write.mode("overwrite").parquet(path)
    else:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        writer = df.hint("rebalance", partition_by).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").partitionBy(partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class ReportStore:
    """A directory of reports that share one schema, partitioned by ``partition_columns``.

    Reports are human-readable aggregates, so each partition is a single sorted file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_columns: Sequence[str],
        file_format: str = "parquet",
    ) -> None:
        self._spark = spark
        self._path = path
        self._folder = Folder(spark, path)
        self._slot_columns = list(partition_columns)
        self._format = file_format
        self._options = _options(file_format)

    def save(
        self,
        df: DataFrame,
        order_by: Sequence[str] = (),
        **selectors: PartitionSelector,
    ) -> None:
        """Write ``df`` with dynamic partition overwrite.

        ``selectors`` gives, for each partition column, the values that this run covers. Selected partitions
        that receive no rows are truncated, so that stale rows are not mistaken for the new result.
        """
        partition_dirs = self._slot_folders(selectors) if selectors else []
        previous_files = {
            partition_dir: self._folder.names(partition_dir)
            for partition_dir in partition_dirs
        }
        self._folder.create()
        partitioned_df = df.repartition(
            self._spark.sparkContext.defaultParallelism, *self._slot_columns
        )
        partitioned_df.sortWithinPartitions(*self._slot_columns, *order_by).write.save(
            self._path,
            self._format,
            mode="overwrite",
            partitionBy=self._slot_columns,
            partitionOverwriteMode="dynamic",
            **self._options,
        )
        # Every write generates new file names, so a partition with an unchanged listing received no rows.
        for partition_dir, files in previous_files.items():
            if files and self._folder.names(partition_dir) == files:
                empty_df = df.drop(*self._slot_columns).limit(0)
                empty_df.write.save(
                    f"{self._path}/{partition_dir}",
                    self._format,
                    mode="overwrite",
                    **self._options,
                )

    def read(self, schema: StructType, **partition_values: Sequence[Any]) -> DataFrame:
        """Read the stored reports, optionally filtered to the given partition values."""
        stored_df = self._spark.read.load(
            self._path, self._format, schema, **self._options
        )
        partition_filter = all_of(
            F.col(name).isin(*values) for name, values in partition_values.items()
        )
        return stored_df.filter(partition_filter).select(*schema.names)

    def _slot_folders(self, selectors: dict[str, PartitionSelector]) -> list[str]:
        """List the existing partition directories that match ``selectors``."""
        if set(selectors) != set(self._slot_columns):
            raise ValueError(
                f"slots need values for exactly these columns: {self._slot_columns}"
            )
        partition_dirs = ["."]
        for column in self._slot_columns:
            partition_dirs = [
                f"{parent_dir}/{name}"
                for parent_dir in partition_dirs
                for name in self._folder.names(parent_dir)
                if name.startswith(f"{column}=")
                and _matches_selector(
                    unquote(name.partition("=")[2]), selectors[column]
                )
            ]
        return partition_dirs


def _matches_selector(value: str, selector: PartitionSelector) -> bool:
    return selector(value) if callable(selector) else value in map(str, selector)
