"""Tracking of processed input files for incremental loads."""

from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.numbers import to_wide_integer
from funnelwright.operators.joins import join_dimension
from funnelwright.sources.dataset import (
    DatasetLike,
    as_dataset,
    read_table,
    with_derived_columns,
)
from funnelwright.sources.versioned_table import VersionedTable
from funnelwright.sources.workspace import materialize


class FileBatch(NamedTuple):
    """A batch to process: ``rows`` holds the new files' rows, or the full table (``whole``) if ``is_complete``."""

    rows: DataFrame
    whole: DataFrame
    is_complete: bool


def file_fingerprint() -> Column:
    """Hash the path, size and modification time of a row's source file to identify that version of the file."""
    return F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def compute_checksum(df: DataFrame) -> str:
    """Compute a checksum that is independent of row order, to detect changes in a configuration table."""
    return str(
        df.agg(F.sum(to_wide_integer(F.xxhash64(F.to_json(F.struct("*")))))).first()[0]
    )


class FileLedger:
    """A table of processed files. New files are detected with a join, without collecting a file list to the driver."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._applied = VersionedTable(spark, path)

    @contextmanager
    def applying(
        self, data: DatasetLike, table: str, *settings: object
    ) -> Iterator[FileBatch | None]:
        """Yield the unprocessed batch, or None if there is none, and commit it when the block exits without error.

        The same rows are redelivered after a failure, so processing must be idempotent. The batch is a full refresh
        on the first run, if a file was rewritten or removed, if ``settings`` changed, or if the table is not file-based.
        """
        dataset = as_dataset(data)
        if dataset.path(table) is None:
            self._invalidate()
            full_df = read_table(self._spark, dataset, table)
            yield FileBatch(full_df, full_df, True)
            return

        source_df = dataset.source(self._spark, table)
        modified_at = F.col("_metadata.file_modification_time")
        files = source_df.select(
            file_fingerprint().alias("file_key"),
            F.unix_micros(modified_at).alias("changed"),
        ).distinct()
        files = materialize(files, "files")
        settings_hash = sha256(repr(settings).encode()).hexdigest()
        full_df = with_derived_columns(dataset.conformed(source_df, table), table)
        if (
            self._applied.progress() != settings_hash
            or not self._applied.read().subtract(files).isEmpty()
        ):
            self._invalidate()
            yield FileBatch(full_df, full_df, True)
        else:
            new_files = materialize(files.subtract(self._applied.read()), "files")
            if (min_modified_at := new_files.agg(F.min("changed")).first()[0]) is None:
                yield None
                return
            # Filtering on modification time prunes older files without opening them.
            recent_df = source_df.filter(
                modified_at >= F.timestamp_micros(F.lit(min_modified_at))
            ).withColumn("file_key", file_fingerprint())
            new_df = join_dimension(
                recent_df, new_files.select("file_key"), "file_key", "left_semi"
            ).select(source_df.columns)
            yield FileBatch(
                with_derived_columns(dataset.conformed(new_df, table), table),
                full_df,
                False,
            )
        self._applied.replace(files, self._applied.folders(), progress=settings_hash)

    def _invalidate(self) -> None:
        """Clear the ledger before a rebuild, since the output stops matching it even if the rebuild is interrupted."""
        if self._applied.progress() is not None:
            self._applied.replace(
                self._applied.read().limit(0), self._applied.folders()
            )
