"""A versioned Parquet table with atomic partition-level updates, small-file compaction and crash safety."""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import partial
from math import ceil
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelwright.functions.dates import format_month
from funnelwright.sources.files import Folder, OwnFiles
from funnelwright.sources.schemas import SchemaError
from funnelwright.sources.versions import Version, VersionLog
from funnelwright.sources.workspace import cached, run_concurrently

UNDATED_PARTITION = "undated"

# Target file size for compaction. Folders whose files average at least half this size are skipped.
TARGET_FILE_BYTES = 256 << 20

# Number of versions that vacuum retains, which limits how far a reader can lag behind the writer.
DEFAULT_KEEP_VERSIONS = 5

_PARTITION_COLUMN = "stored_partition"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


class VersionedTable:
    """A Parquet table, optionally partitioned by the month of a date column or by an arbitrary expression.

    Overwriting a partition in place would lose data if the job failed mid-write. Each transaction therefore writes to
    a new folder and then commits a small version file listing the current folders of every partition. Readers use
    the latest version, so commits are atomic. Appends and compactions may run concurrently; ``replace`` and ``merge``
    require that no other job adds rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | Column | None = None
    ) -> None:
        self.path = path
        self._spark = spark
        self._folder = Folder(spark, path)
        self._log = VersionLog(spark, f"{path}/versions")
        self._own, self._finished = OwnFiles(), set()
        partition_expr = (
            format_month(partition_by)
            if isinstance(partition_by, str)
            else F.lit(partition_by).cast("string")
        )
        self.partition = F.coalesce(partition_expr, F.lit(UNDATED_PARTITION))

    def partitions_in(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition names in ``df``. The partitioning scheme bounds the size of the result."""
        return {row[0] for row in df.select(self.partition).distinct().collect()}

    def exists(self) -> bool:
        return bool(self.versions())

    def versions(self) -> list[int]:
        return self._log.numbers()

    def progress(self) -> Any:
        """Return the input progress marker recorded by the last commit that changed data."""
        return self._log.current().get("progress")

    def folders(self) -> dict[str, list[str]]:
        """Return the current folders of each partition."""
        return _get_partition_folders(self._log.current())

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default) from the latest version or a retained ``version``."""
        snapshot = self._log.current() if version is None else self._log.read(version)
        if not snapshot:
            raise FileNotFoundError(f"nothing has been stored in {self.path} yet")
        selected = (
            folders
            for name, folders in _get_partition_folders(snapshot).items()
            if partitions is None or name in partitions
        )
        return self._rows(
            snapshot, [folder for folders in selected for folder in folders]
        )

    def append(
        self,
        df: DataFrame,
        batch: str | None = None,
        progress: Any = None,
        rebalance: bool = True,
    ) -> None:
        """Append ``df`` without reading existing data. Does nothing if the ``batch`` name was already committed."""

        def should_append(version: Version) -> bool:
            if (
                version
                and StructType.fromJson(version["schema"]).simpleString()
                != df.schema.simpleString()
            ):
                raise SchemaError(f"the rows do not have the columns of {self.path}")
            return batch not in version.get("batches", [])

        def build_updates(version: Version) -> Version | None:
            folders = _get_partition_folders(version)
            folders |= {
                name: [*folders.get(name, []), folder]
                for name, folder in new_folders.items()
            }
            batches = version.get("batches", []) + ([] if batch is None else [batch])
            updates = {
                "schema": df.schema.jsonValue(),
                "folders": folders,
                "batches": batches,
                "progress": progress,
            }
            return updates if should_append(version) else None

        if should_append(self._log.current()):
            with self._change() as txn_folder:
                new_folders = self._write(self._filed(df, rebalance), txn_folder)
                self._log.commit(build_updates)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] = (),
        progress: Any = None,
        carried: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, and clear any of ``partitions`` that receive no rows.

        ``carried`` holds extra rows to write, such as unchanged existing rows. They are assumed to be suitably
        partitioned already and are not shuffled.
        """

        def build_updates(version: Version) -> Version:
            folders = {
                name: paths
                for name, paths in _get_partition_folders(version).items()
                if name not in partitions
            }
            folders |= {name: [folder] for name, folder in new_folders.items()}
            return {
                "schema": df.schema.jsonValue(),
                "folders": folders,
                "progress": progress,
            }

        partitioned_df = self._filed(df, rebalance=True)
        with self._change() as txn_folder:
            new_folders = self._write(
                (
                    partitioned_df
                    if carried is None
                    else partitioned_df.unionByName(self._filed(carried))
                ),
                txn_folder,
            )
            self._log.commit(build_updates)

    def merge(
        self,
        changes_df: DataFrame,
        merge_func: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Any = None,
    ) -> set[str]:
        """Overwrite the affected partitions with ``merge_func(existing_df, changes_df)`` and return their names.

        If the table does not exist yet, ``changes_df`` is written as is.
        """
        if not self.exists():
            self.replace(changes_df, progress=progress)
            return set(self.folders())
        with cached(changes_df):
            partitions = self.partitions_in(changes_df)
            self.replace(
                merge_func(self.read(partitions), changes_df), partitions, progress
            )
        return partitions

    @contextmanager
    def compacting(
        self, least_folders: int = 1, file_bytes: int = TARGET_FILE_BYTES
    ) -> Iterator[None]:
        """Compact small files in partitions with at least ``least_folders`` folders, committing when the block exits.

        Files are coalesced without a shuffle. The commit replaces only the folders that were read, so concurrent
        appends are preserved, and partitions that were concurrently replaced or compacted are left unchanged.
        """

        def compact_partition(
            name: str, folders: list[str]
        ) -> tuple[str, list[str], str] | None:
            file_sizes = {folder: self._folder.file_sizes(folder) for folder in folders}
            source_folders = {
                folder: sizes
                for folder, sizes in file_sizes.items()
                if 2 * sum(sizes) < file_bytes * len(sizes)
            }
            num_files = ceil(sum(map(sum, source_folders.values())) / file_bytes)
            if num_files >= sum(map(len, source_folders.values())):
                return None
            compacted_folder = f"{txn_folder}/{folders[0].rpartition('/')[2]}"
            writer = self._rows(base_version, source_folders).coalesce(num_files).write
            writer.option("maxRecordsPerFile", 0).parquet(
                f"{self.path}/{compacted_folder}"
            )
            return name, list(source_folders), compacted_folder

        def build_updates(version: Version) -> Version | None:
            folders = _get_partition_folders(version)
            for name, source_folders, compacted_folder in filter(None, compactions):
                if set(source_folders) <= set(folders.get(name, [])):
                    folders[name] = [
                        compacted_folder,
                        *(
                            folder
                            for folder in folders[name]
                            if folder not in source_folders
                        ),
                    ]
            return (
                None
                if folders == _get_partition_folders(version)
                else {"folders": folders}
            )

        base_version = self._log.current()
        candidates = (
            entry
            for entry in _get_partition_folders(base_version).items()
            if len(entry[1]) >= least_folders
        )
        with self._change() as txn_folder:
            compactions = run_concurrently(
                self._spark,
                *(partial(compact_partition, *entry) for entry in candidates),
            )
            yield
            self._log.commit(build_updates)

    def maintain(
        self, keep_versions: int = DEFAULT_KEEP_VERSIONS, least_folders: int = 1
    ) -> None:
        """Compact, then vacuum. This does not change any rows and can be rerun to finish an interrupted run."""
        _validate_keep_versions(keep_versions)
        with self.compacting(least_folders):
            pass
        self.vacuum(keep_versions)

    def vacuum(self, keep_versions: int = DEFAULT_KEEP_VERSIONS) -> None:
        """Delete files written by this instance that no retained version or in-flight transaction needs.

        Files from other runs are never deleted. ``superseded`` lists them for the storage layer's retention policy.
        """
        _validate_keep_versions(keep_versions)
        finished_folders = list(self._finished)
        version_numbers = self.versions()
        referenced_folders = self._named_by(version_numbers[-keep_versions:])
        for number in version_numbers[:-keep_versions]:
            self._log.forget(number)
        for txn_folder in finished_folders:
            retained_names = {
                folder.rpartition("/")[2]
                for folder in referenced_folders
                if folder.startswith(txn_folder)
            }
            if not retained_names:
                self._own.remove(f"{self.path}/{txn_folder}")
                self._finished.discard(txn_folder)
            for name in set(self._folder.names(txn_folder)) - retained_names:
                self._own.remove(f"{self.path}/{txn_folder}", inside=name)

    def superseded(self, keep_versions: int = 1) -> list[str]:
        """List the remaining data folders, followed by the version files, that only expired versions need."""
        _validate_keep_versions(keep_versions)
        version_numbers = self.versions()
        expired = self._named_by(version_numbers[:-keep_versions]) - self._named_by(
            version_numbers[-keep_versions:]
        )
        folders = sorted(
            f"{self.path}/{folder}" for folder in expired if self._folder.names(folder)
        )
        return [*folders, *map(self._log.file, version_numbers[:-keep_versions])]

    @contextmanager
    def _change(self) -> Iterator[str]:
        """Yield a new transaction folder, which ``vacuum`` skips until the block has committed or failed."""
        txn_folder = self._own.new_folder(
            self._spark, f"{self.path}/data/"
        ).removeprefix(f"{self.path}/")
        try:
            yield txn_folder
        finally:
            self._finished.add(txn_folder)

    def _filed(self, df: DataFrame, rebalance: bool = False) -> DataFrame:
        partitioned_df = df.withColumn(_PARTITION_COLUMN, self.partition)
        return (
            partitioned_df.hint("rebalance", _PARTITION_COLUMN)
            if rebalance
            else partitioned_df
        )

    def _write(self, partitioned_df: DataFrame, txn_folder: str) -> dict[str, str]:
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.path}/{txn_folder}"
        )
        names = (
            name
            for name in self._folder.names(txn_folder)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        )
        return {
            unquote(name.partition("=")[2]): f"{txn_folder}/{name}" for name in names
        }

    def _rows(self, version: Version, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(version["schema"])
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, schema)
        )

    def _named_by(self, version_numbers: list[int]) -> set[str]:
        return {
            folder
            for number in version_numbers
            for folders in _get_partition_folders(self._log.read(number)).values()
            for folder in folders
        }


def _get_partition_folders(version: Version) -> dict[str, list[str]]:
    """Return each partition's folders as a list. Legacy versions store a single folder name per partition."""
    return {
        name: [folders] if isinstance(folders, str) else folders
        for name, folders in version.get("folders", {}).items()
    }


def _validate_keep_versions(keep_versions: int) -> None:
    if keep_versions < 1:
        raise ValueError("at least the current version must be kept")
