"""An append-only store of all CRM deliveries, compacted so that many small batches do not slow down reads."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import alias_columns
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.files import Folder
from funnelwright.sources.versioned_table import DEFAULT_KEEP_VERSIONS, VersionedTable
from funnelwright.sources.workspace import OutputPath, resolve_output_folder

log = logging.getLogger(__name__)


def lead_store_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of all deliveries under a job's output folder, partitioned by creation month."""
    return VersionedTable(spark, f"{folder}/lead_store", "created_month")


def maintain_store(
    spark: SparkSession,
    table: VersionedTable | str,
    keep_versions: int = DEFAULT_KEEP_VERSIONS,
) -> list[str]:
    """Compact a table's small files and delete files used only by expired versions. Safe during concurrent appends.

    ``table`` may be any versioned table or its path. A run deletes only files it wrote itself. Obsolete paths from
    earlier runs are returned, and listed under ``superseded`` in the table's folder for the storage retention tool.
    """
    table = VersionedTable(spark, table) if isinstance(table, str) else table
    table.maintain(keep_versions)
    superseded_paths = table.superseded(keep_versions)
    if superseded_paths:
        manifest_folder = Folder(spark, f"{table.path}/superseded")
        manifest_name = f"{table.versions()[-1]:012d}-{keep_versions}.txt"
        if manifest_name not in manifest_folder.names():
            manifest_folder.publish_text(
                manifest_name, "".join(f"{path}\n" for path in superseded_paths)
            )
        log.warning(
            "%d paths of earlier runs are no longer needed; see %s/%s",
            len(superseded_paths),
            manifest_folder.uri(),
            manifest_name,
        )
    return superseded_paths


def build_month_inventory(leads: DataFrame, **conditions: Column) -> DataFrame:
    """Summarize each ``created_month``: total rows, rows matching each condition, distinct leads and last load time."""
    return leads.groupBy("created_month").agg(
        F.count("*").alias("stored_rows"),
        *alias_columns(
            {name: F.count_if(condition) for name, condition in conditions.items()}
        ),
        F.count_distinct("lead_id").alias("records"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def lead_store_compaction(
    spark: SparkSession,
    data: DatasetLike,
    *,
    append: bool = True,
    batch: str | None = None,
    keep_versions: int = DEFAULT_KEEP_VERSIONS,
    out: OutputPath = None,
) -> DataFrame:
    """Append a delivery of leads to ``lead_store`` under ``out``, then compact small files and expire old versions.

    All rows are kept, including duplicates and junk. Passing a ``batch`` name makes the append idempotent: a rerun
    only completes the maintenance, as does a run with ``append=False``. Partitions that are already compacted are
    not rewritten. Returns a summary of the store for each creation month.
    """
    table = lead_store_table(spark, resolve_output_folder(spark, out))
    if append:
        table.append(read_table(spark, data, "leads"), batch)
    maintain_store(spark, table, keep_versions)
    return build_month_inventory(table.read())
