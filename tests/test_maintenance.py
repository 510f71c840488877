"""Test that compaction and vacuum leave read results unchanged, even with concurrent writes or interruptions."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from funnelwright import SchemaError, jobs
from funnelwright.plans.loading.lead_store import lead_store_table, maintain_store
from funnelwright.sources.files import Folder, OwnFiles
from funnelwright.sources.versioned_table import DEFAULT_KEEP_VERSIONS, VersionedTable
from funnelwright.sources.workspace import run_concurrently
from funnelwright.streaming.batch_log import BatchLog
from funnelwright.streaming.job import COMPACTION_MIN_FOLDERS, StreamJob
from tests.support.results import rows
from tests.support.tables import make_df, lead, write_rows, write_tables

JUNE, JULY = date(2026, 6, 1), date(2026, 7, 1)


@pytest.fixture
def batch(spark):
    return lambda batch_id, *days: make_df(
        spark, "day date, n long", [(day, batch_id) for day in days or [JULY]]
    )


@pytest.fixture
def table(spark, tmp_path, batch):
    """Return a table with one file in the June partition and three each in the July and undated partitions."""
    versioned_table = VersionedTable(spark, str(tmp_path), "day")
    for batch_id in range(3):
        versioned_table.append(batch(batch_id, JULY, None, *[JUNE] * (batch_id == 0)))
    return versioned_table


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def test_compaction_keeps_concurrent_appends_and_skips_compacted_partitions(
    spark, tmp_path, table, batch
):
    rows_before = rows(table.read())
    june_folders = table.folders()["2026-06-01"]
    with table.compacting():
        VersionedTable(spark, str(tmp_path), "day").append(batch(9))
    assert rows(table.read()) == [*rows_before, (JULY, 9)]
    assert {
        partition: len(folders) for partition, folders in table.folders().items()
    } == {"2026-06-01": 1, "2026-07-01": 2, "undated": 1}

    table.vacuum(keep_versions=2)
    assert rows(table.read(version=table.versions()[0])) == [*rows_before, (JULY, 9)]
    table.vacuum(keep_versions=1)
    assert (
        len(list_data_files(tmp_path)) == 4
        and table.folders()["2026-06-01"] == june_folders
    )
    assert rows(table.read()) == [*rows_before, (JULY, 9)]


def test_maintenance_is_noop_on_compacted_table(tmp_path, table):
    with table.compacting(file_bytes=100):
        assert len(list_data_files(tmp_path)) == 7
    table.maintain(keep_versions=1)
    state = list_data_files(tmp_path), table.versions()
    table.maintain(keep_versions=1)
    assert (list_data_files(tmp_path), table.versions()) == state and state[1] == [4]


def test_partition_overwritten_during_compaction_keeps_new_rows(table, batch):
    with table.compacting():
        table.replace(batch(7))
    assert (
        rows(table.read(["2026-07-01"])) == [(JULY, 7)]
        and len(table.folders()["undated"]) == 1
    )


def test_concurrent_appends_commit_each_named_batch_exactly_once(
    spark, tmp_path, batch
):
    writers = [VersionedTable(spark, str(tmp_path), "day") for _ in range(12)]
    run_concurrently(
        spark,
        *(
            partial(writer.append, batch(i % 6), f"batch {i % 6}")
            for i, writer in enumerate(writers)
        ),
    )
    assert rows(writers[0].read(), "n") == [(batch_id,) for batch_id in range(6)]
    with pytest.raises(SchemaError):
        writers[0].append(batch(1).withColumn("n", F.lit("text")))


def test_vacuum_preserves_files_of_uncommitted_append(table, batch, monkeypatch):
    original_publish = Folder.publish_text

    def vacuum_then_publish(*args):
        table.vacuum(keep_versions=1)
        original_publish(*args)

    monkeypatch.setattr(Folder, "publish_text", vacuum_then_publish)
    table.append(batch(9))
    assert (JULY, 9) in rows(table.read())


@pytest.mark.parametrize("step", [(Folder, "publish_text"), (OwnFiles, "remove")])
def test_interrupted_maintenance_loses_no_data_and_completes_on_retry(
    tmp_path, table, monkeypatch, step
):
    def simulate_failure(*_, **__):
        raise OSError("stopped")

    rows_before = rows(table.read())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(*step, simulate_failure)
        table.maintain(keep_versions=1)
    assert rows(table.read()) == rows_before
    table.maintain(keep_versions=1)
    assert rows(table.read()) == rows_before and len(list_data_files(tmp_path)) == 3


def test_files_from_previous_run_are_listed_as_superseded_but_not_deleted(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "data", leads=[lead()])
    output_dir = tmp_path / "out"
    jobs.lead_store_compaction(
        spark, data_dir, batch="first", keep_versions=1, out=output_dir
    )
    [previous_file] = list_data_files(output_dir)
    for _ in range(2):
        inventory_df = jobs.lead_store_compaction(
            spark, data_dir, batch="second", keep_versions=1, out=output_dir
        )
        assert rows(inventory_df, "stored_rows", "records") == [(2, 1)]
    assert (
        len(list_data_files(output_dir) - {previous_file})
        == len(lead_store_table(spark, str(output_dir)).read().inputFiles())
        == 1
    )
    [listing_file] = (output_dir / "lead_store/superseded").glob("*.txt")
    assert previous_file.exists() and listing_file.read_text().splitlines()[0] == str(
        previous_file.parent
    )


def test_maintain_store_requires_only_table_path(spark, tmp_path, table):
    rows_before = rows(table.read())
    assert len(maintain_store(spark, str(tmp_path), keep_versions=1)) == 6 + 3
    assert rows(table.read()) == rows_before and len(table.read().inputFiles()) == 3


def test_stream_folder_count_stays_bounded_across_micro_batches(spark, tmp_path):
    entry_counts = []

    class CopyStreamJob(StreamJob):
        name, table, columns = "copy", "campaigns", ("campaign_id", "snapshot_date")

        def __init__(self):
            super().__init__(spark, tmp_path)
            self.copies = self.maintained(
                BatchLog(spark, f"{self.folder}/copies", "snapshot_date")
            )

        def transform(self, df):
            return df

        def store(self, batch_df, batch_id):
            self.copies.log(batch_df, batch_id, rebalance=False)
            entry_counts.append(len(list(Path(self.copies.path).glob("*/[!.]*"))))

        def result(self):
            return self.copies.read()

    for campaign_id in range(50):
        write_rows(
            tmp_path / f"feed/{campaign_id}.parquet",
            "campaigns",
            [(campaign_id, "name", JULY)],
        )
    stream = CopyStreamJob()
    stream.start(str(tmp_path / "feed"), files_per_batch=1).awaitTermination()
    assert rows(stream.result(), "campaign_id") == [
        (campaign_id,) for campaign_id in range(50)
    ]
    assert (
        len(entry_counts) == 50
        and max(entry_counts) <= COMPACTION_MIN_FOLDERS + 2 * DEFAULT_KEEP_VERSIONS + 1
    )
