"""Test how report and table sinks handle reruns, empty results and failed writes."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from funnelwright.sources.files import Folder
from funnelwright.sources.sinks import ReportStore
from funnelwright.sources.versioned_table import VersionedTable
from tests.support.results import rows
from tests.support.tables import make_df

JUNE, JULY = date(2026, 6, 1), date(2026, 7, 1)
REPORT_SCHEMA = "report string, month date, note string"


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_rerun_overwrites_only_target_partition(spark, tmp_path, file_format):
    store = ReportStore(spark, str(tmp_path), ["report", "month"], file_format)
    other_rows = [("a", JUNE, None), ("a", JUNE, ""), ("b", JULY, ' "two",\nlines ')]
    initial_df = make_df(spark, REPORT_SCHEMA, [*other_rows, ("a", JULY, "old")])
    store.save(initial_df)
    store.save(
        make_df(spark, REPORT_SCHEMA, [("a", JULY, "new")]), report=["a"], month=[JULY]
    )
    assert rows(store.read(initial_df.schema)) == [
        *other_rows[:2],
        ("a", JULY, "new"),
        other_rows[2],
    ]
    assert rows(store.read(initial_df.schema, report=["b"])) == other_rows[2:]


@pytest.mark.parametrize("name", ["plain", "Côte d'Ivoire", "../a=b%20 [*]"])
def test_empty_result_clears_target_partition(spark, tmp_path, name):
    store = ReportStore(spark, str(tmp_path), ["report", "month"])
    initial_df = make_df(
        spark, REPORT_SCHEMA, [(name, JUNE, "kept"), (name, JULY, "stale")]
    )
    store.save(initial_df)
    for _ in range(2):
        store.save(initial_df.limit(0), report=[name, "never saved"], month=[JULY])
        assert rows(store.read(initial_df.schema)) == [(name, JUNE, "kept")]


def test_update_rewrites_only_affected_month_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "day")
    table.replace(
        make_df(spark, "day date, n long", [(JUNE, 1), (JULY, 2), (None, 3)]),
        progress="first",
    )
    old_dirs = table.folders()
    updated = table.merge(
        make_df(spark, "day date, n long", [(date(2026, 7, 9), 4)]),
        lambda old, new: old.union(new),
    )
    assert (
        updated
        == {month for month, dirs in table.folders().items() if dirs != old_dirs[month]}
        == {"2026-07-01"}
    )
    assert rows(table.read(), "n") == [(1,), (2,), (3,), (4,)]
    assert table.superseded() == [
        f"{tmp_path}/{old_dirs['2026-07-01'][0]}",
        f"{tmp_path}/versions/{1:012d}.json",
    ]

    table.replace(table.read().limit(0), partitions=["2026-07-01", "undated"])
    assert rows(table.read()) == [(JUNE, 1)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "day")
    table.replace(
        make_df(spark, "day date, n long", [(JUNE, 1), (JULY, 2)]), progress=1
    )
    failing_df = table.read().withColumn(
        "n", F.when(F.col("n") == 1, 5).otherwise(F.raise_error("lost executor"))
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df, progress=2)
    assert (rows(table.read()), table.progress()) == ([(JUNE, 1), (JULY, 2)], 1)


def test_published_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "é")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "other")
    assert folder.read_text("1.json") == "é"
