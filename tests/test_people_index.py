"""Test that the bitmap index, refreshed incrementally from new files, exactly matches a full recount."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from funnelwright import Dataset, Rules, jobs
from funnelwright.operators.bitmaps import (
    PersonDictionary,
    build_bitmaps,
    count_members,
)
from funnelwright.plans.scorecards.people_index import ALL_MARKETS, PeopleIndex
from funnelwright.sources.dataset import read_table
from funnelwright.sources.versioned_table import VersionedTable
from tests.support.awkward import EdgeCaseTableGenerator
from tests.support.results import rows
from tests.support.tables import make_df, lead, write_rows, write_tables

JUN, JUL = date(2026, 6, 1), date(2026, 7, 1)
SUMMER_PERIODS = {"summer": [JUN, JUL]}


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that adds a file to the dataset's leads directory and returns the dataset path."""
    data_dir = write_tables(tmp_path / "data")
    (tmp_path / "data/leads.parquet").unlink()

    def add_leads_file(name, leads):
        write_rows(tmp_path / f"data/leads.parquet/{name}.parquet", "leads", leads)
        return data_dir

    return add_leads_file


def get_summer_counts(index):
    return rows(
        index.counts(SUMMER_PERIODS).filter(F.col("market") == ALL_MARKETS),
        "valid_leads",
        "valid_conversions",
    )


def test_multi_page_bitmap_union_matches_python_set_union(spark, tmp_path):
    rng = random.Random(5)
    groups = {group: set(rng.sample(range(90_000), 40_000)) for group in range(3)}
    members_df = make_df(
        spark,
        "part long, person long",
        [(group, person) for group, people in groups.items() for person in people],
    )
    positions_df = PersonDictionary(spark, str(tmp_path)).places(
        members_df.select("person").distinct()
    )
    bitmaps_df = build_bitmaps(members_df.join(positions_df, "person"), ["part"])
    assert positions_df.select("page").distinct().count() > 2
    assert rows(
        count_members(bitmaps_df.withColumn("part", F.col("part") % 2), ["part"])
    ) == [
        (0, len(groups[0] | groups[2])),
        (1, len(groups[1])),
    ]


def test_bit_positions_are_stable_and_unique(spark, tmp_path):
    assignments = set()
    for people_df in (spark.range(0, 60), spark.range(40, 100)):
        positions_df = PersonDictionary(spark, str(tmp_path)).places(
            people_df.toDF("person")
        )
        assignments.update(rows(positions_df, "person", "page.*", "bit"))
    assert len(assignments) == len({row[1:] for row in assignments}) == 100


def test_incremental_index_matches_full_recount_without_reading_leads(
    spark, tmp_path, deliver
):
    leads = EdgeCaseTableGenerator(seed=3).leads()
    for batch_id in range(2):
        data_dir = deliver(batch_id, leads[batch_id::2] + leads[:50])
        PeopleIndex(spark, tmp_path).refresh(data_dir)
    dataset_without_leads = Dataset(
        tables={
            table: read_table(spark, data_dir, table) for table in ("markets", "spend")
        }
    )
    result_df = jobs.indexed_span_totals(
        spark, dataset_without_leads, refresh=False, out=tmp_path
    )
    expected_df = jobs.market_span_totals(spark, data_dir)
    assert rows(result_df.filter(F.col("market") != ALL_MARKETS)) == rows(expected_df)


def test_refresh_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path, deliver, monkeypatch
):
    index = PeopleIndex(spark, tmp_path)
    index.refresh(deliver("first", [lead("ann", JUN), lead("ann", JUL)]))
    folders_before = index.sets.folders()
    data_dir = deliver("second", [lead("ann", JUL, lag=2), lead("bo", JUL)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "merge", lambda *_: 1 / 0)
        index.refresh(data_dir)
    assert get_summer_counts(index) == [(1, 0)]

    index.refresh(data_dir)
    folders_after = index.sets.folders()
    assert get_summer_counts(index) == [(2, 1)]
    assert [
        month
        for month in folders_after
        if folders_after[month] != folders_before[month]
    ] == [str(JUL)]
    index.refresh(data_dir)
    assert index.sets.folders() == folders_after


def test_refresh_rebuilds_bitmaps_when_rules_change(spark, tmp_path, deliver):
    data_dir = deliver(
        "only", [lead("ann", JUN, lag=1), lead("bo", JUL, product_line="OTHER")]
    )
    PeopleIndex(spark, tmp_path).refresh(data_dir)
    index = PeopleIndex(spark, tmp_path, Rules(product_line="OTHER"))
    index.refresh(data_dir)
    assert get_summer_counts(index) == [(1, 0)]
