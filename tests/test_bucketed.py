"""Tests that bucketing leads by person preserves results, avoids a shuffle and is not skewed by a hot key (a reseller)."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from funnelwright import jobs
from funnelwright.plans.people.histories import (
    build_person_histories,
    leads_by_person_store,
)
from funnelwright.sources.bucketed import BucketedStore
from funnelwright.sources.dataset import read_table
from tests.support.results import rows
from tests.support.tables import lead, write_tables

BUCKETS = 8
LEADS = [
    lead(person)
    for number in range(400)
    for person in (f"p{number % 150}", "reseller", None)
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("bucketed")
    data_dir = write_tables(base_dir / "data", leads=LEADS + LEADS[:30])
    output_dir = base_dir / "the team's reports"
    jobs.person_histories(spark, data_dir, buckets=BUCKETS, out=output_dir)
    return data_dir, output_dir


def test_stores_all_rows_in_balanced_buckets(spark, loaded):
    data_dir, output_dir = loaded
    assert rows(leads_by_person_store(spark, output_dir).read()) == rows(
        read_table(spark, data_dir, "leads")
    )
    row_counts = [
        pq.read_metadata(file).num_rows for file in output_dir.rglob("*.parquet")
    ]
    assert len(row_counts) == 2 * BUCKETS and max(row_counts) < len(LEADS) / BUCKETS
    assert not spark.catalog.listTables()


def test_new_session_returns_same_histories_and_shuffles_only_hot_key_partial_aggregates(
    spark, loaded, capsys
):
    data_dir, output_dir = loaded
    histories_df = jobs.person_histories(
        spark.newSession(), "no such folder", reload=False, out=output_dir
    )
    histories_df.explain()
    regular_plan, _, hot_key_plan = capsys.readouterr().out.partition("FileScan")
    assert "Exchange" not in regular_plan and hot_key_plan.count("Exchange") == 1
    assert hot_key_plan.partition("Exchange")[2].count("HashAggregate") == 3
    assert rows(histories_df) == rows(
        build_person_histories(read_table(spark, data_dir, "leads"))
    )


def test_email_filter_prunes_to_one_bucket(spark, loaded, capsys):
    person_df = jobs.person_histories(
        spark, loaded[0], reload=False, out=loaded[1]
    ).filter("clean_email = 'p7@mail.example'")
    person_df.explain()
    assert f"SelectedBucketsCount: 1 out of {BUCKETS}" in capsys.readouterr().out
    assert rows(person_df, "deliveries", "records") == [(4, 3)]


def test_failed_load_preserves_previous_data(spark, tmp_path):
    store = BucketedStore(spark, str(tmp_path))
    df = spark.range(20).withColumn("key", F.col("id") % 3)
    with pytest.raises(FileNotFoundError):
        store.read()
    store.load(df, "key", "id", buckets=2)
    with pytest.raises(Exception, match="stopped"):
        store.load(
            df.withColumn("note", F.raise_error("stopped").cast("string")),
            "key",
            "id",
            buckets=2,
        )
    assert rows(store.read()) == rows(df)
