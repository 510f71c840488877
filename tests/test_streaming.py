"""Streaming results must match batch results for any arrival order and after a failure before the checkpoint commit."""

import os
import random
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from funnelwright import Dataset, SchemaError, jobs
from funnelwright.sources.dataset import read_table
from funnelwright.sources.schemas import SCHEMAS
from funnelwright.sources.versioned_table import VersionedTable
from funnelwright.streaming.costs import AdRollingRates, MarketSpend
from funnelwright.streaming.funnels import ConversionHorizons, MarketFunnel
from funnelwright.streaming.intake import LeadIngestion
from funnelwright.streaming.sessions import IDS_PER_RUN, EnquirySessions
from tests.support.awkward import EdgeCaseTableGenerator
from tests.support.results import assert_same_rows, rows, run_reference_sql
from tests.support.tables import (
    make_ad_stat,
    make_arrow_table,
    lead,
    spend,
    make_table_df,
    write_rows,
    write_tables,
)

STREAMS = [
    (LeadIngestion, None, jobs.stream_lead_intake),
    (MarketFunnel, "country_market", jobs.stream_market_funnel),
    (ConversionHorizons, None, jobs.stream_conversion_horizons),
    (EnquirySessions, None, jobs.stream_enquiry_sessions),
    (MarketSpend, "markets", jobs.stream_market_spend),
    (AdRollingRates, None, jobs.stream_ad_rolling_rates),
]
LAYOUTS = ["flat", "partitioned", "partitioned feed"]


@pytest.fixture(scope="module")
def tables():
    return EdgeCaseTableGenerator(seed=2).all()


@pytest.mark.parametrize(("stream", "fixed_table", "job"), STREAMS)
def test_recovers_without_loss_or_duplicates_after_failure_before_checkpoint(
    spark, configure, tmp_path, tables, stream, fixed_table, job
):
    class FailingStream(stream):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("stopped before the checkpoint")

    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    data_dir = write_tables(tmp_path / "data", **tables)
    feed_dir = tmp_path / "feed"
    stream_args = [
        spark,
        *([read_table(spark, data_dir, fixed_table)] if fixed_table else []),
        tmp_path / "out",
    ]
    batches = [tables[stream.table][part::3] for part in range(3)]

    for part in (0, 1):
        write_rows(feed_dir / f"{part}.parquet", stream.table, batches[part])
    with pytest.raises(StreamingQueryException, match="stopped before the checkpoint"):
        FailingStream(*stream_args).start(
            str(feed_dir), files_per_batch=1
        ).awaitTermination()
    assert not stream(*stream_args).result().isEmpty()

    write_rows(feed_dir / "2.parquet", stream.table, batches[2])
    resumed_df = job(spark, data_dir, feed=str(feed_dir), out=tmp_path / "out")
    assert_same_rows(rows(resumed_df), run_reference_sql(job, data_dir)[1])


def test_late_enquiry_merges_two_stored_sessions(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    write_rows(
        feed_dir / "0.parquet",
        "leads",
        [lead("ann", "2025-01-10"), lead("ann", "2025-03-10", lag=1)],
    )
    stream = EnquirySessions(spark, tmp_path)
    query = stream.start(str(feed_dir), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert rows(stream.result(), "records", "has_conversion") == [
            (1, False),
            (1, True),
        ]
        write_rows(feed_dir / ".arriving", "leads", [lead("ann", "2025-02-09")])
        (feed_dir / ".arriving").rename(feed_dir / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(stream.result(), "records", "has_conversion") == [(3, True)]


def test_quarantine_keeps_rejection_reason_and_raw_columns(spark, tmp_path):
    # Synthetic records: one valid and two deliberately corrupted.
    leads = [lead(), lead(email="\xa0"), lead(None, created_raw="31 Feb 2025")] * 2
    ingestion = LeadIngestion(spark, tmp_path)
    ingestion.catch_up(write_tables(tmp_path / "data", leads=leads))
    assert rows(ingestion.accepted(), "email") == [("ann@mail.example",)]
    assert rows(ingestion.quarantined(), "outcome", "created_raw") == [
        ("no_created_date", "31 Feb 2025"),
        ("no_email", "10 Jul 2026 12:00:00"),
    ]


def test_table_is_replayed_exactly_once_in_multiple_batches(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", spend=[spend("10")] * 6)
    for _ in range(2):
        assert rows(
            jobs.stream_market_spend(spark, data_dir, out=tmp_path), "cost_usd"
        ) == [(60,)]
    checkpoint_dir = tmp_path / "market_spend/checkpoint"
    assert len(list(checkpoint_dir.glob("commits/[0-9]*"))) == 3
    assert (
        len(list(checkpoint_dir.glob("state/0/[0-9]*"))) == MarketSpend.state_partitions
    )
    assert (
        SparkSession.getActiveSession().conf.get("spark.sql.shuffle.partitions") == "8"
    )


@pytest.mark.parametrize("as_feed", [False, True])
def test_late_file_is_processed_regardless_of_modification_time(
    spark, tmp_path, as_feed
):
    table_dir = tmp_path / "data/ad_stats.parquet"
    options = {"feed": str(table_dir) if as_feed else None, "out": tmp_path}
    for part in range(2):
        write_rows(table_dir / f"{part}.parquet", "ad_stats", [make_ad_stat()])
    jobs.stream_ad_rolling_rates(spark, table_dir.parent, **options)
    write_rows(table_dir / "late part.parquet", "ad_stats", [make_ad_stat()])
    os.utime(table_dir / "late part.parquet", (1e9, 1e9))
    assert (
        rows(
            jobs.stream_ad_rolling_rates(spark, table_dir.parent, **options),
            "ad_clicks",
        )
        == [(30,)] * 4
    )
    assert (tmp_path / "ad_rolling_rates/replay").exists() != as_feed


def test_rewritten_or_computed_table_streams_only_new_rows(spark, tmp_path):
    for row_count in (1, 2):
        data_dir = write_tables(tmp_path / "data", spend=[spend("10")] * row_count)
        assert rows(
            jobs.stream_market_spend(spark, data_dir, out=tmp_path), "cost_usd"
        ) == [(10 * row_count,)]
    computed_dataset = Dataset(
        data_dir, tables={"spend": make_table_df(spark, "spend", [spend("10")] * 3)}
    )
    assert rows(
        jobs.stream_market_spend(spark, computed_dataset, out=tmp_path), "cost_usd"
    ) == [(30,)]


@pytest.fixture(scope="module")
def grown(request, spark, tables, tmp_path_factory):
    """Yield futures of (actual, expected) rows for each stream, rerun after files are added. Cases run concurrently."""
    root = tmp_path_factory.mktemp("layouts")
    pool = ThreadPoolExecutor(max_workers=6)
    full_data_dir = write_tables(root / "whole", **tables)
    partition_columns = {
        "leads": "product_line",
        "spend": "lead_type",
        "ad_stats": "network",
    }

    def run_case(stream, job, layout):
        case_dir = root / f"{stream.name}-{layout}"
        column = partition_columns[stream.table]
        table_dir = case_dir / f"{stream.table}.parquet"
        records = make_arrow_table(
            SCHEMAS[stream.table], tables[stream.table]
        ).to_pylist()
        for lookup in ("markets", "country_market"):
            write_rows(
                case_dir / f"{lookup}.parquet",
                lookup,
                pq.read_table(f"{full_data_dir}/{lookup}.parquet").to_pylist(),
            )
        for is_late in (False, True):
            batch = [
                row
                for row in records
                if (row[column] in ("AD_GROUP", "All Leads", "SEARCH")) == is_late
            ]
            pq.write_to_dataset(
                make_arrow_table(SCHEMAS[stream.table], batch),
                table_dir,
                None if layout == "flat" else [column],
            )
            result_df = job(
                spark,
                case_dir,
                feed=str(table_dir) if layout == "partitioned feed" else None,
                out=case_dir / "out",
            )
        return rows(result_df), run_reference_sql(job, full_data_dir)[1]

    streams_by_job = {job: stream for stream, _, job in STREAMS}
    cases = [
        item.callspec.params
        for item in request.session.items
        if "grown" in item.fixturenames
    ]
    yield {
        (case["job"], case["layout"]): pool.submit(
            run_case, streams_by_job[case["job"]], **case
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("job", [job for _, _, job in STREAMS])
def test_result_is_independent_of_table_layout(grown, job, layout):
    assert_same_rows(*grown[job, layout].result())


@pytest.mark.parametrize(
    "job", [jobs.stream_market_funnel, jobs.stream_conversion_horizons]
)
def test_batch_writes_only_new_or_changed_people(spark, tmp_path, job):
    data_dir = write_tables(tmp_path / "data")
    initial_leads = [lead("ann"), lead("bo", lag=3)]
    for part, batch in enumerate(
        [initial_leads, initial_leads, [*initial_leads, lead("ann", lag=9)]]
    ):
        write_rows(tmp_path / f"feed/{part}.parquet", "leads", batch)
        job(spark, data_dir, feed=str(tmp_path / "feed"), out=tmp_path / "out")
    [people_dir] = (tmp_path / "out").glob("*/people")
    written_df = (
        VersionedTable(spark, str(people_dir))
        .read()
        .selectExpr("batch_id", "left(clean_email, 2)")
    )
    assert rows(written_df) == [(0, "an"), (0, "bo"), (2, "an")]


@pytest.fixture
def partitions_read(monkeypatch, tmp_path):
    """Record partitions read, by table name. Track only this test's tables, as other streams may still be running."""
    original_read = VersionedTable.read
    partitions_by_table = defaultdict(set)

    def spy_read(table, partitions=None):
        if table.path.startswith(f"{tmp_path}/"):
            partitions_by_table[table.path.rpartition("/")[2]].update(
                table.folders() if partitions is None else partitions
            )
        return original_read(table, partitions)

    monkeypatch.setattr(VersionedTable, "read", spy_read)
    return partitions_by_table


def test_single_row_batch_reads_only_nearby_month_partitions(
    spark, tmp_path, partitions_read
):
    history = [
        lead("ann", date(2025, month, 5), lead_id=month) for month in range(1, 13, 2)
    ]
    for part, batch in enumerate([history, [lead("ann", "2025-07-01", lead_id=20)]]):
        write_rows(tmp_path / f"feed/{part}.parquet", "leads", batch)
        EnquirySessions(spark, tmp_path).start(
            str(tmp_path / "feed")
        ).awaitTermination()
    nearby_months = {f"2025-0{month}-01" for month in range(4, 8)}
    assert partitions_read == {
        "sessions": nearby_months,
        "enquiries": set(),
        "records": {"0"},
    }


def test_long_running_session_and_late_conversion_read_only_two_record_buckets(
    spark, tmp_path, partitions_read
):
    def make_enquiry(person, step, **overrides):
        day = date(2024, 1, 1) + timedelta(20 * step)
        return lead(person, day, lead_id=step * IDS_PER_RUN + len(person), **overrides)

    history = [
        make_enquiry(person, step)
        for person, steps in (("reseller", 20), ("cy", 5))
        for step in range(steps)
    ]
    stream = EnquirySessions(spark, tmp_path)
    sessions_dir = f"{tmp_path}/enquiry_sessions/sessions"
    partition_dirs = []
    updates = [make_enquiry("reseller", 20), make_enquiry("ann", 3, lag=300)]
    for part, batch in enumerate([[*history, make_enquiry("ann", 3)], updates]):
        write_rows(tmp_path / f"feed/{part}.parquet", "leads", batch)
        stream.start(str(tmp_path / "feed")).awaitTermination()
        partition_dirs.append(
            VersionedTable(spark, sessions_dir).folders()["until-2024-03-01"]
        )
    assert (partitions_read["enquiries"], partitions_read["records"]) == (
        set(),
        {"3", "20"},
    )
    assert partition_dirs[0] == partition_dirs[1]
    assert rows(stream.result(), "records", "has_conversion") == [
        (1, True),
        (5, False),
        (21, False),
    ]


def test_batch_with_only_new_sessions_does_not_read_record_log(
    spark, tmp_path, partitions_read
):
    batches = [
        [lead("ann", "2025-01-05", lead_id=1)],
        [lead("ann", "2025-03-05", lead_id=1), lead("bo", lead_id=2)],
    ]
    for part, batch in enumerate(batches):
        write_rows(tmp_path / f"feed/{part}.parquet", "leads", batch)
        EnquirySessions(spark, tmp_path).start(
            str(tmp_path / "feed")
        ).awaitTermination()
    assert partitions_read["records"] == set()
    assert rows(EnquirySessions(spark, tmp_path).result(), "records") == [(1,)] * 3


def test_session_merge_joins_record_log_once_and_handles_malformed_records(
    spark, tmp_path, monkeypatch
):
    def spy_replace(sessions_df, *args, **kwargs):
        plans.append(sessions_df._jdf.queryExecution().optimizedPlan().toString())
        original_replace(sessions_df, *args, **kwargs)

    early = [lead("ann", "2025-01-10", lead_id=lead_id) for lead_id in (1, 2, 3)]
    late = [lead("ann", "2025-03-10", lead_id=lead_id) for lead_id in (3, 4)]
    bridging = [lead("ann", "2025-02-09", lead_id=lead_id) for lead_id in (1, 4, 5)]
    # These records are deliberately corrupted.
    malformed = [
        lead("ann", "2025-02-09") | {"lead_id": None},
        lead(None, lead_id=6),
        lead("ann", created_raw="n/a"),
    ]
    stream = EnquirySessions(spark, tmp_path)
    plans = []
    original_replace = stream._sessions.replace
    monkeypatch.setattr(stream._sessions, "replace", spy_replace)
    for part, batch in enumerate([early + late, (early + bridging + malformed) * 2]):
        write_rows(tmp_path / f"feed/{part}.parquet", "leads", batch)
        stream.start(str(tmp_path / "feed")).awaitTermination()
    assert rows(stream.result()) == [
        ("ann@mail.example", date(2025, 1, 10), date(2025, 3, 10), 6, False)
    ]
    assert plans[1].count("- Join ") == 1


def test_record_with_changed_date_is_counted_once_when_sessions_extend_and_merge(
    spark, tmp_path
):
    rng = random.Random(4)
    enquiries = [
        lead(
            f"p{rng.randrange(8)}",
            date(2025, 1, 1) + timedelta(rng.randrange(700)),
            lead_id=rng.randrange(15),
        )
        for _ in range(300)
    ]
    data_dir = write_tables(tmp_path, leads=enquiries)
    assert (
        rows(jobs.stream_enquiry_sessions(spark, data_dir))
        == run_reference_sql(jobs.stream_enquiry_sessions, data_dir)[1]
    )


def test_rejects_feed_mixing_files_and_partition_directories(spark, tmp_path):
    for relative_path in ("0.parquet", "day=1/0.parquet"):
        write_rows(tmp_path / "feed" / relative_path, "leads", [lead()])
    with pytest.raises(ValueError, match="mixes partition folders"):
        jobs.stream_lead_intake(
            spark, tmp_path, feed=str(tmp_path / "feed"), out=tmp_path
        )


def test_rejects_feed_with_wrong_schema(spark, tmp_path):
    write_rows(tmp_path / "feed/0.parquet", "ad_stats", [make_ad_stat()])
    with pytest.raises(SchemaError, match="lead_id is missing"):
        jobs.stream_lead_intake(
            spark, tmp_path, feed=str(tmp_path / "feed"), out=tmp_path
        )
