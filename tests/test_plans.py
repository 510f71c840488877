"""Check the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from funnelwright import Dataset, jobs
from funnelwright.operators import joins, themes
from funnelwright.sources.workspace import materialize
from tests.support.tables import lead, write_tables


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans(spark, samples, plan, monkeypatch):
    """Return a helper that collects the physical plans of a job's result and every DataFrame it writes."""
    captured_plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            captured_plans.append(plan(writer._df))
            write(writer, *args, **kwargs)

        return wrapper

    def explain(job, data=samples / "sf0.001", **job_kwargs) -> str:
        captured_plans.clear()
        captured_plans.append(plan(job(spark, data, **job_kwargs)))
        return "".join(captured_plans)

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return explain


def find_file_scans(plan_text: str, table: str) -> list[str]:
    return [
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def test_scorecard_scans_each_fact_table_once_without_expanding_rows(
    spark, samples, plan
):
    plan_text = plan(jobs.scorecard_sheet(spark, samples / "sf0.001"))
    assert (
        len(find_file_scans(plan_text, "leads")),
        len(find_file_scans(plan_text, "spend")),
    ) == (1, 1)
    assert not re.search("Expand|Python|CartesianProduct|NestedLoop", plan_text)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (jobs.ad_performance_monthly, ["ad_stats", "spend"]),
        (jobs.ad_attribution_coverage, ["ad_stats", "spend"]),
        (jobs.click_to_conversion_funnel, ["ad_stats", "leads"]),
        (jobs.country_trend_report, ["ad_stats", "leads", "spend"]),
        (jobs.person_identity_clusters, ["leads"]),
        (jobs.market_span_totals, ["leads", "spend"]),
        (jobs.lead_enrichment, ["leads"]),
        (jobs.ad_name_near_matches, ["ad_stats", "spend"]),
        (jobs.pooled_spend_allocation, ["leads", "spend"]),
        (jobs.scorecard_change_intervals, ["leads"]),
        (jobs.country_analysis_run, ["ad_stats", "leads", "spend"]),
    ],
)
def test_job_scans_each_fact_table_once(all_plans, job, tables):
    plan_text = all_plans(job)
    assert [len(find_file_scans(plan_text, table)) for table in tables] == [1] * len(
        tables
    )
    assert not re.search(
        "SinglePartition|Python|Arrow|CartesianProduct|NestedLoop", plan_text
    )


def test_every_upsert_batch_scans_its_source_once(all_plans, tmp_path):
    assert [
        len(find_file_scans(all_plans(jobs.lead_upsert, out=tmp_path), "leads"))
        for _ in range(2)
    ] == [1, 1]


def test_upsert_above_broadcast_limit_joins_without_shuffling_full_rows(
    all_plans, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    data = write_tables(tmp_path / "data", leads=[lead("ann"), lead("bo")])
    plan_text = "".join(
        all_plans(jobs.lead_upsert, data, out=tmp_path) for _ in range(2)
    )
    shuffle_plans = [
        p
        for p in plan_text.split("== Physical Plan ==")
        if re.search("SortMergeJoin|ShuffledHashJoin", p)
    ]
    assert ["email" in p for p in shuffle_plans] == [False]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.click_to_conversion_funnel, "ad_stats"),
        (jobs.top_keywords, "keyword_stats"),
    ],
)
def test_date_range_is_pushed_down_to_daily_stats_scan(all_plans, job, table):
    [scan] = find_file_scans(all_plans(job), table)
    assert (
        "GreaterThanOrEqual(stat_date,2024-01-01)" in scan
        and "LessThan(stat_date,2026-07-01)" in scan
    )


def test_filters_are_pushed_down_and_date_is_parsed_once(spark, samples, plan):
    plan_text = plan(jobs.paid_funnel(spark, samples / "sf0.001"))
    [scan] = find_file_scans(plan_text, "leads")
    assert "EqualTo(junk,false)" in scan and "In(first_source" in scan
    assert "landing_url" not in scan and "converted_raw" not in scan
    assert plan_text.count("d MMM yyyy") == 1


def test_loaded_leads_are_partition_pruned_by_month_and_not_reparsed(
    spark, tmp_path, plan
):
    raw_path = write_tables(tmp_path / "raw", leads=[lead()])
    jobs.load_leads(spark, raw_path, out=tmp_path)
    data = Dataset(
        raw_path, tables={"leads": spark.read.parquet(str(tmp_path / "leads.parquet"))}
    )
    for job in (jobs.paid_funnel, jobs.scorecard_sheet, jobs.family_funnel_report):
        plan_text = plan(job(spark, data))
        assert re.search(
            r"PartitionFilters: \[[^\]]*2026-0[67]-01",
            find_file_scans(plan_text, "leads")[0],
        )
        assert "created_raw" not in plan_text


@pytest.mark.parametrize("inline_rules", [100, 0])
def test_theme_reports_scan_loaded_leads_once_with_partition_pruning(
    spark, tmp_path, monkeypatch, all_plans, inline_rules
):
    monkeypatch.setattr(themes, "INLINE_RULES", inline_rules)
    raw_path = write_tables(tmp_path / "raw", leads=[lead()])
    jobs.load_leads(spark, raw_path, out=tmp_path)
    data = Dataset(
        raw_path, tables={"leads": spark.read.parquet(str(tmp_path / "leads.parquet"))}
    )
    family_jobs = (
        jobs.family_funnel_report,
        jobs.family_market_matrix,
        jobs.family_method_agreement,
    )
    for job in (
        *family_jobs,
        jobs.paid_product_funnel,
        jobs.brand_product_funnel,
        jobs.country_deep_dive_report,
    ):
        scans = find_file_scans(all_plans(job, data), "leads")
        assert len({re.sub(r"#\d+|^\W+", "", scan) for scan in scans}) == 1
        assert len(scans) == 1 or job is jobs.family_market_matrix
        assert re.search(r"PartitionFilters: \[[^\]]*202[4-7]", scans[0])


def test_family_matrix_and_total_row_share_one_scan(spark, samples, plan):
    matrix_df = jobs.family_market_matrix(spark, samples / "sf0.001")
    matrix_df.collect()
    assert (
        len(
            find_file_scans(plan(matrix_df).partition("== Initial Plan ==")[0], "leads")
        )
        == 1
    )


def test_top_k_limit_is_applied_before_shuffle(spark, samples, plan):
    assert re.search(
        r"WindowGroupLimit .* 40, Partial",
        plan(jobs.top_landing_pages(spark, samples / "sf0.001")),
    )


def test_join_broadcasts_only_small_dimensions_and_splits_skewed_partitions(
    spark, configure, monkeypatch, plan
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.when(F.col("id") % 4 > 0, 7).otherwise(F.col("id") % 1000)
    facts_df = spark.range(0, 100_000, 1, 8).select(
        skewed_key.alias("ad_group_id"), F.xxhash64("id")
    )
    themes_df = materialize(
        spark.range(1000).selectExpr("id AS ad_group_id", "'ALPHA' AS product"), "test"
    )
    assert "BroadcastHashJoin" in plan(joins.with_mapped_product(facts_df, themes_df))

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    joined_df = joins.with_mapped_product(facts_df, themes_df)
    assert joined_df.toArrow().num_rows == 100_000
    plan_text = plan(joined_df)
    assert "skew=true" in plan_text and "Broadcast" not in plan_text
