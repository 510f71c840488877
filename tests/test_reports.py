"""Test saved reports with non-default arguments against hand-calculated expected values."""

from dataclasses import replace
from datetime import date

from funnelwright import DEFAULT_RULES, Period, jobs
from funnelwright.plans.scorecards.reruns import FunnelReports
from funnelwright.sources.dataset import read_table
from tests.support.results import rows, values
from tests.support.tables import BING, GOOGLE, make_ad_stat, lead, spend, write_tables

MARCH = date(2026, 3, 1)


def read_parquet(spark, path):
    return spark.read.parquet(str(path))


def test_scorecard_metrics_labels_and_missing_market_warning(spark, tmp_path, caplog):
    leads = [
        lead("ann", "2026-01-10"),
        lead("ann", "2026-03-10"),
        lead("ann", "2026-03-11", lag=2, user_type="existing customer"),
        lead("bo", "2025-03-31", lag=2),
        lead("cy", "2025-03-01"),
    ]
    spend_rows = [
        spend("1000.25", "1.25", "2026-03-01"),
        spend("95.25", "7", "2026-03-02", lead_type="Trial Leads"),
        spend("500", "1.25", "2026-03-03", product="GAM"),
        spend("1000", "0", "2025-03-03", source_medium=BING),
    ]
    data = write_tables(tmp_path / "data", leads=leads, spend=spend_rows)
    scorecard_df = jobs.market_scorecard(spark, data, month=MARCH, out=tmp_path)

    assert scorecard_df.count() == 2 * 3 * 7
    assert "['Rest Of Europe', 'Empty']" in caplog.text
    saved_df = read_parquet(spark, tmp_path / "scorecards").filter("market = 'Italy'")
    assert rows(
        saved_df.filter("report = 'market_month'"), "metric", "cell_text", "trend"
    ) == [
        ("qualified_conversions", "—", "down"),
        ("qualified_leads", "1 (-50%)", "down"),
        ("sem_conversions", "—", "down"),
        ("sem_leads", "3", "flat"),
        ("sem_spend", "$1,096 (+10%)", "flat"),
        ("valid_conversions", "1 (+0%)", "flat"),
        ("valid_leads", "1 (-50%)", "down"),
    ]
    assert values(
        saved_df.filter("report = 'market_ytd' AND metric = 'qualified_leads'"),
        "current_value",
    ) == [1]


def test_scorecards_for_same_month_do_not_overwrite_each_other(spark, tmp_path):
    initial_data = write_tables(
        tmp_path / "first", leads=[lead("ann"), lead("di", country="India")]
    )
    updated_data = write_tables(tmp_path / "second", leads=[lead("ann"), lead("bo")])
    for job in (
        jobs.family_scorecard,
        jobs.market_scorecard,
        jobs.excluded_country_scorecard,
    ):
        job(spark, initial_data, out=tmp_path)
    jobs.market_scorecard(spark, updated_data, ytd=False, out=tmp_path)

    lead_totals_df = (
        read_parquet(spark, tmp_path / "scorecards")
        .filter("metric = 'valid_leads'")
        .groupBy("report")
        .sum("current_value")
    )
    assert dict(rows(lead_totals_df)) == {
        "market_month": 2,
        "market_ytd": 1,
        "family_IDM": 0,
        "family_SIEM": 1,
        "excluded_month": 1,
        "excluded_ytd": 1,
    }


def test_every_missing_market_is_reported(spark, tmp_path, caplog):
    markets = [(f"Market {i}", "owner", f"Key {i}", i) for i in range(60)]
    jobs.market_scorecard(
        spark, write_tables(tmp_path / "data", markets=markets), out=tmp_path
    )
    assert "60 markets" in caplog.text and "'Market 59'" in caplog.text
    assert rows(read_parquet(spark, tmp_path / "missing_markets"), "sort_order") == [
        (i,) for i in range(60)
    ]


def test_renaming_family_removes_stale_reports_and_sheets_for_rerun_month(
    spark, tmp_path
):
    leads = [lead("ann", MARCH), lead("ann"), lead("bo"), lead("cy", "2025-07-01")]
    for family, month in (("Old/Name", MARCH), ("Old/Name", None), ("New", None)):
        data = write_tables(
            tmp_path / family, leads=leads, product_families=[("alpha", family, None)]
        )
        jobs.family_scorecard(spark, data, month=month, out=tmp_path)
        jobs.family_scorecard_sheet(spark, data, month=month, out=tmp_path)
    for folder in ("scorecards", "family_sheets"):
        reports_df = (
            read_parquet(spark, tmp_path / folder)
            .select("report_month", "family")
            .distinct()
        )
        assert rows(reports_df) == [(MARCH, "Old/Name"), (date(2026, 7, 1), "New")]
    sheet_df = read_parquet(spark, tmp_path / "family_sheets").filter("family = 'New'")
    assert values(sheet_df, "valid_leads") == ["—", "2 (+100%)", "—"]
    assert values(sheet_df, "valid_leads_trend") == ["flat", "up", "flat"]


def test_funnel_reports_are_deleted_only_when_withdrawn_or_rerun_without_leads(
    spark, tmp_path
):
    data = write_tables(tmp_path / "data", leads=[lead("ann", MARCH), lead("bo")])
    july = date(2026, 7, 1)
    jobs.funnel_reports(spark, data, out=tmp_path)
    assert jobs.funnel_reports(spark, data, months=[july], out=tmp_path).count() == 4

    reports = FunnelReports(spark, read_table(spark, data, "country_market"), tmp_path)
    reports.withdraw(["valid"], [MARCH])
    remaining_reports = rows(reports.read(), "report", "report_month")
    assert remaining_reports == [
        ("qualified", MARCH),
        ("qualified", july),
        ("valid", july),
    ]
    rerun_df = jobs.funnel_reports(
        spark, write_tables(tmp_path / "none"), reports=["qualified"], out=tmp_path
    )
    assert rows(rerun_df) == [("valid", july, "Italy", 1, 0)]


def test_span_totals_deduplicate_people_and_change_drivers_support_single_month(
    spark, tmp_path
):
    data = write_tables(
        tmp_path, leads=[lead("ann", MARCH), lead("ann"), lead("bo", "2026-02-01")]
    )
    totals_df = jobs.market_span_totals(
        spark, data, spans={"fairs": [date(2026, 3, 15), date(2026, 7, 1)], "none": []}
    )
    assert rows(totals_df.filter("market = 'Italy'"), "span_name", "valid_leads") == [
        ("fairs", 1),
        ("none", 0),
    ]
    changes_df = jobs.scorecard_change_drivers(spark, data, month=MARCH, ytd=False)
    assert rows(changes_df, "current_leads", "lead_points") == [(1.0, None)] * 4


def test_backfill_overwrites_only_requested_months(spark, tmp_path):
    initial_data = write_tables(
        tmp_path / "first", leads=[lead("ann", "2026-01-05"), lead("ann", "2026-03-05")]
    )
    updated_data = write_tables(
        tmp_path / "second", leads=[lead("ann", "2026-01-05"), lead("bo", "2026-02-05")]
    )
    jobs.scorecard_backfill(
        spark,
        initial_data,
        first_month=date(2026, 2, 1),
        last_month=MARCH,
        out=tmp_path,
    )
    jobs.scorecard_backfill(
        spark, updated_data, first_month=MARCH, last_month=MARCH, out=tmp_path
    )
    history_df = read_parquet(spark, tmp_path / "scorecard_history").filter(
        "market = 'Italy'"
    )
    assert rows(history_df, "report_month", "leads", "ytd_leads") == [
        (date(2026, 2, 1), 0, 1),
        (MARCH, 0, 2),
    ]


def test_deep_dive_rerun_overwrites_only_requested_country(spark, tmp_path):
    leads = [
        lead("ann", "2025-03-01"),
        lead("bo", "2025-03-01", country="MALTA"),
        lead("cy", "2026-08-01", country="Malta"),
    ]
    jobs.country_deep_dive_report(
        spark,
        write_tables(tmp_path / "all", leads=leads),
        countries=["Italy", "Malta"],
        out=tmp_path,
    )
    rerun_df = jobs.country_deep_dive_report(
        spark, write_tables(tmp_path / "none"), countries=["Italy"], out=tmp_path
    )

    assert rows(rerun_df) == []
    sections = rows(
        read_parquet(spark, tmp_path / "deep_dive"), "country", "section", "leads"
    )
    assert sections == [
        ("Malta", section, 1)
        for section in ("first_source", "paid", "paid_product", "traffic_group")
    ]
    assert rows(read_parquet(spark, tmp_path / "channel_profile")) == [
        (GOOGLE, 2, 1, "Malta")
    ]
    assert rows(read_parquet(spark, tmp_path / "top_paid_themes")) == [
        (GOOGLE, "Alpha Reports", 2, 0, 1, "Malta")
    ]


def test_trend_report_uses_selected_product_and_saves_top_pages(spark, tmp_path):
    organic = {"created": "2025-05-05", "first_source": "google / organic"}
    leads = [lead(landing_url="/it/five/", **organic) for _ in range(5)] + [
        lead(**organic) for _ in range(4)
    ]
    data = write_tables(
        tmp_path / "data",
        leads=leads,
        spend=[spend(product="BETA")],
        ad_stats=[make_ad_stat()],
        campaigns=[(1, "Campaign 1", MARCH)],
        ad_groups=[(1, "Group 1", MARCH)],
    )
    report_df = jobs.country_trend_report(
        spark, data, countries=["Italy"], product="BETA", out=tmp_path
    )
    assert rows(report_df) == [
        ("Italy", "ads", MARCH, "BETA", None, None, None, 10, 100, 50, 5, 10.0)
    ]
    pages = rows(
        read_parquet(spark, tmp_path / "top_landing_pages"),
        "country",
        "url_path",
        "page_type",
        "leads_2025",
    )
    assert pages == [("Italy", "/it/five", "Local", 5)]

    jobs.country_trend_report(
        spark, data, countries=["Italy"], own_locales={"Italy": "it"}, out=tmp_path
    )
    assert values(read_parquet(spark, tmp_path / "top_landing_pages"), "page_type") == [
        "Local /it/"
    ]


def test_cohort_report_accepts_custom_region_season_and_horizons(spark, tmp_path):
    leads = [
        lead("ann", "2026-05-01", lag=7),
        lead("ann", "2026-06-30", country="Norway"),
        lead("bo", "2026-06-01", lag=20, country=None),
        lead("cy", "2026-06-01", country="Norway"),
        lead("di", "2026-07-01", lag=1),
    ]
    kwargs = {
        "region": "Europe",
        "countries": ["Italy"],
        "years": [2025, 2026],
        "season": [5, 6],
        "horizons": [7, 60],
    }
    report_df = jobs.conversion_cohort_report(
        spark, write_tables(tmp_path / "data", leads=leads), out=tmp_path, **kwargs
    )

    assert report_df.columns == ["metric", "cohort_year", "italy", "europe_total"]
    assert [tuple(row) for row in report_df.collect()] == [
        ("Leads", 2025, "0", "0"),
        ("Leads", 2026, "1", "3"),
        ("7d Convs", 2025, "—", "—"),
        ("7d Convs", 2026, "1 (100.0%)", "1 (33.3%)"),
        ("60d Convs", 2025, "—", "—"),
        ("60d Convs", 2026, "1 (100.0%)", "2 (66.7%)"),
    ]
    assert rows(
        read_parquet(spark, tmp_path / "conversion_cohorts/europe/notes"),
        "cohort_year",
        "note",
    ) == [
        (2025, None),
        (2026, "Leads created after 2026-06-15 have not had their full 60 days."),
    ]


def test_family_matrix_sorts_markets_with_total_row_last(spark, tmp_path):
    leads = [
        lead("ann", MARCH),
        lead("ann", MARCH, lag=1, country="Malta"),
        lead("bo", MARCH, first_theme="beta"),
    ]
    matrix_df = jobs.family_market_matrix(
        spark, write_tables(tmp_path, leads=leads), month=MARCH
    )
    assert [tuple(row) for row in matrix_df.collect()] == [
        ("Rest Of Europe", False, 1, 0, 0, 1, 1),
        ("Italy", False, 2, 1, 0, 1, 0),
        ("ROW TOTAL", True, None, 1, 0, 2, 1),
    ]


def test_paid_funnel_applies_custom_rules_and_identity_column(spark, tmp_path):
    fiscal_year = Period("FY27", date(2026, 4, 1), date(2027, 3, 1))
    rules = replace(
        DEFAULT_RULES, brand_themes=("Alpha Reports",), periods=(fiscal_year,)
    )
    data = write_tables(
        tmp_path,
        leads=[lead("ann"), lead("ann", "2027-03-31", lag=1), lead(country="Malta")],
    )
    counts_df = jobs.paid_funnel(
        spark, data, countries=["ITALY"], identity="lead_id", rules=rules
    )
    assert rows(counts_df) == [
        (country, "FY27", GOOGLE, "Brand", 2, 1, 50.0) for country in (None, "italy")
    ]
