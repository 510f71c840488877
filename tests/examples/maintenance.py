"""Examples for the load, upsert and streaming jobs."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from funnelwright import jobs
from tests.examples import JAN, JUL, MAR, make_example
from tests.support.tables import GOOGLE, make_ad_stat, lead, spend

ANN, DAY = "ann@mail.example", date(2026, 7, 10)
ARRIVED = datetime(2026, 7, 10, 13)
CLOSE = datetime(2026, 8, 1)
REDELIVERED_LEADS = [lead(lead_id=1), lead(lag=20, lead_id=1, loaded_at=CLOSE)] * 2

EXAMPLES = [
    make_example(
        jobs.load_leads,
        "lead_id long, loaded_at timestamp_ntz, email string, clean_email string, country string, status string, "
        "created_date date, created_month date, converted_date date",
        *[(1, ARRIVED, ANN, ANN, "Italy", "open", DAY, JUL, JAN)] * 2,
        leads=[lead(lead_id=1, converted_raw="1 JAN 2026 12:00:00")] * 2,
    ),
    make_example(
        jobs.load_spend,
        "spend_month date, spend_key string, source_name string, theme string, product string, lead_type string, "
        "campaign_name string, ad_group_name string, credited_leads decimal(18,6), cost_usd decimal(18,2), "
        "is_suspect boolean",
        (
            MAR,
            "Italy",
            "",
            "Alpha Reports",
            None,
            "All Leads",
            "Campaign 1",
            "Group 1",
            1,
            -5,
            True,
        ),
        spend=[
            spend(
                "-5",
                day="2026-03-31",
                product=None,
                source_medium="",
                source_medium_alt=GOOGLE,
            )
        ],
    ),
    make_example(
        jobs.lead_upsert,
        "lead_id long, loaded_at timestamp_ntz, first_loaded_at timestamp_ntz, email string, status string, "
        "junk string, converted_date date",
        (1, CLOSE, ARRIVED, ANN, "converted", "false", date(2026, 7, 30)),
        leads=REDELIVERED_LEADS,
    ),
    make_example(
        jobs.incremental_funnel_refresh,
        "market string, created_month date, leads long, conversions long, refreshed boolean",
        ("Italy", JUL, 1, 1, True),
        ("Italy", MAR, 1, 0, False),
        leads=[
            *REDELIVERED_LEADS,
            lead(created=MAR, loaded_at=CLOSE - timedelta(seconds=1)),
        ],
    ),
    make_example(
        jobs.stream_lead_intake,
        "lead_id long, loaded_at timestamp_ntz, outcome string, created_date date, is_qualified boolean",
        *((1, loaded_at, "accepted", DAY, True) for loaded_at in (ARRIVED, CLOSE)),
        (2, ARRIVED, "no_email", DAY, False),
        leads=[*REDELIVERED_LEADS, lead(None, lead_id=2, junk=None)],
    ),
    make_example(
        jobs.stream_market_funnel,
        "market string, created_month date, valid_leads long, valid_conversions long, qualified_leads long, "
        "qualified_conversions long",
        ("Italy", JUL, 2, 2, 2, 1),
        ("Italy", MAR, 0, 0, 0, 0),
        leads=[
            *REDELIVERED_LEADS,
            lead("bo"),
            lead("bo", lag=1, user_type=None),
            lead(None, MAR),
        ],
    ),
    make_example(
        jobs.stream_conversion_horizons,
        "sales_region string, created_month date, leads long, conversions_30d long, conversions_60d long, "
        "conversions_90d long, mean_lag_days double",
        ("Europe", JUL, 3, 1, 1, 1, 55.5),
        leads=[lead(lag=61), lead("bo", lag=91), lead("cy"), *REDELIVERED_LEADS],
    ),
    make_example(
        jobs.stream_enquiry_sessions,
        "clean_email string, first_date date, last_date date, records long, has_conversion boolean",
        (ANN, date(2026, 6, 10), DAY, 2, True),
        (ANN, date(2026, 8, 10), date(2026, 8, 10), 1, False),
        leads=[
            lead(created="2026-08-10"),
            *REDELIVERED_LEADS,
            lead(created="2026-06-10"),
        ],
    ),
    make_example(
        jobs.stream_market_spend,
        "market string, spend_month date, engine string, credited_leads decimal(28,6), cost_usd decimal(28,2), "
        "suspect_rows long, cpl_usd double",
        ("Italy", JUL, GOOGLE, Decimal("0.5"), 200, 0, 400.0),
        ("Italy", MAR, GOOGLE, 2, 100, 1, None),
        spend=[
            spend(leads="0.25"),
            spend(day=MAR),
            spend(day=MAR, product="GAM"),
            spend(leads="0.25"),
        ],
    ),
    make_example(
        jobs.stream_ad_rolling_rates,
        "campaign_id long, window_start date, ad_clicks long, impressions long, cost_micros long, cpc_inr double, "
        "ctr_pct double",
        *(
            (1, day, 10, 100, 50_000_000, 5.0, 10.0)
            for day in (date(2026, 2, 2), date(2026, 3, 2))
        ),
        *(
            (1, date(2026, 2, day), 20, 200, 100_000_000, 5.0, 10.0)
            for day in (9, 16, 23)
        ),
        ad_stats=[make_ad_stat("2026-03-01"), make_ad_stat("2026-03-02")],
    ),
    make_example(
        jobs.lead_store_compaction,
        "created_month date, stored_rows long, records long, last_loaded_at timestamp_ntz",
        (JUL, 4, 1, CLOSE),
        (None, 1, 1, ARRIVED),
        leads=[*REDELIVERED_LEADS, lead(created_raw="n/a")],
    ),
    make_example(
        jobs.stream_cohort_closings,
        "sales_region string, created_month date, horizon_days int, closes_on date, leads long, conversions long",
        ("Europe", JAN, 30, date(2026, 3, 3), 2, 1),
        ("Europe", JAN, 60, date(2026, 4, 2), 2, 2),
        leads=[
            lead("ann", JAN, lag=30),
            lead("bo", JAN, lag=31),
            lead("cy", "2026-05-01"),
        ],
    ),
]
