"""Example cases for the cohort, attribution and identity resolution jobs. Reports are as of 14 August 2026."""

from datetime import date, datetime

from funnelwright import jobs
from tests.examples import AUG, FEB, JAN, JUL, JUN, MAR, make_example
from tests.support.tables import BING, GOOGLE, lead

EXAMPLES = [
    make_example(
        jobs.cohort_maturity,
        "sales_region string, created_month date, horizon_days int, leads long, mature_leads long, "
        "mature_conversions long, mature_pct double, complete_on date, is_complete boolean",
        ("Europe", JUL, 30, 3, 2, 1, 50.0, date(2026, 8, 15), False),
        ("Europe", JUL, 60, 3, 0, 0, None, date(2026, 9, 14), False),
        (None, JUN, 30, 1, 1, 0, 0.0, date(2026, 7, 15), True),
        (None, JUN, 60, 1, 1, 0, 0.0, date(2026, 8, 14), True),
        where="horizon_days < 90",
        leads=[
            lead("ann", "2026-07-15", 30),
            lead("bo", "2026-07-01", 31),
            lead("cy", "2026-07-16", 1),
            lead("di", "2026-06-15", sales_region=None),
            lead("ed", "2026-08-15"),
        ],
    ),
    make_example(
        jobs.conversion_survival_curve,
        "traffic_group string, lag_days int, at_risk long, conversions long, still_open double",
        ("Paid Search", 4, 4, 1, 0.75),
        ("Paid Search", 10, 1, 1, 0.0),
        leads=[
            lead(created="2026-08-10", lag=4),
            lead(created="2026-08-10", lag=5),
            lead(created="2026-08-11"),
            lead(created="2026-08-05"),
            lead(created=JAN, lag=10),
        ],
    ),
    make_example(
        jobs.conversion_triangle,
        "market string, created_month date, age_months int, cohort_leads long, new_conversions long, "
        "total_conversions long, conversion_pct double",
        ("Italy", JUN, 0, 4, 0, 0, 0.0),
        ("Italy", JUN, 1, 4, 1, 1, 25.0),
        ("Italy", JUN, 2, 4, 1, 2, 50.0),
        leads=[
            lead("ann", "2026-06-30", 1),
            *(
                lead(name, JUN, lag)
                for name, lag in [("ann", 70), ("bo", 61), ("cy", -1), ("di", 92)]
            ),
        ],
    ),
    make_example(
        jobs.late_data_restatement,
        "market string, created_month date, days_after int, known_leads long, known_conversions long, "
        "final_leads long, final_conversions long, known_pct double",
        ("Italy", MAR, 0, 1, 0, 2, 2, 0.0),
        ("Italy", MAR, 30, 2, 1, 2, 2, 50.0),
        *(("Italy", MAR, days, 2, 2, 2, 2, 100.0) for days in (60, 90)),
        leads=[
            lead("ann", MAR, loaded_at=datetime(2026, 3, 31, 23, 59, 59)),
            lead("bo", MAR, 1, loaded_at=datetime(2026, 4, 1)),
            lead("ann", MAR, 50, loaded_at=datetime(2026, 5, 1)),
        ],
    ),
    make_example(
        jobs.conversions_by_close_month,
        "market string, report_month date, by_created long, by_closed long, in_both long",
        ("Italy", JUN, 1, 0, 0),
        ("Italy", JUL, 1, 2, 1),
        ("Italy", AUG, 0, 1, 0),
        leads=[
            lead("ann", JUN, 30),
            lead("ann", JUL, 31),
            lead("bo", JUL, 1, created_raw="n/a"),
        ],
    ),
    make_example(
        jobs.conversion_cohorts_all_regions,
        "sales_region string, country string, is_total boolean, cohort_year int, leads long, conversions_30d long, "
        "conversions_60d long, conversions_90d long",
        *(
            ("Europe", country, not country, year, 0, 0, 0, 0)
            for country in ("Italy", None)
            for year in (2024, 2025)
        ),
        ("Europe", "Italy", False, 2026, 1, 0, 1, 1),
        ("Europe", None, True, 2026, 2, 0, 1, 2),
        leads=[
            lead("ann", lag=-3),
            lead("ann", lag=45),
            lead("bo", lag=90, country=None),
            lead("cy", AUG, 1),
        ],
    ),
    make_example(
        jobs.approx_lag_quantiles,
        "market string, traffic_group string, conversions long, lag_p50 int, lag_p75 int, lag_p90 int",
        ("Italy", "Paid Search", 40, 3, 20, 70),
        leads=[lead(lag=lag) for lag in [3] * 25 + [20] * 8 + [70] * 7 + [None, -1]]
        * 2,
    ),
    make_example(
        jobs.first_last_touch_attribution,
        "channel string, touches long, first_touch long, last_touch long, even_credit double",
        (GOOGLE, 2, 1, 0, 2 / 3),
        (None, 1, 0, 1, 1 / 3),
        leads=[
            lead("ann", JAN),
            lead("ann", FEB),
            lead("ann", FEB, 1, first_source=None),
            lead("ann", MAR, 1, first_source=BING),
            lead("bo"),
        ],
    ),
    make_example(
        jobs.new_and_returning_people,
        "market string, created_month date, leads long, new_people long, returning_same_year long, "
        "returning_earlier long",
        ("Italy", JUL, 3, 1, 1, 1),
        leads=[
            *map(lead, ("ann", "bo", "cy")),
            lead("bo", JAN, country=None),
            lead("cy", "2025-12-31", country="India"),
        ],
    ),
    make_example(
        jobs.product_overlap,
        "period string, product_a string, product_b string, people_a long, people_b long, shared_people long, "
        "jaccard double, same_family boolean",
        ("H12026", "alpha", "gam", 2, 1, 1, 0.5, True),
        leads=[
            lead("ann", MAR),
            lead("bo", MAR),
            lead("ann", MAR, product="GAM"),
            lead("bo", "2025-03-01", product="beta"),
        ],
    ),
    make_example(
        jobs.person_identity_clusters,
        "address string, person_address string, person_addresses long, person_records long",
        *((address, "a", 3, 2) for address in "abc"),
        ("d", "d", 1, 1),
        leads=[
            lead(lead_id=index // 2, email=email)
            for index, email in enumerate(["a", "b", " B", "c", "d", " "])
        ],
    ),
    make_example(
        jobs.person_histories,
        "clean_email string, deliveries long, records long, qualified_records long, converted_records long, "
        "first_enquiry date, last_enquiry date, first_conversion date",
        ("ann@mail.example", 3, 2, 1, 1, JAN, MAR, date(2026, 3, 3)),
        leads=[
            lead("ann", JAN, junk="true"),
            lead("ann", MAR, lead_id=1),
            lead("ann", MAR, 2, lead_id=1),
            lead(None),
        ],
    ),
]
