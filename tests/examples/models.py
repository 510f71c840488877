"""Examples for the estimation and model jobs, small enough to solve by hand. ``ANY`` matches solver-dependent values."""

from datetime import date
from math import log
from unittest.mock import ANY

from funnelwright import jobs
from tests.examples import FEB, JAN, JUL, MAR, make_example
from tests.examples.ads import AD_GROUP_THEME_ROWS, term
from tests.support.tables import GOOGLE, make_ad_stat, lead, spend

CELL_KEYS_DDL = "market string, engine string, product string"
LAST_YEAR_MONTHS = [date(2025, month, 1) for month in range(1, 13)]

EXAMPLES = [
    make_example(
        jobs.markov_channel_attribution,
        "traffic_group string, journeys long, base_probability double, probability_without double",
        ("Paid Search", 2, 2 / 3, 1 / 3),
        ("Direct", 2, 2 / 3, 0.0),
        leads=[
            lead("ann", JAN),
            lead("bo"),
            *(lead(name, lag=1, traffic_group="Direct") for name in ("ann", "cy")),
        ],
    ),
    make_example(
        jobs.approx_people_cube,
        "rolled_up int, market string, period string, traffic_group string, approx_leads long, approx_conversions long",
        (6, None, None, None, 1, 0),
        (6, None, None, "Paid Search", 2, 1),
        (7, None, None, None, 2, 1),
        where="rolled_up >= 6",
        leads=[
            lead("ann", MAR, 1),
            lead("bo", MAR),
            lead("bo", MAR, traffic_group=None),
        ],
    ),
    make_example(
        jobs.approx_ytd_people,
        "market string, created_month date, approx_month long, approx_ytd long, approx_trailing_year long",
        ("Italy", JUL, 1, 2, 3),
        where="created_month = DATE '2026-07-01'",
        leads=[
            lead("ann"),
            lead("ann", JAN),
            lead("bo", JAN),
            lead("cy", "2025-08-01"),
            lead("di", "2025-07-31"),
        ],
    ),
    make_example(
        jobs.approx_frequent_search_terms,
        "quarter_start date, search_term string, quarter_clicks long, approx_clicks long",
        (JAN, "common", 1000, 992),
        (JAN, "just", 1000, 5),
        search_terms=[
            term("Common ", clicks=992),
            term("just", clicks=5),
            term("rare", clicks=3),
            term(" "),
        ],
    ),
    make_example(
        jobs.market_lead_forecast,
        "market string, report_month date, actual_leads long, forecast_leads double",
        ("Italy", FEB, 1, 2.0),
        *((market, FEB, 0, 0.0) for market in ("Rest Of Europe", "Empty")),
        where="report_month = DATE '2026-02-01'",
        leads=[
            lead("cy", FEB),
            *(
                lead(name, month)
                for name in ("ann", "bo")
                for month in LAST_YEAR_MONTHS
            ),
        ],
    ),
    make_example(
        jobs.spend_response_curves,
        f"{CELL_KEYS_DDL}, points long, elasticity double, intercept double, r_squared double",
        ("Italy", GOOGLE, "ALPHA", 6, 0.5, log(3), 1.0),
        spend=[
            spend(str(month.month**2), str(3 * month.month), month)
            for month in LAST_YEAR_MONTHS[:6]
        ],
    ),
    make_example(
        jobs.budget_reallocation,
        f"{CELL_KEYS_DDL}, elasticity double, current_usd double, proposed_usd double, change_usd double, "
        "current_conversions double, expected_conversions double, conversion_gain double",
        ("Italy", GOOGLE, "ALPHA", 0.6, 50.0, 50.0, 0.0, 0.5, 0.5, 0.0),
        spend=[spend("100", "4", MAR)],
        leads=[lead("ann", MAR, 1)],
    ),
    make_example(
        jobs.ad_group_segments,
        "ad_group_id long, daily_impressions double, ctr double, cpc_inr double, segment int",
        (1, 150.0, 0.1, 5.0, 0),
        ad_stats=[
            make_ad_stat(),
            make_ad_stat(),
            make_ad_stat(MAR),
            make_ad_stat(ad_group_id=2, ad_clicks=0),
        ],
    ),
    make_example(
        jobs.ad_group_product_suggestions,
        "ad_group_id long, mapped_product string, suggested_product string, confidence double",
        (2, None, "ALPHA", 1.0),
        search_terms=[
            term("reports", LAST_YEAR_MONTHS[0]),
            term("reports", ad_group=2),
            term(" ", ad_group=3),
        ],
        ad_group_themes=AD_GROUP_THEME_ROWS,
    ),
    make_example(
        jobs.lead_conversion_scores,
        "lead_id long, converted_90d boolean, is_mature boolean, score double",
        (1, True, True, ANY),
        (2, False, False, ANY),
        where="score BETWEEN 0 AND 1",
        leads=[
            lead("ann", "2026-05-16", 90, lead_id=1),
            lead("bo", "2026-05-17", 91, lead_id=2),
            lead("cy", "2025-01-01"),
        ],
    ),
    make_example(
        jobs.junk_lead_scores,
        "lead_id long, is_junk boolean, score double",
        (1, True, ANY),
        (2, None, ANY),
        where="score BETWEEN 0 AND 1",
        leads=[
            lead(lead_id=1, junk="true"),
            lead(lead_id=2, junk="TRUE"),
            lead(created="2025-12-31"),
        ],
    ),
]
