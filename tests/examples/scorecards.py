"""Example cases for the scorecard and product family jobs."""

from datetime import date
from decimal import Decimal

from funnelwright import jobs
from tests.examples import FEB, JUL, AD_DIMENSION_TABLES, MAR, make_example
from tests.support.tables import BING, GOOGLE, make_ad_stat, lead, spend

METRICS = "qualified_leads qualified_conversions valid_leads valid_conversions sem_spend sem_leads sem_conversions"
CELLS, FIGURES = (
    ", ".join(f"{metric} {dtype}" for metric in METRICS.split())
    for dtype in ("string", "long")
)
TIER_COLUMNS_DDL = (
    "created_month date, valid_leads long, valid_conversions long, qualified_leads long, qualified_conversions long, "
    "sem_conversions long, sem_crm_leads long"
)
LAST_JULY = date(2025, 7, 1)
LAST_MARCH = date(2025, 3, 1)

JULY_LEADS = [
    lead("ann"),
    lead("ann", lag=1, user_type="existing customer"),
    lead("bo", lag=1, first_theme="Branding"),
    lead("cy", email_status=None),
    lead("di", junk="FALSE"),
]
JULY_SPEND = [
    spend("999.5", "2.5"),
    spend("96", "9", lead_type="Trial Leads"),
    spend("7", "1", source_medium="email"),
]
THEMED_LEADS = [
    lead("ann", lag=1),
    lead("ann", first_theme="gam logs"),
    lead("bo", first_theme="Gaming", product="BETA"),
]

EXAMPLES = [
    make_example(
        jobs.market_funnel,
        f"market string, {TIER_COLUMNS_DDL}",
        ("Italy", JUL, 3, 2, 2, 1, 0, 1),
        leads=JULY_LEADS,
    ),
    make_example(
        jobs.family_market_funnel,
        f"family string, market string, {TIER_COLUMNS_DDL}",
        ("SIEM", "Italy", JUL, 3, 2, 2, 1, 0, 1),
        ("IDM", "Italy", JUL, 1, 1, 1, 1, 1, 1),
        leads=[*JULY_LEADS, lead(lag=1, product="BETA"), lead(product=" beta")],
    ),
    make_example(
        jobs.funnel_reports,
        "report string, report_month date, market string, leads long, conversions long",
        ("qualified", JUL, "Italy", 2, 1),
        ("valid", JUL, "Italy", 3, 2),
        leads=JULY_LEADS,
    ),
    make_example(
        jobs.market_spend,
        "spend_key string, spend_month date, sem_spend long, sem_leads long",
        ("Italy", JUL, 1096, 3),
        (None, MAR, 0, 1),
        spend=[*JULY_SPEND, spend(day=MAR, spend_key=None, product=None)],
    ),
    make_example(
        jobs.family_spend,
        "family string, spend_key string, spend_month date, sem_spend long, sem_leads long",
        ("SIEM", "Italy", JUL, 1007, 4),
        spend=[*JULY_SPEND, spend(spend_key="India"), spend(product="alpha")],
    ),
    make_example(
        jobs.scorecard_sheet,
        f"scope string, sort_order int, market string, owner string, {CELLS}",
        (
            "month",
            2,
            "Italy",
            "owner_1",
            "2",
            "1",
            "3",
            "2",
            "$1,096 (+10%)",
            "3 (+200%)",
            "—",
        ),
        where="market = 'Italy' AND scope = 'month'",
        leads=JULY_LEADS,
        spend=[*JULY_SPEND, spend("1000", day=LAST_JULY)],
    ),
    make_example(
        jobs.family_scorecard_sheet,
        f"family string, market string, owner string, sort_order int, {CELLS}",
        (
            "SIEM",
            "Italy",
            "owner_1",
            2,
            "2",
            "1",
            "3",
            "2",
            "$1,007 (-0%)",
            "4 (+300%)",
            "—",
        ),
        ("IDM", "Italy", "owner_1", 2, "—", "—", "—", "—", "$-5", "1", "—"),
        where="market = 'Italy'",
        leads=JULY_LEADS,
        spend=[*JULY_SPEND, spend("1010", day=LAST_JULY), spend("-5", product="BETA")],
    ),
    make_example(
        jobs.market_span_totals,
        f"span_name string, market string, {FIGURES}",
        ("2026-Q1", "Italy", 1, 1, 1, 1, 1, 3, 1),
        ("trailing_year", "Italy", 2, 2, 3, 2, 1, 3, 1),
        ("julys", "Italy", 2, 1, 3, 2, 0, 0, 0),
        where="valid_leads > 0",
        leads=[*JULY_LEADS, lead("ann", FEB), lead("ann", MAR, 1)],
        spend=[
            spend("0.3", day=FEB),
            spend("0.3", day=MAR),
            spend(day=MAR, product="GAM"),
        ],
    ),
    make_example(
        jobs.scorecard_change_drivers,
        "market string, dimension string, segment string, prior_leads double, current_leads double, "
        "prior_conversions double, current_conversions double, lead_points double, conversion_points double",
        ("Italy", "first_source", GOOGLE, 1.5, 1.0, 0.0, 0.0, -25.0, 0.0),
        ("Italy", "first_source", BING, 0.5, 0.0, 1.0, 0.0, -25.0, -100.0),
        ("Italy", "product", "alpha", 2.0, 1.0, 1.0, 0.0, -50.0, -100.0),
        where="dimension IN ('first_source', 'product')",
        leads=[
            lead("ann", LAST_MARCH),
            lead("ann", LAST_JULY, 1, first_source=BING),
            lead("bo", LAST_JULY, product="ALPHA"),
            lead("cy", MAR),
            lead(None, MAR),
        ],
    ),
    make_example(
        jobs.scorecard_display_labels,
        "market string, report_month date, metric string, current_value long, prior_value long, cell_text string",
        ("Italy", LAST_JULY, "sem_spend", 8, 0, "$8"),
        ("Italy", JUL, "sem_spend", 9, 8, "$9 (+12%)"),
        where="cell_text <> '—'",
        spend=[spend("8", day=LAST_JULY), spend("9")],
    ),
    make_example(
        jobs.report_missing_markets,
        "report_month date, section string, market string, owner string",
        (MAR, "sem_funnel", "Italy", "owner_1"),
        (MAR, "sem_spend", "Italy", "owner_1"),
        where="market = 'Italy' AND report_month IN (DATE '2026-03-01', DATE '2026-07-01')",
        leads=[lead(None), lead(created=MAR, first_theme="Branding")],
        spend=[spend(None), spend(day=MAR, product="GAM")],
    ),
    make_example(
        jobs.owner_rollup,
        "period string, grain string, owner string, market string, leads long, conversions long, added_leads long, "
        "added_conversions long",
        ("H12026", "market", "owner_1", "Italy", 1, 1, 1, 1),
        ("H12026", "market", "owner_1", "Rest Of Europe", 2, 0, 2, 0),
        ("H12026", "owner", "owner_1", None, 2, 1, 3, 1),
        ("H12026", "all", None, None, 2, 1, 3, 1),
        leads=[
            lead("ann", MAR, 1),
            lead("ann", MAR, country="Malta"),
            lead("bo", MAR, country="Norway"),
        ],
    ),
    make_example(
        jobs.click_to_conversion_funnel,
        "market string, report_month date, impressions long, ad_clicks long, spend_usd long, cost_incomplete boolean, "
        "leads long, conversions long, leads_per_click double, cost_per_conversion double",
        ("Italy", FEB, 0, 0, 200, False, 1, 1, None, 200.0),
        ("Italy", MAR, 100, 10, 100, True, 1, 1, 0.1, None),
        ("Italy", date(2026, 6, 1), 100, 10, 0, False, 0, 0, 0.0, None),
        where="leads + ad_clicks > 0",
        leads=[lead("ann", FEB, 1), lead("ann", MAR, 1)],
        spend=[
            spend(day=FEB),
            spend(day=FEB),
            spend(day=MAR),
            spend(day=MAR, product="GAM"),
        ],
        ad_stats=[make_ad_stat(), make_ad_stat("2026-06-30"), make_ad_stat(JUL)],
        **AD_DIMENSION_TABLES,
    ),
    make_example(
        jobs.conversion_rate_mix_shift,
        "market string, prior_leads long, current_leads long, prior_rate double, current_rate double, "
        "rate_at_prior_mix double",
        ("Italy", 4, 5, 0.25, 0.2, 0.625),
        leads=[
            *(lead(created=LAST_MARCH, traffic_group=None) for _ in range(3)),
            lead(created=LAST_MARCH, lag=1, traffic_group="Vanished"),
            *(lead(created=MAR, lag=lag, traffic_group=None) for lag in (1, None)),
            *(lead(created=MAR, traffic_group="New") for _ in range(3)),
            lead(created=MAR, country="Malta"),
        ],
    ),
    make_example(
        jobs.family_funnel_report,
        "family string, sub_family string, is_total boolean, leads long, conversions long, conversion_pct double",
        ("SIEM", "ALPHA", False, 2, 1, 50.0),
        ("SIEM", "GAM/DELTA", False, 1, 0, 0.0),
        ("SIEM", "TOTAL", True, 3, 1, 100 / 3),
        leads=[
            *THEMED_LEADS,
            lead("cy", country="india"),
            lead("di", country="India"),
            lead("ed", country=None),
        ],
    ),
    make_example(
        jobs.family_by_market,
        "created_month date, market string, family string, leads long, conversions long",
        (JUL, "Italy", "SIEM", 1, 1),
        leads=THEMED_LEADS,
    ),
    make_example(
        jobs.family_method_agreement,
        "market string, period string, code_family string, theme_family string, leads long, conversions long, "
        "agrees boolean",
        ("Italy", "H12026", "IDM", "SIEM", 1, 1, False),
        ("Italy", "H12026", "OTHER", "OTHER", 1, 0, True),
        leads=[
            lead("ann", MAR, 1, product="Beta"),
            lead("ann", MAR, product=None, first_theme=None),
        ],
    ),
    make_example(
        jobs.indexed_span_totals,
        f"span_name string, market string, {FIGURES}",
        ("julys", "Italy", 2, 1, 3, 2, 1096, 3, 0),
        ("julys", "Rest Of Europe", 1, 1, 1, 1, 1, 1, 1),
        ("julys", "Empty", 0, 0, 0, 0, 0, 0, 0),
        ("julys", "All markets", 2, 2, 3, 2, 1096, 4, 1),
        where="span_name = 'julys'",
        leads=[
            *JULY_LEADS,
            lead("bo", LAST_JULY),
            lead("ann", LAST_JULY, lag=1, country="Malta"),
        ],
        spend=[*JULY_SPEND, spend("0.5", spend_key="Region - Europe")],
    ),
    make_example(
        jobs.scorecard_change_intervals,
        "scope string, market string, metric string, current_value long, prior_value long, shared_people long, "
        "change_low double, change_high double, verdict string",
        ("month", "Italy", "valid_leads", 5, 1, 1, 1.0, 8.0, "up"),
        ("month", "Rest Of Europe", "valid_leads", 0, 1, 0, -3.0, 0.0, "unclear"),
        ("month", "Empty", "valid_leads", 0, 0, 0, 0.0, 0.0, "unclear"),
        where="scope = 'month' AND metric = 'valid_leads'",
        leads=[
            *map(lead, "abcde"),
            lead("a", LAST_JULY),
            lead("b", LAST_JULY, country="Malta"),
        ],
    ),
    make_example(
        jobs.pooled_spend_allocation,
        "market string, report_month date, engine string, country string, leads long, conversions long, "
        "allocated_usd decimal(28,2), cost_incomplete boolean",
        ("Rest Of Europe", JUL, GOOGLE, "Malta", 1, 1, Decimal("-0.33"), False),
        ("Rest Of Europe", JUL, GOOGLE, "Norway", 2, 0, Decimal("-0.67"), False),
        ("Italy", MAR, GOOGLE, None, 0, 0, 5, True),
        leads=[
            lead("ann", lag=1, country="Malta"),
            lead("ann", country="Norway"),
            lead("bo", country="Norway"),
        ],
        spend=[
            spend("-1", spend_key="Region - Europe"),
            spend("5", day=MAR),
            spend("9", day=MAR, product="GAM"),
        ],
    ),
]
