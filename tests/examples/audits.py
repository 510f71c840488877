"""Examples for the audit and enrichment jobs. The invalid input values are intentional."""

from datetime import datetime

from funnelwright import jobs
from tests.examples import JUL, AD_DIMENSION_TABLES, MAR, make_example
from tests.support.tables import GOOGLE, make_ad_stat, lead, spend

MONEY = "decimal(28,2)"

EXAMPLES = [
    make_example(
        jobs.configuration_audit,
        "setting string, entry string, listings long, fact_rows long, finding string",
        ("country", "Italy", 1, 2, "sound"),
        ("country", "Malta", 1, 0, "unknown_market"),
        ("spend_key", "Italy", 2, 1, "listed_twice"),
        ("product_code", "beta", 1, 0, "unused"),
        leads=[lead(), lead(), lead(country="ITALY")],
        spend=[spend()],
        markets=[("Italy", "owner", "Italy", 1), ("Twin", "owner", "Italy", 2)],
        country_market=[("Italy", "Italy"), ("Malta", "Nowhere")],
        product_families=[("beta", "IDM", None)],
    ),
    make_example(
        jobs.input_quality_audit,
        "table_name string, check_name string, total_rows long, failed_rows long",
        *(
            ("leads", check, 3, 2)
            for check in ("no_created_date", "converted_without_lag")
        ),
        *(("leads", check, 3, 1) for check in ("repeated_row", "no_email")),
        *(
            ("spend", check, 2, 1)
            for check in ("no_month", "no_source", "negative_cost")
        ),
        ("spend", "repeated_row", 2, 0),
        *(("ad_stats", check, 1, 0) for check in ("repeated_row", "unknown_campaign")),
        ("ad_stats", "unknown_ad_group", 1, 1),
        leads=[lead(lag=1, created_raw="31 Feb 2025")] * 2 + [lead(email="\t")],
        spend=[
            spend("-1", day="2025-13-01"),
            spend("0", source_medium="", source_medium_alt=GOOGLE),
        ],
        ad_stats=[make_ad_stat(ad_group_id=9)],
        **AD_DIMENSION_TABLES,
    ),
    make_example(
        jobs.duplicate_spend_audit,
        f"product string, spend_month date, spend_rows long, surplus_rows long, booked_usd {MONEY}, "
        f"deduplicated_usd {MONEY}, surplus_share double",
        ("ALPHA", JUL, 4, 2, 400, 200, 0.5),
        spend=[
            spend(),
            spend(),
            spend(leads="7"),
            spend(day="2026-07-11"),
            spend("0"),
            spend(None),
        ],
    ),
    make_example(
        jobs.cost_definition_reconciliation,
        f"spend_key string, spend_month date, deep_dive_usd {MONEY}, scorecard_usd {MONEY}, family_usd {MONEY}, "
        f"other_type_usd {MONEY}, suspect_usd {MONEY}",
        ("Italy", MAR, 101, 11, 1101, 10, 100),
        spend=[
            spend("1", day=MAR),
            spend("10", day=MAR, lead_type=None),
            spend("100", day=MAR, product="GAM"),
            spend("1000", day=MAR, source_medium="email"),
        ],
    ),
    make_example(
        jobs.unmapped_geography,
        f"origin string, place string, row_count long, leads long, cost_usd {MONEY}, likely_market string",
        ("leads", " MALTA", 2, 1, None, "Rest Of Europe"),
        ("spend", None, 1, None, 100, None),
        leads=[
            lead(country=country) for country in (" MALTA", " MALTA", "Malta", "India")
        ],
        spend=[spend(), spend(spend_key=None)],
    ),
    make_example(
        jobs.brand_variant_audit,
        f"theme string, leads long, spend_rows long, cost_usd {MONEY}, listed_as string",
        ("CLOUD BRANDING ", 1, 0, 0, "Cloud Branding"),
        ("Rebrand", 0, 2, 200, None),
        leads=[lead(first_theme="CLOUD BRANDING "), lead(first_theme="Branding")],
        spend=[spend(theme="Rebrand")] * 2,
    ),
    make_example(
        jobs.theme_rule_audit,
        "rule_set string, theme string, matched_labels long, outcome string, rule_label string, leads long",
        ("product7", "beta alpha", 2, "ambiguous", "ALPHA", 1),
        ("product7", "io+", 1, "clear", "IotaPlus", 1),
        ("product7", "IOO", 0, "unmatched", None, 1),
        where="rule_set = 'product7'",
        leads=[lead(first_theme=theme) for theme in ("beta alpha", "io+", "IOO", None)],
    ),
    make_example(
        jobs.channel_taxonomy_crosstab,
        "period string, first_source string, traffic_group string, leads long, conversions long, "
        "source_share double, is_main boolean",
        ("H12026", GOOGLE, None, 1, 0, 0.5, True),
        ("H12026", GOOGLE, "Paid Search", 1, 1, 0.5, False),
        leads=[lead("ann", MAR, 1), lead("ann", MAR, traffic_group=None)],
    ),
    make_example(
        jobs.identity_count_comparison,
        "market string, period string, counted_by string, leads long, conversions long, unidentified_rows long",
        ("Italy", "H12026", "lead_id", 4, 1, 0),
        ("Italy", "H12026", "email", 3, 1, 0),
        ("Italy", "H12026", "clean_email", 2, 1, 1),
        ("Italy", "H12026", "normal_email", 1, 1, 1),
        leads=[
            lead("ann", MAR, 1),
            lead("ann", MAR),
            lead("ANN", MAR),
            lead("", MAR, clean_email=None),
        ],
    ),
    make_example(
        jobs.qualification_waterfall,
        "sales_region string, period string, stage int, records long, leads long, conversions long, leads_lost long",
        ("Europe", "H12026", 0, 3, 2, 1, 0),
        ("Europe", "H12026", 1, 2, 2, 0, 0),
        ("Europe", "H12026", 2, 2, 2, 0, 0),
        ("Europe", "H12026", 3, 1, 1, 0, 1),
        ("Europe", "H12026", 4, 0, 0, 0, 1),
        leads=[
            lead("ann", MAR, 1, junk="FALSE"),
            lead("ann", MAR, user_type=None),
            lead("bo", MAR, email_status=""),
        ],
    ),
    make_example(
        jobs.lead_enrichment,
        "lead_id long, loaded_at timestamp_ntz, tier string, period string, market string, brand_flag string, "
        "theme_product string, family string, sub_family string, url_path string, is_local boolean, lag_days int",
        (
            1,
            datetime(2026, 3, 1, 13),
            "valid",
            "H12026",
            "Italy",
            "Brand",
            "GAM",
            "SIEM",
            "GAM/DELTA",
            "/it",
            True,
            3,
        ),
        (
            2,
            datetime(2026, 7, 10, 13),
            "rejected",
            None,
            None,
            "Non-Brand",
            None,
            None,
            None,
            None,
            False,
            None,
        ),
        leads=[
            lead(
                "ann",
                MAR,
                3,
                lead_id=1,
                user_type=None,
                first_theme="GAM - Branding",
                landing_url="/IT/",
            ),
            lead(
                lead_id=2, junk=None, country=None, first_theme=None, landing_url=None
            ),
        ],
    ),
]
