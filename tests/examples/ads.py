"""Examples for the ad statistics, keyword and search term jobs."""

from datetime import date, timedelta
from decimal import Decimal

from funnelwright import jobs
from tests.examples import (
    APR,
    FEB,
    JAN,
    JUL,
    JUN,
    AD_DIMENSION_TABLES,
    MAR,
    MAY,
    make_example,
)
from tests.support.tables import GOOGLE, make_ad_stat, spend

AD_GROUP_THEME_ROWS = [
    (1, "Alpha Reports", "ALPHA"),
    (1, "Alpha Reports", "ALPHA"),
    (2, "Branding", "ALPHA"),
    (2, "Beta", "BETA"),
]


def make_daily_costs(campaign_id, *daily_costs):
    """Build a campaign's ad stats rows, one per cost, on consecutive days starting on 1 March."""
    return [
        make_ad_stat(MAR + timedelta(offset), campaign_id=campaign_id, cost_micros=cost)
        for offset, cost in enumerate(daily_costs)
    ]


def term(text, quarter=JAN, ad_group=1, clicks=1, cost=1_000_000, fills=1):
    return quarter, ad_group, text, clicks, 10, cost, fills


def make_keyword_row(text, cost="1", day=MAR, ad_group=1, clicks=2):
    return day, ad_group, text, clicks, 10, Decimal(cost)


EXAMPLES = [
    make_example(
        jobs.ad_cost_spikes,
        "campaign_id long, stat_date date, cost_micros long, baseline_days long, baseline_micros double, "
        "top_ad_group_id long",
        (1, date(2026, 3, 8), 31, 7, 10.0, 1),
        (4, date(2026, 3, 29), 80, 7, 10.0, 0),
        ad_stats=[
            *make_daily_costs(1, *[10] * 7, 31),
            *make_daily_costs(2, *[10] * 7, 30),
            *make_daily_costs(3, *[10] * 6, 999),
            *make_daily_costs(4, *[10] * 7, *[None] * 21, 40),
            make_ad_stat("2026-03-29", campaign_id=4, ad_group_id=0, cost_micros=40),
            *make_daily_costs(5, *[10] * 7, *[None] * 22, 999),
            *make_daily_costs(6, *[0] * 7, 999),
        ],
    ),
    make_example(
        jobs.ad_attribution_coverage,
        "stat_month date, outcome string, ad_group_count long, ad_clicks long, cost_micros long, cost_share double",
        (MAR, "attributed", 1, 20, 100_000_000, 1 / 3),
        *(
            (MAR, outcome, 1, 10, 50_000_000, 1 / 6)
            for outcome in ("ambiguous", "unlinked")
        ),
        *(
            (MAR, outcome, 1, 10, 50_000_000, 1 / 6)
            for outcome in ("unknown_ad_group", "unknown_campaign")
        ),
        ad_stats=[
            *(make_ad_stat(ad_group_id=ad_group_id) for ad_group_id in (1, 1, 2, 3, 9)),
            make_ad_stat(campaign_id=9, ad_group_id=9),
        ],
        campaigns=AD_DIMENSION_TABLES["campaigns"],
        ad_groups=[
            (ad_group_id, f"Group {ad_group_id}", JAN) for ad_group_id in (1, 2, 3)
        ],
        spend=[
            spend(),
            spend(),
            spend(ad_group_name="Group 2"),
            spend(ad_group_name="Group 2", product="BETA"),
        ],
    ),
    make_example(
        jobs.ad_name_history,
        "entity string, entity_id long, version_no int, entity_name string, valid_from date, valid_until date, "
        "snapshots long",
        ("campaign", 1, 1, "a", JAN, APR, 2),
        ("campaign", 1, 2, "b", APR, MAY, 1),
        ("campaign", 1, 3, "a", MAY, None, 1),
        campaigns=[
            (1, "A", JAN),
            (1, "A", JAN),
            (1, None, FEB),
            (1, " a", MAR),
            (1, "b", APR),
            (1, "a", MAY),
        ],
    ),
    make_example(
        jobs.ad_performance_monthly,
        "spend_key string, product string, stat_month date, ad_clicks long, impressions long, spend_inr long, "
        "cpc_inr long, ctr_pct double",
        ("Italy", "ALPHA", MAR, 20, 300, 50, 3, 6.67),
        ad_stats=[
            make_ad_stat(),
            make_ad_stat(impressions=200, cost_micros=0),
            make_ad_stat("2023-12-31"),
            make_ad_stat(network="CONTENT"),
        ],
        spend=[spend(), spend()],
        **AD_DIMENSION_TABLES,
    ),
    make_example(
        jobs.ad_spend_bridge,
        "campaign_id long, ad_group_id long, spend_key string, product string, name_pairs long, is_ambiguous boolean",
        (1, 1, "Italy", "ALPHA", 2, True),
        (1, 1, "Malta", "ALPHA", 1, True),
        ad_stats=[make_ad_stat(network="CONTENT")],
        campaigns=[*AD_DIMENSION_TABLES["campaigns"], (1, "Renamed", FEB)],
        ad_groups=AD_DIMENSION_TABLES["ad_groups"],
        spend=[
            spend(),
            spend(campaign_name="renamed"),
            spend(spend_key="Malta"),
            spend(product=None),
        ],
    ),
    make_example(
        jobs.campaign_lineage,
        "campaign_id long, lineage_id long, lineage_campaigns long, lineage_names long, lineage_cost_micros long",
        *((campaign_id, 1, 3, 2, 100_000_000) for campaign_id in (1, 2, 3)),
        *((campaign_id, campaign_id, 1, 0, 0) for campaign_id in (4, 5)),
        campaigns=[
            (1, "a", JAN),
            (2, "A ", JAN),
            (2, "b", FEB),
            (3, "b", MAR),
            (4, " ", JAN),
            (5, "", JAN),
        ],
        ad_stats=[make_ad_stat(), make_ad_stat(campaign_id=3, network=None)],
    ),
    make_example(
        jobs.load_ad_stats,
        "stat_month date, campaign_id long, ad_group_id long, campaign_name string, ad_group_name string, "
        "active_days long, ad_clicks long, impressions long, cost_micros long",
        (MAR, 1, 1, "campaign 1", "group 1", 2, 30, 300, 150_000_000),
        ad_stats=[
            make_ad_stat(),
            make_ad_stat(),
            make_ad_stat("2026-03-31"),
            make_ad_stat(ad_group_id=9),
        ],
        **AD_DIMENSION_TABLES,
    ),
    make_example(
        jobs.cross_engine_product_spend,
        "product string, stat_month date, google_clicks long, google_inr long, google_cpc double, bing_clicks long, "
        "bing_inr long, bing_cpc double",
        ("ALPHA", MAR, 10, 50, 5.0, 2, 3, 1.25),
        (None, MAR, 0, 0, None, 2, 1, 0.5),
        ad_stats=[make_ad_stat()],
        keyword_stats=[make_keyword_row("a", "2.5"), make_keyword_row("a", ad_group=2)],
        ad_group_themes=AD_GROUP_THEME_ROWS,
    ),
    make_example(
        jobs.impression_share_trend,
        "product string, stat_month date, impressions long, eligible_impressions double, share_pct double, "
        "prior_share_pct double",
        (None, date(2025, 3, 1), 100, 200.0, 50.0, None),
        (None, MAR, 200, 500.0, 40.0, 50.0),
        ad_stats=[
            make_ad_stat("2025-03-31"),
            *(
                make_ad_stat(impression_share=share)
                for share in (1.0, 0.25, 0.0, 1.1, None)
            ),
        ],
    ),
    make_example(
        jobs.leadless_spend_runs,
        "engine string, campaign_name string, ad_group_name string, first_month date, last_month date, "
        "run_months int, cost_usd decimal(28,2), cost_incomplete boolean, recovered boolean",
        (GOOGLE, "campaign 1", "group 1", JAN, MAR, 3, 30, True, True),
        (GOOGLE, "campaign 1", "group 1", MAY, JUL, 3, 3, False, False),
        spend=[
            spend("10", None, JAN),
            spend("20", "-1", FEB, ad_group_name=" GROUP 1"),
            spend("40", "0", MAR, product="GAM"),
            spend("1", "0.000001", APR),
            *(spend("1", "0", month) for month in (MAY, JUN, JUL)),
            *(spend("1", "0", month, ad_group_name="gap") for month in (JAN, FEB, APR)),
            *(
                spend(cost, "0", month, ad_group_name="free")
                for cost, month in (("1", JAN), ("0", FEB), ("1", MAR))
            ),
            *(spend("1", "0", month, ad_group_name=" ") for month in (JAN, FEB, MAR)),
        ],
    ),
    make_example(
        jobs.top_keywords,
        "product string, period string, keyword_text string, ad_clicks long, impressions long, "
        "cost_inr decimal(28,2), cpc_inr double, cost_share double, keyword_rank int",
        ("ALPHA", "H12026", "a", 0, 10, 6, None, 0.5, 1),
        ("ALPHA", "H12026", "b", 4, 20, 6, 1.5, 0.5, 2),
        keyword_stats=[
            make_keyword_row("B "),
            make_keyword_row("b", "5", date(2026, 6, 30)),
            make_keyword_row("a", "6", clicks=0),
            make_keyword_row("c", day=JUL),
        ],
        ad_group_themes=AD_GROUP_THEME_ROWS,
    ),
    make_example(
        jobs.cross_engine_keyword_gaps,
        "product string, search_term string, ad_clicks long, cost_micros long, form_fills long, best_keyword string, "
        "coverage string",
        ("ALPHA", "log tool", 2, 2_000_000, 1, "log tool", "exact"),
        ("ALPHA", "best log tool", 1, 1_000_000, 1, "best log", "phrase"),
        ("ALPHA", "blog tools", 1, 1_000_000, 1, None, "none"),
        search_terms=[
            *(
                term(text)
                for text in ("Log\xa0 TOOL", "best log tool", "blog tools", " ")
            ),
            *(term(text, fills=0) for text in ("log tool", "tool")),
        ],
        keyword_stats=[
            *(make_keyword_row(text) for text in ("tool", "log  tool", "Best log")),
            make_keyword_row("blog", ad_group=2),
        ],
        ad_group_themes=AD_GROUP_THEME_ROWS,
    ),
    make_example(
        jobs.search_term_turnover,
        "product string, report_quarter date, gained_terms long, kept_terms long, lost_terms long, "
        "gained_clicks long, lost_clicks long",
        ("ALPHA", date(2025, 7, 1), 1, 0, 0, 5, 0),
        ("ALPHA", date(2025, 10, 1), 0, 0, 1, 0, 5),
        ("ALPHA", JAN, 2, 0, 0, 3, 0),
        ("ALPHA", APR, 0, 1, 1, 0, 2),
        search_terms=[
            term("a", date(2025, 8, 15), clicks=5),
            term("a"),
            term("b"),
            term("B"),
            term(" A", APR),
        ],
        ad_group_themes=AD_GROUP_THEME_ROWS,
    ),
    make_example(
        jobs.search_term_patterns,
        "phrase string, word_count int, term_rows long, ad_group_count long, ad_clicks long, cost_micros long, "
        "form_fills long, inr_per_fill double",
        ("go", 1, 2, 2, 2, 2_000_000, 1, 2.0),
        ("go go", 2, 1, 1, 1, 1_000_000, 0, None),
        search_terms=[term("Go  go\tgo", fills=0), term("go", ad_group=2), term(None)],
    ),
    make_example(
        jobs.brand_term_leakage,
        "ad_group_id long, period string, leaked_terms long, leaked_micros long, leaked_fills long, "
        "total_micros long, leaked_share double",
        (1, "H12026", 1, 2_000_000, 2, 8_000_000, 0.25),
        search_terms=[
            term("buy Quorvane"),
            term("BUY quorvane"),
            term("quorvanes", cost=6_000_000),
            term("quorvane", JAN, 2),
        ],
        ad_group_themes=AD_GROUP_THEME_ROWS,
    ),
    make_example(
        jobs.ad_name_near_matches,
        "campaign_name string, ad_group_name string, candidate_rank int, candidate_campaign string, "
        "candidate_ad_group string, distance int, cost_usd decimal(28,2)",
        ("campaïgn 12", "group1", 1, "campaign 1", "group 1", 3, 7),
        ("campaïgn 12", "grup1", 0, None, None, None, 0),
        spend=[
            spend("3", campaign_name="Campaïgn 12", ad_group_name="group1"),
            spend("4", campaign_name="campaïgn 12\t", ad_group_name="GROUP1"),
            spend(None, campaign_name="Campaïgn 12", ad_group_name="grup1"),
            spend(ad_group_name=None),
            spend(),
        ],
        ad_stats=[make_ad_stat(network="CONTENT")],
        **AD_DIMENSION_TABLES,
    ),
]
