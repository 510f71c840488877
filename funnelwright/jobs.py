"""Re-exports all jobs from one namespace: ``jobs.market_scorecard(spark, "/data/marketing", month=...)``."""

from funnelwright.plans.ads.attribution import (
    ad_attribution_coverage,
    ad_performance_monthly,
    ad_spend_bridge,
)
from funnelwright.plans.ads.names import ad_name_history, campaign_lineage
from funnelwright.plans.ads.near_matches import ad_name_near_matches
from funnelwright.plans.ads.performance import (
    ad_cost_spikes,
    cross_engine_product_spend,
    impression_share_trend,
)
from funnelwright.plans.ads.waste import leadless_spend_runs
from funnelwright.plans.audits.configuration import configuration_audit
from funnelwright.plans.audits.definitions import (
    cost_definition_reconciliation,
    identity_count_comparison,
    qualification_waterfall,
)
from funnelwright.plans.audits.quality import (
    duplicate_spend_audit,
    input_quality_audit,
    unmapped_geography,
)
from funnelwright.plans.audits.vocabulary import (
    brand_variant_audit,
    channel_taxonomy_crosstab,
    theme_rule_audit,
)
from funnelwright.plans.cohorts.curves import (
    conversion_survival_curve,
    conversion_triangle,
)
from funnelwright.plans.cohorts.horizons import (
    cohort_maturity,
    conversion_cohort_report,
    conversion_cohorts_all_regions,
)
from funnelwright.plans.cohorts.timing import (
    conversions_by_close_month,
    late_data_restatement,
)
from funnelwright.plans.deep_dive.analysis import country_analysis_run
from funnelwright.plans.deep_dive.channels import (
    channel_mix,
    channel_profile,
    top_paid_themes,
)
from funnelwright.plans.deep_dive.gate import report_publish_gate
from funnelwright.plans.deep_dive.pages import (
    country_locale_pages,
    landing_page_decliners,
    organic_locality,
    top_landing_pages,
)
from funnelwright.plans.deep_dive.paid import (
    blended_conversion_rate,
    brand_product_funnel,
    conversion_rate_change_point,
    monthly_funnel,
    paid_funnel,
    paid_product_funnel,
)
from funnelwright.plans.deep_dive.reports import (
    country_deep_dive_report,
    country_trend_report,
)
from funnelwright.plans.estimates.lags import approx_lag_quantiles
from funnelwright.plans.estimates.people import approx_people_cube, approx_ytd_people
from funnelwright.plans.estimates.terms import approx_frequent_search_terms
from funnelwright.plans.families.by_code import (
    family_market_funnel,
    family_scorecard,
    family_scorecard_sheet,
    family_spend,
)
from funnelwright.plans.families.by_theme import (
    family_by_market,
    family_funnel_report,
    family_market_matrix,
    family_method_agreement,
)
from funnelwright.plans.loading.incremental import (
    incremental_funnel_refresh,
    lead_upsert,
)
from funnelwright.plans.loading.lead_store import lead_store_compaction
from funnelwright.plans.loading.loads import (
    lead_enrichment,
    load_ad_stats,
    load_leads,
    load_spend,
)
from funnelwright.plans.loading.spend_intake import spend_export_intake
from funnelwright.plans.models.ad_groups import (
    ad_group_product_suggestions,
    ad_group_segments,
)
from funnelwright.plans.models.budget import budget_reallocation, spend_response_curves
from funnelwright.plans.models.forecast import market_lead_forecast
from funnelwright.plans.models.lead_scores import (
    junk_lead_scores,
    lead_conversion_scores,
)
from funnelwright.plans.people.attribution import (
    first_last_touch_attribution,
    markov_channel_attribution,
)
from funnelwright.plans.people.histories import person_histories
from funnelwright.plans.people.overlap import (
    new_and_returning_people,
    person_identity_clusters,
    product_overlap,
)
from funnelwright.plans.scorecards.allocation import pooled_spend_allocation
from funnelwright.plans.scorecards.changes import scorecard_change_drivers
from funnelwright.plans.scorecards.history import (
    report_missing_markets,
    scorecard_backfill,
    scorecard_display_labels,
)
from funnelwright.plans.scorecards.intervals import scorecard_change_intervals
from funnelwright.plans.scorecards.monthly import (
    excluded_country_scorecard,
    market_funnel,
    market_scorecard,
    market_spend,
    scorecard_sheet,
)
from funnelwright.plans.scorecards.people_index import indexed_span_totals
from funnelwright.plans.scorecards.reruns import funnel_reports
from funnelwright.plans.scorecards.rollups import (
    click_to_conversion_funnel,
    conversion_rate_mix_shift,
    owner_rollup,
)
from funnelwright.plans.scorecards.spans import market_span_totals
from funnelwright.plans.search.keywords import cross_engine_keyword_gaps, top_keywords
from funnelwright.plans.search.terms import (
    brand_term_leakage,
    search_term_patterns,
    search_term_turnover,
)
from funnelwright.streaming.closings import stream_cohort_closings
from funnelwright.streaming.costs import stream_ad_rolling_rates, stream_market_spend
from funnelwright.streaming.funnels import (
    stream_conversion_horizons,
    stream_market_funnel,
)
from funnelwright.streaming.intake import stream_lead_intake
from funnelwright.streaming.sessions import stream_enquiry_sessions

__all__ = [
    "ad_attribution_coverage",
    "ad_cost_spikes",
    "ad_group_product_suggestions",
    "ad_group_segments",
    "ad_name_history",
    "ad_name_near_matches",
    "ad_performance_monthly",
    "ad_spend_bridge",
    "approx_frequent_search_terms",
    "approx_lag_quantiles",
    "approx_people_cube",
    "approx_ytd_people",
    "blended_conversion_rate",
    "brand_product_funnel",
    "brand_term_leakage",
    "brand_variant_audit",
    "budget_reallocation",
    "campaign_lineage",
    "channel_mix",
    "channel_profile",
    "channel_taxonomy_crosstab",
    "click_to_conversion_funnel",
    "cohort_maturity",
    "configuration_audit",
    "conversion_cohort_report",
    "conversion_cohorts_all_regions",
    "conversion_rate_change_point",
    "conversion_rate_mix_shift",
    "conversion_survival_curve",
    "conversion_triangle",
    "conversions_by_close_month",
    "cost_definition_reconciliation",
    "country_analysis_run",
    "country_deep_dive_report",
    "country_locale_pages",
    "country_trend_report",
    "cross_engine_keyword_gaps",
    "cross_engine_product_spend",
    "duplicate_spend_audit",
    "excluded_country_scorecard",
    "family_by_market",
    "family_funnel_report",
    "family_market_funnel",
    "family_market_matrix",
    "family_method_agreement",
    "family_scorecard",
    "family_scorecard_sheet",
    "family_spend",
    "first_last_touch_attribution",
    "funnel_reports",
    "identity_count_comparison",
    "impression_share_trend",
    "incremental_funnel_refresh",
    "indexed_span_totals",
    "input_quality_audit",
    "junk_lead_scores",
    "landing_page_decliners",
    "late_data_restatement",
    "lead_conversion_scores",
    "lead_enrichment",
    "lead_store_compaction",
    "lead_upsert",
    "leadless_spend_runs",
    "load_ad_stats",
    "load_leads",
    "load_spend",
    "market_funnel",
    "market_lead_forecast",
    "market_scorecard",
    "market_span_totals",
    "market_spend",
    "markov_channel_attribution",
    "monthly_funnel",
    "new_and_returning_people",
    "organic_locality",
    "owner_rollup",
    "paid_funnel",
    "paid_product_funnel",
    "person_histories",
    "person_identity_clusters",
    "pooled_spend_allocation",
    "product_overlap",
    "qualification_waterfall",
    "report_missing_markets",
    "report_publish_gate",
    "scorecard_backfill",
    "scorecard_change_drivers",
    "scorecard_change_intervals",
    "scorecard_display_labels",
    "scorecard_sheet",
    "search_term_patterns",
    "search_term_turnover",
    "spend_export_intake",
    "spend_response_curves",
    "stream_ad_rolling_rates",
    "stream_cohort_closings",
    "stream_conversion_horizons",
    "stream_enquiry_sessions",
    "stream_lead_intake",
    "stream_market_funnel",
    "stream_market_spend",
    "theme_rule_audit",
    "top_keywords",
    "top_landing_pages",
    "top_paid_themes",
    "unmapped_geography",
]
