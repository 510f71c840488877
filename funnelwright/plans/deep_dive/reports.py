"""The two persisted deep-dive reports. Both are partitioned by country; a rerun overwrites only its partitions."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import alias_columns
from funnelwright.functions.numbers import total
from funnelwright.functions.predicates import (
    is_non_brand_search,
    is_paid,
    is_paid_search,
)
from funnelwright.operators.classify import (
    filter_to_periods,
    with_brand_flag,
    with_page_type,
    with_period,
    with_url_path,
)
from funnelwright.operators.filters import (
    filter_by_source,
    filter_by_date,
    filter_by_product,
)
from funnelwright.operators.funnel import aggregate_funnel
from funnelwright.operators.reshape import explode_variants, union_all
from funnelwright.operators.themes import ThemeRules
from funnelwright.operators.totals import aggregate_spend
from funnelwright.plans.ads.attribution import ad_performance_monthly
from funnelwright.plans.deep_dive.channels import TAXONOMIES, rank_channels, rank_themes
from funnelwright.plans.deep_dive.pages import (
    rank_pages,
    with_page_type_by_any_locale,
    with_page_type_by_country_locale,
)
from funnelwright.plans.deep_dive.paid import with_paid_product
from funnelwright.plans.deep_dive.scope import (
    FOCUS_COUNTRIES,
    read_country_leads,
    read_country_spend,
    save_by_country,
    with_country,
)
from funnelwright.plans.deep_dive.spend import monthly_spend, themed_spend
from funnelwright.plans.inputs import read_theme_rules
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, as_dataset
from funnelwright.sources.workspace import (
    OutputPath,
    run_concurrently,
    materialize,
    resolve_output_folder,
)

# The top products, analyzed by default.
FOCUS_PRODUCTS = ("ALPHA", "BETA", "KAPPA", "GAM")

_SECTION_LABELS = ("period", "channel", "brand_flag", "item")
SECTION_KEYS = ("country", "section", *_SECTION_LABELS)
_CHANNEL_DIAGNOSTIC = "channel_profile"
_THEME_DIAGNOSTIC = "top_paid_themes"


class DeepDiveTables(NamedTuple):
    """The per-period report and the two diagnostic tables computed from the same scan."""

    report: DataFrame
    channels: DataFrame
    themes: DataFrame


def country_deep_dive_report(
    spark: SparkSession,
    data: DatasetLike,
    *,
    countries: Sequence[str] = FOCUS_COUNTRIES,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the first deep-dive report: spend, paid funnel, products, channels and page types by period.

    Saves the report as ``deep_dive`` under ``out``, along with two diagnostic tables for validating the rules
    against the country's data: ``channel_profile`` and ``top_paid_themes``. Each fact table is scanned once.
    Cost is reported as recorded; ``country_efficiency_report`` suppresses the double-counted portion.
    """
    report, channels, themes = build_deep_dive_tables(spark, data, countries, rules)
    folder = resolve_output_folder(spark, out)
    sort_columns = ["section", "channel", "brand_flag", "item", "period"]
    return run_concurrently(
        spark,
        lambda: save_by_country(report, f"{folder}/deep_dive", countries, sort_columns),
        lambda: save_by_country(
            channels, f"{folder}/{_CHANNEL_DIAGNOSTIC}", countries, ["channel_rank"]
        ),
        lambda: save_by_country(
            themes, f"{folder}/{_THEME_DIAGNOSTIC}", countries, ["theme_rank"]
        ),
    )[0]


def build_deep_dive_tables(
    spark: SparkSession, data: DatasetLike, countries: Sequence[str], rules: Rules
) -> DeepDiveTables:
    """Build the tables for ``country_deep_dive_report`` without saving them."""
    leads = with_country(read_country_leads(spark, data, countries, rules), countries)
    spend = read_country_spend(spark, data, countries).withColumnRenamed(
        "spend_key", "country"
    )
    counts = materialize(
        _build_lead_sections(leads, read_theme_rules(spark, data), rules), "deep-dive"
    )

    section_col = F.col("section")
    channels = counts.filter(section_col == _CHANNEL_DIAGNOSTIC).selectExpr(
        "country", "channel AS first_source", "leads"
    )
    themes = counts.filter(section_col == _THEME_DIAGNOSTIC).selectExpr(
        "country", "channel AS engine", "item AS theme", "leads", "conversions"
    )
    report = union_all(
        counts.filter(~section_col.isin(_CHANNEL_DIAGNOSTIC, _THEME_DIAGNOSTIC)),
        _build_spend_sections(spend, rules),
    )
    return DeepDiveTables(
        report, rank_channels(channels, "country"), rank_themes(themes, "country")
    )


def define_section(name: str, applies: Column, **labels: str) -> dict[str, Column]:
    """Define a report section by its row filter and the source column of each label. Unmapped labels are null."""
    null_string = F.lit(None).cast("string")
    label_exprs = {
        label: F.col(labels[label]) if label in labels else null_string
        for label in _SECTION_LABELS
    }
    return {"section": F.lit(name), "applies": applies, **label_exprs}


def _build_lead_sections(
    leads: DataFrame, theme_rules: ThemeRules, rules: Rules
) -> DataFrame:
    leads = with_period(
        filter_by_date(leads, "created_month", years=rules.years),
        "created_month",
        rules.periods,
    )
    leads = with_page_type(with_brand_flag(leads, "first_theme", rules), rules.locales)
    leads = with_paid_product(leads, theme_rules, rules)

    has_period = F.col("period").isNotNull()
    paid_filter = has_period & is_paid_search(rules)
    organic_filter = has_period & F.col("first_source").isin(*rules.organic_sources)
    engine_labels = {
        "period": "period",
        "channel": "first_source",
        "brand_flag": "brand_flag",
    }
    sections = [
        define_section("paid", paid_filter, **engine_labels),
        define_section(
            "paid_product",
            paid_filter & F.col("first_theme").isNotNull(),
            **engine_labels,
            item="theme_product",
        ),
        *(
            define_section(taxonomy, has_period, period="period", channel=taxonomy)
            for taxonomy in TAXONOMIES
        ),
        define_section("locality", organic_filter, period="period", item="page_type"),
        define_section(_CHANNEL_DIAGNOSTIC, F.lit(True), channel="first_source"),
        define_section(
            _THEME_DIAGNOSTIC,
            is_paid("first_source", rules),
            channel="first_source",
            item="first_theme",
        ),
    ]
    exploded = explode_variants(leads, ["country", "email", "status"], sections).filter(
        "applies"
    )
    return aggregate_funnel(exploded, SECTION_KEYS, "email", rules)


def _build_spend_sections(spend: DataFrame, rules: Rules) -> DataFrame:
    engine_labels = {
        "period": "period",
        "channel": "engine",
        "brand_flag": "brand_flag",
    }
    sections = [
        define_section("spend", F.lit(True), **engine_labels),
        define_section("spend_product", F.lit(True), **engine_labels, item="product"),
    ]
    exploded = explode_variants(
        themed_spend(spend, rules), ["country", "credited_leads", "cost_usd"], sections
    )
    return aggregate_spend(exploded, SECTION_KEYS)


def country_trend_report(
    spark: SparkSession,
    data: DatasetLike,
    *,
    countries: Sequence[str] = FOCUS_COUNTRIES,
    product: str = FOCUS_PRODUCTS[0],
    spend_products: Sequence[str] = FOCUS_PRODUCTS,
    own_locales: Mapping[str, str] | None = None,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the second deep-dive report: monthly time series that show when metrics changed.

    The ``ads`` section tracks ad performance for ``product``, ``funnel`` tracks non-brand leads per engine, and
    ``product_spend`` tracks Google non-brand spend on ``spend_products``. Saves the report as ``trends`` under
    ``out``, along with each country's ``top_landing_pages``. If ``own_locales`` is set, a page is classified as local
    only when it is under that country's locale. Each fact table is scanned once.
    """
    report, pages = build_trend_tables(
        spark, data, countries, product, spend_products, own_locales, rules
    )
    folder = resolve_output_folder(spark, out)
    return run_concurrently(
        spark,
        lambda: save_by_country(
            report, f"{folder}/trends", countries, ["section", "item", "report_month"]
        ),
        lambda: save_by_country(
            pages, f"{folder}/top_landing_pages", countries, ["page_rank"]
        ),
    )[0]


def build_trend_tables(
    spark: SparkSession,
    data: DatasetLike,
    countries: Sequence[str],
    product: str,
    spend_products: Sequence[str],
    own_locales: Mapping[str, str] | None,
    rules: Rules,
) -> tuple[DataFrame, DataFrame]:
    """Build the time series and top landing pages for ``country_trend_report`` without saving them."""
    leads = with_country(read_country_leads(spark, data, countries, rules), countries)
    leads = (
        with_page_type_by_any_locale(leads, rules.locales)
        if own_locales is None
        else with_page_type_by_country_locale(leads, own_locales)
    )
    spend = filter_by_source(
        read_country_spend(spark, data, countries), "source_name", [rules.google]
    )
    counts, spend = run_concurrently(
        spark,
        lambda: materialize(_count_trend_leads(leads, rules), "trend-leads"),
        lambda: materialize(
            filter_by_product(spend, [product, *spend_products]), "trend-spend"
        ),
    )

    data = as_dataset(data).with_table("spend", spend)
    ad_performance = ad_performance_monthly(
        spark, data, products=[product], rules=rules
    )
    product_spend = monthly_spend(spark, data, products=spend_products, rules=rules)
    ad_measures = ["ad_clicks", "impressions", "spend_inr", "cpc_inr", "ctr_pct"]
    report = union_all(
        counts.filter("NOT is_page").select(
            *_series_columns("funnel", "country", "month", "item"),
            "leads",
            "conversions",
        ),
        product_spend.select(
            *_series_columns("product_spend", "spend_key", "spend_month", "product"),
            "leads",
            "spend_usd",
        ),
        ad_performance.select(
            *_series_columns("ads", "spend_key", "stat_month", "product"), *ad_measures
        ),
    )
    period_aggs = {
        f"{measure}_{period.suffix}": total(
            measure, where=F.col("period") == period.label
        )
        for measure in ("leads", "conversions")
        for period in rules.periods
    }
    grouped_pages = counts.filter("is_page").groupBy(
        "country", F.col("item").alias("url_path"), "page_type"
    )
    return report, rank_pages(
        grouped_pages.agg(*alias_columns(period_aggs)), "country", rules
    )


def _count_trend_leads(leads: DataFrame, rules: Rules) -> DataFrame:
    """Count lead records per month and engine for non-brand search, and per period and page for organic search."""
    is_organic = (
        F.col("first_source").isin(*rules.organic_engine_sources)
        & F.col("landing_url").isNotNull()
    )
    is_non_brand = is_non_brand_search(rules)
    null_value = F.lit(None)
    labels = ["is_page", "item", "month", "page_type"]
    sections = [
        (
            is_non_brand,
            F.lit(False),
            F.col("first_source"),
            F.col("created_month"),
            null_value,
        ),
        (is_organic, F.lit(True), F.col("url_path"), null_value, F.col("page_type")),
    ]
    leads = with_url_path(
        filter_to_periods(
            leads.filter(is_non_brand | is_organic), "created_month", rules.periods
        )
    )
    variants = (dict(zip(["applies", *labels], section)) for section in sections)
    exploded = explode_variants(
        leads, ["country", "period", "lead_id", "status"], variants
    ).filter("applies")
    return aggregate_funnel(exploded, ["country", "period", *labels], "lead_id", rules)


def _series_columns(
    section: str, country_col: str, month_col: str, item_col: str
) -> list[Column]:
    return alias_columns(
        {
            "country": F.col(country_col),
            "section": F.lit(section),
            "report_month": F.col(month_col),
            "item": F.col(item_col),
        }
    )
