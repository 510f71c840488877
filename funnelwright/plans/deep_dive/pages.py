"""Landing page performance for organic leads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import first_match
from funnelwright.functions.dates import in_period
from funnelwright.functions.pages import extract_page_locale
from funnelwright.months import shift_month
from funnelwright.operators.classify import (
    filter_to_periods,
    with_page_type,
    with_period,
    with_url_path,
)
from funnelwright.operators.comparison import with_yoy
from funnelwright.operators.filters import filter_by_source, filter_not_null
from funnelwright.operators.funnel import (
    count_distinct_people,
    aggregate_funnel,
    aggregate_funnel_by_period,
)
from funnelwright.operators.ranking import top_k
from funnelwright.operators.totals import filter_by_min_total
from funnelwright.plans.deep_dive.scope import (
    Countries,
    read_country_leads,
    with_country,
)
from funnelwright.rules import DEFAULT_RULES, Period, Rules
from funnelwright.sources.dataset import DatasetLike

MIN_PAGE_LEADS = 5
TOP_PAGES = 40

# URL path prefix of each country's localized pages.
COUNTRY_LOCALES = {
    "Italy": "it",
    "Saudi Arabia": "sa",
    "Germany": "de",
    "France": "fr",
    "Brazil": "br",
}


def organic_locality(
    spark: SparkSession,
    data: DatasetLike,
    *,
    countries: Countries = None,
    extra_locales: Sequence[str] = ("sa",),
    identity: str = "email",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count organic leads and conversions per country and period, for each page locale and for global pages.

    Use this to assess the value of translated pages. The page locale does not have to match the lead's country.
    """
    leads = filter_by_source(
        read_country_leads(spark, data, countries, rules),
        "first_source",
        rules.organic_sources,
    )
    leads = with_page_type(
        filter_to_periods(leads, "created_month", rules.periods),
        [*rules.locales, *extra_locales],
    )
    return aggregate_funnel(
        leads, ["country_key", "period", "page_locale", "page_type"], identity, rules
    )


def top_landing_pages(
    spark: SparkSession,
    data: DatasetLike,
    *,
    countries: Countries = None,
    locales: Sequence[str] | None = None,
    min_leads: int = MIN_PAGE_LEADS,
    rank_period: str | None = None,
    k: int = TOP_PAGES,
    identity: str = "lead_id",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each country's top landing pages for organic search leads, with leads and conversions per period.

    A page must have at least ``min_leads`` across all periods. Pages are ranked by lead count in ``rank_period``,
    which defaults to the second most recent period (the last complete year).
    """
    leads = with_page_type_by_any_locale(
        _read_page_leads(spark, data, countries, rules),
        rules.locales if locales is None else locales,
    )
    pages = aggregate_funnel_by_period(
        leads, ["country_key", "url_path", "page_type"], identity, rules
    )
    return rank_pages(pages, "country_key", rules, min_leads, rank_period, k)


def country_locale_pages(
    spark: SparkSession,
    data: DatasetLike,
    *,
    own_locales: Mapping[str, str] = COUNTRY_LOCALES,
    min_leads: int = MIN_PAGE_LEADS,
    rank_period: str | None = None,
    k: int = TOP_PAGES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top landing pages per country, classifying only pages in the country's own locale as local.

    ``own_locales`` maps each country to include to its locale. A German page is ``Global`` for Italian leads, so the
    result isolates the contribution of each country's own translation.
    """
    countries = list(own_locales)
    leads = with_page_type_by_country_locale(
        with_country(_read_page_leads(spark, data, countries, rules), countries),
        own_locales,
    )
    pages = aggregate_funnel_by_period(
        leads, ["country", "url_path", "page_type"], "lead_id", rules
    )
    return rank_pages(pages, "country", rules, min_leads, rank_period, k)


def _read_page_leads(
    spark: SparkSession, data: DatasetLike, countries: Countries, rules: Rules
) -> DataFrame:
    leads = filter_by_source(
        read_country_leads(spark, data, countries, rules),
        "first_source",
        rules.organic_engine_sources,
    )
    return with_url_path(filter_not_null(leads, "landing_url"))


def with_page_type_by_any_locale(leads: DataFrame, locales: Sequence[str]) -> DataFrame:
    """Add ``page_type``: ``Local`` for pages under any of ``locales``, otherwise ``Global``."""
    return with_page_type(leads, locales, ("Local", "Global"))


def with_page_type_by_country_locale(
    leads: DataFrame, own_locales: Mapping[str, str]
) -> DataFrame:
    """Add ``page_type``: e.g. ``Local /it/`` if the page locale matches the lead's ``country``, otherwise ``Global``."""
    cases = (
        (
            (F.col("country") == country)
            & extract_page_locale("landing_url", [locale]).isNotNull(),
            f"Local /{locale.lower()}/",
        )
        for country, locale in own_locales.items()
    )
    return leads.withColumn("page_type", first_match(cases, otherwise="Global"))


def rank_pages(
    pages: DataFrame,
    country_column: str,
    rules: Rules,
    min_leads: int = MIN_PAGE_LEADS,
    rank_period: str | None = None,
    k: int = TOP_PAGES,
) -> DataFrame:
    """Return each country's top ``k`` pages by leads in ``rank_period``, among those with at least ``min_leads`` in total."""
    eligible_pages = filter_by_min_total(
        pages, [f"leads_{period.suffix}" for period in rules.periods], min_leads
    )
    measure = f"leads_{_get_ranking_period(rank_period, rules).suffix}"
    return top_k(
        eligible_pages,
        [country_column],
        measure,
        k,
        ["url_path", "page_type"],
        "page_rank",
    )


def _get_ranking_period(label: str | None, rules: Rules) -> Period:
    if label is None:
        return sorted(rules.periods, key=lambda period: period.last_month)[-2:][0]
    periods_by_label = {period.label: period for period in rules.periods}
    if label not in periods_by_label:
        raise ValueError(f"rank_period must be one of {', '.join(periods_by_label)}")
    return periods_by_label[label]


def landing_page_decliners(
    spark: SparkSession,
    data: DatasetLike,
    *,
    countries: Countries = None,
    min_leads: int = MIN_PAGE_LEADS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find organic pages whose latest-period leads fell year over year, and the country with the largest drop for each.

    Pages with no leads in the latest period are included. A page must have at least ``min_leads`` across all periods.
    """
    leads = filter_by_source(
        read_country_leads(spark, data, countries, rules),
        "first_source",
        rules.organic_sources,
    )
    leads = with_url_path(leads.filter(F.col("landing_url").startswith("/")))
    latest_period = rules.latest_period
    prior_period = Period(
        "prior",
        shift_month(latest_period.first_month, -12),
        shift_month(latest_period.last_month, -12),
    )
    conditions = {
        "all_leads": F.col("period").isNotNull(),
        "prior_leads": in_period("created_month", prior_period),
        "current_leads": in_period("created_month", latest_period),
    }
    leads = with_period(leads, "created_month", rules.periods).filter(
        conditions["all_leads"] | conditions["prior_leads"]
    )
    counts = count_distinct_people(
        leads, ["url_path", "country_key"], "lead_id", conditions, totals=[["url_path"]]
    )

    is_page_total = F.col("rolled_up") > 0
    country_delta = F.struct(
        (F.col("current_leads") - F.col("prior_leads")).alias("gain"), "country_key"
    )
    largest_drop = F.min(
        F.when(~is_page_total & (F.col("prior_leads") > 0), country_delta)
    )
    pages = counts.groupBy("url_path").agg(
        *(F.max(F.when(is_page_total, F.col(name))).alias(name) for name in conditions),
        largest_drop["country_key"].alias("worst_country"),
        (-largest_drop["gain"]).alias("worst_loss"),
    )
    pages_with_yoy = with_yoy(
        filter_by_min_total(pages, ["all_leads"], min_leads),
        "current_leads",
        "prior_leads",
    )
    return pages_with_yoy.filter(F.col("yoy_pct") <= -rules.trend_threshold_pct).select(
        "url_path",
        "prior_leads",
        "current_leads",
        "yoy_pct",
        "worst_country",
        "worst_loss",
    )
