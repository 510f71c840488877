"""Lead acquisition channels by country."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.operators.classify import filter_to_periods
from funnelwright.operators.filters import filter_by_source, filter_by_date
from funnelwright.operators.funnel import aggregate_funnel
from funnelwright.operators.metrics import with_share
from funnelwright.operators.ranking import top_k, with_rank
from funnelwright.operators.reshape import explode_variants
from funnelwright.plans.deep_dive.scope import Countries, read_country_leads
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike

TAXONOMIES = ("first_source", "traffic_group")
TOP_THEMES = 50


def channel_mix(
    spark: SparkSession,
    data: DatasetLike,
    *,
    countries: Countries = None,
    taxonomies: Sequence[str] = TAXONOMIES,
    identity: str = "email",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute leads, conversions and lead share per country, period and channel, for each taxonomy.

    The two default taxonomies often disagree, so a deep-dive shows both. A person with leads in multiple channels is
    counted once in each.
    """
    leads = filter_to_periods(
        read_country_leads(spark, data, countries, rules),
        "created_month",
        rules.periods,
    )
    taxonomy_variants = [
        {"taxonomy": F.lit(taxonomy), "channel": F.col(taxonomy)}
        for taxonomy in taxonomies
    ]
    channel_leads = explode_variants(
        leads, ["country_key", "period", identity, "status"], taxonomy_variants
    )
    partition_keys = ["country_key", "period", "taxonomy"]
    return with_share(
        aggregate_funnel(channel_leads, [*partition_keys, "channel"], identity, rules),
        "leads",
        partition_keys,
        "lead_share",
    )


def channel_profile(
    spark: SparkSession,
    data: DatasetLike,
    *,
    countries: Countries = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rank each country's distinct first-touch channel spellings by lead count over all reporting years.

    Run this before a deep-dive to check for spellings missing from the source lists in the rules.
    """
    leads = filter_by_date(
        read_country_leads(spark, data, countries, rules),
        "created_month",
        years=rules.years,
    )
    return rank_channels(
        aggregate_funnel(leads, ["country_key", "first_source"], "email", rules),
        "country_key",
    )


def rank_channels(counts: DataFrame, country_column: str) -> DataFrame:
    """Add ``channel_rank`` by lead count, partitioned by ``country_column``, and drop ``conversions``."""
    return with_rank(
        counts.drop("conversions"),
        [country_column],
        "leads",
        ["first_source"],
        "channel_rank",
    )


def top_paid_themes(
    spark: SparkSession,
    data: DatasetLike,
    *,
    countries: Countries = None,
    k: int = TOP_THEMES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each country's top ``k`` (engine, theme) pairs by lead count, over all reporting years and campaign types.

    Run this before a deep-dive to check that the brand list and product rules cover the themes in use.
    """
    leads = filter_by_source(
        read_country_leads(spark, data, countries, rules),
        "first_source",
        rules.paid_sources,
    )
    leads = filter_by_date(leads, "created_month", years=rules.years)
    leads = leads.withColumnsRenamed({"first_source": "engine", "first_theme": "theme"})
    return rank_themes(
        aggregate_funnel(leads, ["country_key", "engine", "theme"], "email", rules),
        "country_key",
        k,
    )


def rank_themes(
    counts: DataFrame, country_column: str, k: int = TOP_THEMES
) -> DataFrame:
    """Return the top ``k`` (engine, theme) pairs by lead count, partitioned by ``country_column``."""
    return top_k(
        counts, [country_column], "leads", k, ["engine", "theme"], "theme_rank"
    )
