"""Readers for the filtered input tables shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from funnelwright.operators.filters import filter_by_networks, qualified_leads
from funnelwright.operators.joins import with_market
from funnelwright.operators.themes import ThemeRules
from funnelwright.rules import Rules
from funnelwright.sources.dataset import DatasetLike, read_table


def read_qualified_leads(
    spark: SparkSession, data: DatasetLike, rules: Rules, dated: bool = True
) -> DataFrame:
    """Read all lead rows that pass the four quality checks, without deduplicating them."""
    return qualified_leads(read_table(spark, data, "leads", dated), rules)


def read_market_leads(
    spark: SparkSession, data: DatasetLike, rules: Rules
) -> DataFrame:
    """Read the qualified lead rows whose country maps to a ``market``."""
    return with_market(
        read_qualified_leads(spark, data, rules),
        read_table(spark, data, "country_market"),
    )


def read_search_stats(
    spark: SparkSession, data: DatasetLike, rules: Rules
) -> DataFrame:
    """Read Google's daily ad statistics for the search networks."""
    return filter_by_networks(
        read_table(spark, data, "ad_stats"), rules.search_networks
    )


def read_theme_rules(spark: SparkSession, data: DatasetLike) -> ThemeRules:
    """Read the ordered rules that map a theme to a product or family."""
    return ThemeRules(read_table(spark, data, "theme_rules"))
