"""Allocate a pooled market's spend to its countries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.numbers import total
from funnelwright.functions.predicates import is_excluded_spend
from funnelwright.operators.apportion import apportion
from funnelwright.operators.filters import (
    filter_non_brand_lead_spend,
    filter_non_brand_search_leads,
    filter_not_null,
)
from funnelwright.operators.funnel import aggregate_funnel
from funnelwright.operators.joins import with_market, with_spend_market
from funnelwright.operators.reshape import fill_nulls_with_zero
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table

_ALLOCATION_KEYS = ["market", "report_month", "engine"]


def pooled_spend_allocation(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Allocate non-brand cost per market, month and engine to countries in proportion to their paid-search leads.

    Allocations sum to the total to the cent. Cost with no matching leads is kept in a single row with a null
    country. Suspect spend is excluded, and ``cost_incomplete`` flags the affected groups.
    """
    spend = filter_not_null(
        filter_non_brand_lead_spend(read_table(spark, data, "spend"), rules),
        "spend_month",
    )
    spend = with_spend_market(spend, read_table(spark, data, "markets")).withColumn(
        "suspect", is_excluded_spend(rules)
    )
    spend_totals = spend.withColumnsRenamed(
        {"spend_month": "report_month", "source_name": "engine"}
    ).groupBy(_ALLOCATION_KEYS)
    spend_totals = spend_totals.agg(
        total("cost_usd", ~F.col("suspect")).alias("pot"),
        F.bool_or("suspect").alias("cost_incomplete"),
    )

    leads = filter_not_null(
        filter_non_brand_search_leads(read_table(spark, data, "leads"), rules),
        "clean_email",
    )
    leads = with_market(leads, read_table(spark, data, "country_market"))
    leads = leads.withColumnsRenamed(
        {"created_month": "report_month", "first_source": "engine"}
    )
    country_counts = aggregate_funnel(
        leads, [*_ALLOCATION_KEYS, "country"], "clean_email", rules
    )

    spend_with_counts = fill_nulls_with_zero(
        spend_totals.join(country_counts, _ALLOCATION_KEYS, "left"),
        ["leads", "conversions"],
    )
    allocated = apportion(
        spend_with_counts,
        _ALLOCATION_KEYS,
        "pot",
        "leads",
        ["country"],
        "allocated_usd",
    )
    return allocated.select(
        *_ALLOCATION_KEYS,
        "country",
        "leads",
        "conversions",
        "allocated_usd",
        "cost_incomplete"
    )
