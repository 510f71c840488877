"""Scorecard analyses: owner rollups, the end-to-end funnel and conversion rate decomposition."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.functions.columns import is_true
from funnelwright.functions.dates import month_sequence
from funnelwright.functions.numbers import safe_divide, total, whole
from funnelwright.functions.predicates import is_excluded_spend
from funnelwright.operators.ad_links import attribute_ads
from funnelwright.operators.classify import filter_to_periods
from funnelwright.operators.comparison import align_prior, with_comparison_side
from funnelwright.operators.filters import (
    filter_by_source,
    filter_to_reporting_range,
    filter_non_brand_search_leads,
    filter_non_brand_spend,
    filter_by_lead_type,
)
from funnelwright.operators.funnel import aggregate_funnel
from funnelwright.operators.joins import join_dimension, with_market, with_spend_market
from funnelwright.operators.reshape import join_to_market_spine, full_outer_join
from funnelwright.operators.totals import sums
from funnelwright.plans.inputs import read_market_leads, read_search_stats
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table


def owner_rollup(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up qualified leads and conversions per period at market, owner and company level.

    Totals are reported both as distinct counts of people and as sums of the market counts, which is what summing
    the scorecard would give. The difference comes from people who appear in more than one market.
    """
    leads = filter_to_periods(
        read_market_leads(spark, data, rules), "created_month", rules.periods
    )
    leads = join_dimension(
        leads, read_table(spark, data, "markets").select("market", "owner"), "market"
    )
    rollup_levels = [["period", "owner"], ["period"]]
    counts = aggregate_funnel(
        leads, ["period", "owner", "market"], "clean_email", rules, totals=rollup_levels
    )

    is_market = F.col("rolled_up") == 0
    is_owner = F.col("rolled_up") == 1
    summed_cols = []
    for measure in ("leads", "conversions"):
        market_sum = F.sum(F.when(is_market, F.col(measure)))
        owner_total, grand_total = (
            market_sum.over(Window.partitionBy(*level)) for level in rollup_levels
        )
        value = (
            F.when(is_market, F.col(measure))
            .when(is_owner, owner_total)
            .otherwise(grand_total)
        )
        summed_cols.append(value.alias(f"added_{measure}"))
    grain = F.when(is_market, "market").when(is_owner, "owner").otherwise("all")
    return counts.select(
        "period",
        grain.alias("grain"),
        "owner",
        "market",
        "leads",
        "conversions",
        *summed_cols,
    )


def click_to_conversion_funnel(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the Google non-brand search funnel per market and month, from impressions to cost per conversion.

    Each stage is aggregated to market and month before the join to avoid fan-out.
    Months with excluded spend are flagged ``cost_incomplete`` and have a null cost per conversion.
    """

    def filter_to_report_months(df: DataFrame, month_col: str) -> DataFrame:
        return filter_to_reporting_range(df, month_col, rules).withColumn(
            "report_month", F.col(month_col)
        )

    keys = ["market", "report_month"]
    markets = read_table(spark, data, "markets")
    spend = filter_by_source(
        filter_non_brand_spend(read_table(spark, data, "spend"), rules),
        "source_name",
        [rules.google],
    )
    spend = with_spend_market(spend, markets)

    stats = filter_to_reporting_range(
        read_search_stats(spark, data, rules), "stat_date", rules
    )
    ad_dimensions = read_table(spark, data, "campaigns"), read_table(
        spark, data, "ad_groups"
    )
    ad_metrics = attribute_ads(
        stats, *ad_dimensions, spend, ["market"]
    ).withColumnRenamed("stat_month", "report_month")

    is_excluded = is_excluded_spend(rules)
    cost = (
        filter_to_report_months(
            filter_by_lead_type(spend, rules.all_leads_type), "spend_month"
        )
        .groupBy(*keys)
        .agg(
            whole(total("cost_usd", where=~is_excluded)).alias("spend_usd"),
            F.bool_or(is_excluded).alias("cost_incomplete"),
        )
    )

    leads = filter_non_brand_search_leads(read_table(spark, data, "leads"), rules)
    leads = filter_to_report_months(
        filter_by_source(leads, "first_source", [rules.google]), "created_month"
    )
    lead_counts = aggregate_funnel(
        with_market(leads, read_table(spark, data, "country_market")),
        keys,
        "clean_email",
        rules,
    )

    stages = full_outer_join(
        keys, ad_metrics.select(*keys, "impressions", "ad_clicks"), cost, lead_counts
    )
    report_months = month_sequence(rules.first_month, rules.last_month)
    is_incomplete = is_true(F.col("cost_incomplete"))
    return join_to_market_spine(
        markets.select("market"), stages, report_month=report_months
    ).withColumns(
        {
            "cost_incomplete": is_incomplete,
            "leads_per_click": safe_divide("leads", "ad_clicks"),
            "cost_per_conversion": F.when(
                ~is_incomplete, safe_divide("spend_usd", "conversions")
            ),
        }
    )


def conversion_rate_mix_shift(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Decompose the change in each market's conversion rate into performance and channel-mix effects.

    Compares the latest period year over year. ``rate_at_prior_mix`` weights the current channel rates by the prior
    year's mix: its difference from ``prior_rate`` is the performance effect, and the remainder is the mix effect.
    """
    latest_period = rules.latest_period
    leads = read_market_leads(spark, data, rules)
    leads = with_comparison_side(
        leads, "created_month", latest_period.first_month, latest_period.last_month
    )
    counts = aggregate_funnel(
        leads, ["market", "traffic_group", "side"], "lead_id", rules
    )
    channel_counts = align_prior(
        counts, ["market", "traffic_group"], ["leads", "conversions"]
    )

    # Fall back to the prior rate for channels with no current leads.
    rate = F.coalesce(
        safe_divide("current_conversions", "current_leads"),
        safe_divide("prior_conversions", "prior_leads"),
    )
    market_rates = channel_counts.groupBy("market").agg(
        *sums("prior_leads", "current_leads"),
        safe_divide(F.sum("prior_conversions"), F.sum("prior_leads")).alias(
            "prior_rate"
        ),
        safe_divide(F.sum("current_conversions"), F.sum("current_leads")).alias(
            "current_rate"
        ),
        safe_divide(F.sum(rate * F.col("prior_leads")), F.sum("prior_leads")).alias(
            "rate_at_prior_mix"
        ),
    )
    return market_rates.filter(
        (F.col("prior_leads") > 0) & (F.col("current_leads") > 0)
    )
