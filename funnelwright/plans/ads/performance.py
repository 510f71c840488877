"""Cost and impression share metrics reported by the ad platforms, in their billing currency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.functions.columns import alias_columns
from funnelwright.functions.numbers import (
    percent,
    safe_divide,
    micros_to_rupees,
    total,
    whole,
    micros_to_whole_rupees,
    to_wide_integer,
)
from funnelwright.operators.comparison import with_prior_year
from funnelwright.operators.filters import filter_not_null
from funnelwright.operators.joins import with_mapped_product
from funnelwright.operators.reshape import union_all
from funnelwright.operators.totals import sums
from funnelwright.plans.inputs import read_search_stats
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table


def cross_engine_product_spend(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare Google and Bing clicks, cost in rupees and cost per click, per product and month.

    Ad groups with a missing or conflicting product mapping are reported under a null product.
    """
    keys = ["ad_group_id", "stat_month"]
    google_stats = read_search_stats(spark, data, rules).withColumnRenamed(
        "ad_clicks", "google_clicks"
    )
    bing_stats = read_table(spark, data, "keyword_stats").withColumnRenamed(
        "ad_clicks", "bing_clicks"
    )
    monthly_stats = (
        union_all(google_stats, bing_stats)
        .groupBy(*keys)
        .agg(*sums("google_clicks", "cost_micros", "bing_clicks", "cost_inr"))
    )
    product_stats = with_mapped_product(
        monthly_stats, read_table(spark, data, "ad_group_themes")
    )

    google_micros = total(to_wide_integer("cost_micros"))
    bing_rupees = total("cost_inr")
    metrics = {
        "google_clicks": total("google_clicks"),
        "google_inr": micros_to_whole_rupees(google_micros),
        "google_cpc": safe_divide(
            micros_to_rupees(google_micros), total("google_clicks")
        ),
        "bing_clicks": total("bing_clicks"),
        "bing_inr": whole(bing_rupees),
        "bing_cpc": safe_divide(bing_rupees, total("bing_clicks")),
    }
    return product_stats.groupBy("product", "stat_month").agg(*alias_columns(metrics))


def impression_share_trend(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each product's monthly search impression share with a year-over-year comparison.

    A falling share means lost visibility; falling ``eligible_impressions`` mean falling demand. The share is
    total impressions divided by total eligible impressions, not an average of daily shares.
    """
    impressions = F.col("impressions")
    share = F.col("impression_share")
    stats = read_search_stats(spark, data, rules).filter(
        (impressions > 0) & (share > 0) & (share <= 1)
    )
    measures = sums("impressions", "eligible_impressions")
    monthly_stats = (
        stats.withColumn("eligible_impressions", impressions / share)
        .groupBy("ad_group_id", "stat_month")
        .agg(*measures)
    )
    product_stats = with_mapped_product(
        monthly_stats, read_table(spark, data, "ad_group_themes")
    )
    totals = product_stats.groupBy("product", "stat_month").agg(*measures)
    shares = totals.withColumn(
        "share_pct", percent("impressions", "eligible_impressions")
    )
    return with_prior_year(shares, ["product"], "stat_month", ["share_pct"])


def ad_cost_spikes(
    spark: SparkSession,
    data: DatasetLike,
    *,
    lookback_days: int = 28,
    min_baseline_days: int = 7,
    factor: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Detect runaway bidding: days on which a campaign's cost exceeds ``factor`` times its trailing daily mean.

    The mean covers the campaign's active days in the lookback window and requires at least ``min_baseline_days`` of
    them. Each alert includes that day's highest-cost ad group as a starting point for investigation.
    """
    stats = filter_not_null(read_search_stats(spark, data, rules), "cost_micros")
    ad_group_costs = stats.groupBy("campaign_id", "stat_date", "ad_group_id").agg(
        *sums("cost_micros")
    )
    top_ad_group = F.min(F.struct(-F.col("cost_micros"), "ad_group_id"))["ad_group_id"]
    daily_costs = ad_group_costs.groupBy("campaign_id", "stat_date").agg(
        *sums("cost_micros"), top_ad_group.alias("top_ad_group_id")
    )

    lookback_window = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("stat_date"))
        .rangeBetween(-lookback_days, -1)
    )
    daily_costs = daily_costs.withColumns(
        {
            "baseline_days": F.count("*").over(lookback_window),
            "baseline_total": F.sum("cost_micros").over(lookback_window),
        }
    )
    has_baseline = (F.col("baseline_days") >= min_baseline_days) & (
        F.col("baseline_total") > 0
    )
    is_spike = (
        to_wide_integer("cost_micros") * F.col("baseline_days")
        > to_wide_integer("baseline_total") * factor
    )
    return daily_costs.filter(has_baseline & is_spike).select(
        "campaign_id",
        "stat_date",
        "cost_micros",
        "baseline_days",
        safe_divide("baseline_total", "baseline_days").alias("baseline_micros"),
        "top_ad_group_id",
    )
