"""Fuzzy matching of spend to ad statistics for names that were mistyped or slightly changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.numbers import coalesce_zero, total
from funnelwright.functions.text import normalize_text
from funnelwright.operators.ad_links import (
    ID_COLUMNS,
    NAME_COLUMNS,
    get_historical_names,
    with_ad_names,
)
from funnelwright.operators.filters import filter_by_source, filter_not_null
from funnelwright.operators.near_names import edit_distance_join, near
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.workspace import materialize, releasing


@releasing
def ad_name_near_matches(
    spark: SparkSession,
    data: DatasetLike,
    *,
    max_distance: int = 3,
    suggestions: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Suggest the closest platform name pairs for each name pair in Google spend that matches no ad statistics.

    ``distance`` is the sum of the campaign and ad group name edit distances; ties are broken by code point order.
    A pair with no candidate within ``max_distance`` gets one row with rank 0. ``cost_usd`` is the unmatched cost,
    repeated on each suggestion. All historical names of an id are considered; pairs with a null name are dropped.
    """
    name_tables = (
        get_historical_names(read_table(spark, data, f"{entity}s"), entity)
        for entity in ("campaign", "ad_group")
    )
    ids_with_names = with_ad_names(
        read_table(spark, data, "ad_stats").select(*ID_COLUMNS).distinct(), *name_tables
    )
    spend = filter_by_source(
        read_table(spark, data, "spend", dated=False), "source_name", [rules.google]
    )
    platform_names = materialize(
        filter_not_null(ids_with_names, *NAME_COLUMNS).select(*NAME_COLUMNS).distinct(),
        "platform-names",
    )

    raw_name_costs = (
        filter_not_null(spend, *NAME_COLUMNS)
        .groupBy(*NAME_COLUMNS)
        .agg(F.sum("cost_usd").alias("cost_usd"))
    )
    by_normalized_name = raw_name_costs.groupBy(
        *(normalize_text(name).alias(name) for name in NAME_COLUMNS)
    )
    costs = by_normalized_name.agg(
        total("cost_usd").cast("decimal(28,2)").alias("cost_usd")
    )
    unmatched = materialize(
        costs.join(platform_names, list(NAME_COLUMNS), "left_anti"), "unlinked-names"
    )

    candidates = edit_distance_join(
        unmatched,
        platform_names,
        ["ad_group_name", "campaign_name"],
        max_distance,
        suggestions,
    )
    return unmatched.join(candidates, list(NAME_COLUMNS), "left").select(
        *NAME_COLUMNS,
        coalesce_zero("rank").alias("candidate_rank"),
        F.col(near("campaign_name")).alias("candidate_campaign"),
        F.col(near("ad_group_name")).alias("candidate_ad_group"),
        "distance",
        "cost_usd",
    )
