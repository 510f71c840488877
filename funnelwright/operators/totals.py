"""Aggregations of additive measures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.functions.numbers import total, whole

AD_MEASURES = ("ad_clicks", "impressions", "cost_micros")


def sums(*measures: str) -> list[Column]:
    """Return a sum expression per measure, aliased to its name. The sum is null if there are no non-null values."""
    return [F.sum(measure).alias(measure) for measure in measures]


def sums_or_zero(*measures: str) -> list[Column]:
    """Return a sum expression per measure, aliased to its name. The sum is 0 if there are no non-null values."""
    return [total(measure).alias(measure) for measure in measures]


def aggregate_spend(spend: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate credited ``leads`` and ``spend_usd`` per group, rounding only after the exact sum."""
    return spend.groupBy(*group_cols).agg(
        whole(F.sum("credited_leads")).alias("leads"),
        whole(F.sum("cost_usd")).alias("spend_usd"),
    )


def aggregate_ad_stats(ad_stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum clicks, impressions and cost per group. Cost stays in integer micros so totals can be re-aggregated."""
    return ad_stats.groupBy(*group_cols).agg(*sums(*AD_MEASURES))


def rollup_totals(
    detail: DataFrame,
    group_cols: Sequence[str],
    total_group_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Compute detail rows per ``group_cols`` and ``is_total`` rows per ``total_group_cols`` in a single pass.

    Distinct counts are summed like any other measure, so a person in two detail rows is counted twice.
    """
    is_total = (F.grouping_id() > 0).alias("is_total")
    return detail.groupingSets(
        [list(group_cols), list(total_group_cols)], *group_cols
    ).agg(is_total, *sums_or_zero(*measures))


def append_totals(detail: DataFrame, totals: DataFrame) -> DataFrame:
    """Union detail rows and total rows, adding an ``is_total`` flag."""
    flagged_detail = detail.withColumn("is_total", F.lit(False))
    return flagged_detail.unionByName(
        totals.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )


def filter_by_min_total(
    df: DataFrame, measures: Sequence[str], min_total: int
) -> DataFrame:
    """Keep the rows whose measures sum to at least ``min_total``."""
    return df.filter(sum(map(F.col, measures), F.lit(0)) >= min_total)
