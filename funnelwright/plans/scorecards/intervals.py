"""Confidence intervals for year-over-year scorecard changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelwright.operators.bootstrap import with_change_interval
from funnelwright.operators.comparison import (
    MONTH,
    YEAR_TO_DATE,
    compare_distinct_people,
    with_comparison_window,
)
from funnelwright.operators.filters import valid_leads
from funnelwright.operators.joins import with_market
from funnelwright.operators.reshape import join_to_market_spine
from funnelwright.plans.scorecards.metrics import LEAD_METRICS, lead_metric_conditions
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table


def scorecard_change_intervals(
    spark: SparkSession,
    data: DatasetLike,
    *,
    month: date | None = None,
    ytd: bool = True,
    confidence: float = 0.95,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute a confidence interval for the year-over-year change in each market's five distinct-person metrics.

    The scorecard flags any 10% change as a trend, even from 10 people to 11. Here ``verdict`` is ``up`` or ``down``
    only if the entire interval lies on that side, and ``unclear`` otherwise. ``shared_people`` appear in both years
    and add no variance to the change. The interval is based on a Poisson bootstrap over people and is deterministic.
    """
    leads = with_market(
        valid_leads(read_table(spark, data, "leads"), rules),
        read_table(spark, data, "country_market"),
    )
    windowed_leads = with_comparison_window(
        leads, "created_month", month or rules.report_month, ytd
    )
    counts = compare_distinct_people(
        windowed_leads,
        ["scope", "market"],
        "clean_email",
        lead_metric_conditions(rules),
    )
    markets = read_table(spark, data, "markets").select("market")
    scopes = [MONTH, YEAR_TO_DATE] if ytd else [MONTH]
    densified = join_to_market_spine(
        markets, counts, scope=scopes, metric=LEAD_METRICS
    ).select(counts.columns)
    return with_change_interval(densified, confidence)
