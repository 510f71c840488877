"""Scorecard metrics aggregated over spans (named sets of months)."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.months import shift_month
from funnelwright.operators.joins import with_market, with_spend_market
from funnelwright.operators.reshape import join_to_market_spine, full_outer_join
from funnelwright.plans.scorecards.metrics import (
    METRICS,
    aggregate_lead_metrics,
    aggregate_spend_metrics,
)
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table

_MONTH_NAMES = "january february march april may june july august september october november december".split()


def get_standard_spans(rules: Rules = DEFAULT_RULES) -> dict[str, list[date]]:
    """Return spans for each reporting quarter, the 12 months ending in the report month, and that month in every year."""
    spans, month = {}, rules.first_month
    while month <= rules.last_month:
        spans.setdefault(f"{month.year}-Q{(month.month + 2) // 3}", []).append(month)
        month = shift_month(month, 1)
    report_month = rules.report_month
    spans["trailing_year"] = [
        shift_month(report_month, -offset) for offset in range(12)
    ]
    spans[f"{_MONTH_NAMES[report_month.month - 1]}s"] = [
        report_month.replace(year=year) for year in rules.years
    ]
    return spans


def explode_spans(
    df: DataFrame, month_col: str, spans: Mapping[str, Sequence[date]]
) -> DataFrame:
    """Explode each row into one row per span that contains its month, adding a ``span_name`` column."""
    months_by_span = {
        name: [day.replace(day=1) for day in days] for name, days in spans.items()
    }
    span_names = F.array(
        *(
            F.when(F.col(month_col).isin(months), name)
            for name, months in months_by_span.items()
        )
    )
    filtered_df = df.filter(
        F.col(month_col).isin(sorted(set().union(*months_by_span.values())))
    )
    return filtered_df.withColumn("span_name", F.explode(span_names)).filter(
        F.col("span_name").isNotNull()
    )


def market_span_totals(
    spark: SparkSession,
    data: DatasetLike,
    *,
    spans: Mapping[str, Sequence[date]] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the seven scorecard metrics per market over named sets of months, such as quarters or a trailing year.

    People are deduplicated within each span, so a quarter can be less than the sum of its months. Spans may overlap
    or have gaps, and each fact table is scanned only once. ``spans`` defaults to ``get_standard_spans``.
    """
    spans = get_standard_spans(rules) if spans is None else spans
    if not spans:
        raise ValueError("name at least one span")
    keys = ["span_name", "market"]
    markets = read_table(spark, data, "markets")
    leads = with_market(
        read_table(spark, data, "leads"), read_table(spark, data, "country_market")
    )
    spend = with_spend_market(read_table(spark, data, "spend"), markets)
    metrics = full_outer_join(
        keys,
        aggregate_lead_metrics(
            explode_spans(leads, "created_month", spans), keys, rules
        ),
        aggregate_spend_metrics(
            explode_spans(spend, "spend_month", spans), keys, rules
        ),
    )
    return join_to_market_spine(
        markets.select("market"), metrics, span_name=list(spans)
    ).select(*keys, *METRICS)
