"""Definitions of the seven scorecard metrics, with helpers to aggregate, assemble and save scorecards."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import alias_columns
from funnelwright.functions.labels import value_with_change
from funnelwright.functions.numbers import total, whole
from funnelwright.functions.predicates import (
    is_all_leads_slice,
    is_converted,
    is_non_brand_search,
    is_qualified,
    is_excluded_spend,
)
from funnelwright.operators.comparison import align_prior, with_trend, with_yoy
from funnelwright.operators.filters import filter_non_brand_spend, valid_leads
from funnelwright.operators.funnel import count_distinct_people
from funnelwright.operators.metrics import missing_from
from funnelwright.operators.reshape import explode_variants, join_to_market_spine
from funnelwright.rules import Rules
from funnelwright.sources.sinks import ReportStore
from funnelwright.sources.workspace import OutputPath, resolve_output_folder

log = logging.getLogger(__name__)

# Scorecard metrics in display order. "sem" is search-engine marketing: non-brand paid search.
METRICS = (
    "qualified_leads",
    "qualified_conversions",
    "valid_leads",
    "valid_conversions",
    "sem_spend",
    "sem_leads",
    "sem_conversions",
)
LEAD_METRICS = tuple(
    metric for metric in METRICS if metric not in ("sem_spend", "sem_leads")
)
VALUE_COLUMNS = (
    "owner",
    "sort_order",
    "current_value",
    "prior_value",
    "yoy_pct",
    "trend",
)


def lead_metric_conditions(rules: Rules) -> Mapping[str, Column]:
    """Map each distinct-person metric to the predicate that at least one of a person's valid rows must satisfy."""
    qualified = is_qualified(rules)
    converted = is_converted(rules)
    return {
        "valid_leads": F.lit(True),
        "valid_conversions": converted,
        "qualified_leads": qualified,
        "qualified_conversions": qualified & converted,
        "sem_conversions": qualified & converted & is_non_brand_search(rules),
    }


def aggregate_lead_metrics(
    leads: DataFrame, group_keys: Sequence[str], rules: Rules
) -> DataFrame:
    """Compute the five distinct-person metrics in a single scan."""
    return count_distinct_people(
        valid_leads(leads, rules),
        group_keys,
        "clean_email",
        lead_metric_conditions(rules),
    )


def aggregate_spend_metrics(
    spend: DataFrame, group_keys: Sequence[str], rules: Rules
) -> DataFrame:
    """Sum non-excluded paid non-brand cost across all lead types, and credited leads from the all-leads slice."""
    metrics = {
        "sem_spend": whole(total("cost_usd", where=~is_excluded_spend(rules))),
        "sem_leads": whole(total("credited_leads", where=is_all_leads_slice(rules))),
    }
    return (
        filter_non_brand_spend(spend, rules)
        .groupBy(*group_keys)
        .agg(*alias_columns(metrics))
    )


def assemble_scorecard(
    spine: DataFrame,
    lead_metrics: DataFrame,
    spend_metrics: DataFrame,
    keys: Sequence[str],
    rules: Rules,
) -> DataFrame:
    """Build one row per spine row and metric from lead and spend metrics aggregated by ``keys`` and ``side``."""

    def unpivot_metrics(df: DataFrame) -> DataFrame:
        variants = [
            {"metric": F.lit(name), "value": F.col(name)}
            for name in df.columns
            if name in METRICS
        ]
        return explode_variants(df, [*keys, "side"], variants)

    values = align_prior(
        unpivot_metrics(lead_metrics).unionByName(unpivot_metrics(spend_metrics)),
        [*keys, "metric"],
        ["value"],
    )
    comparison = with_yoy(
        join_to_market_spine(spine, values, metric=METRICS),
        "current_value",
        "prior_value",
    )
    return with_trend(comparison, rules.trend_threshold_pct).select(
        *keys, "metric", *VALUE_COLUMNS
    )


def with_cell_text(scorecard: DataFrame) -> DataFrame:
    """Add a formatted ``cell_text`` column, such as ``1,234 (+9%)``."""
    text = value_with_change(
        "current_value", "prior_value", is_money=F.col("metric") == "sem_spend"
    )
    return scorecard.withColumn("cell_text", text)


def pivot_scorecard(
    scorecard: DataFrame, keys: Sequence[str], cell_value: Column
) -> DataFrame:
    """Pivot the scorecard to one row per ``keys`` combination, with one column of ``cell_value`` per metric."""
    return (
        with_cell_text(scorecard)
        .groupBy(*keys)
        .pivot("metric", METRICS)
        .agg(F.max(cell_value))
    )


def warn_of_missing_markets(
    scorecard: DataFrame,
    markets: DataFrame,
    report_type: str,
    month: date,
    out: OutputPath,
) -> None:
    """Log the configured markets that are absent or have only zero values, and write them to ``missing_markets``."""
    spark = scorecard.sparkSession
    nonzero_rows = scorecard.filter(
        (F.col("current_value") != 0) | (F.col("prior_value") != 0)
    )
    missing = missing_from(nonzero_rows, markets).select(
        F.lit(month).alias("report_month"),
        F.lit(report_type).alias("report"),
        "market",
        "sort_order",
    )
    store = ReportStore(
        spark,
        f"{resolve_output_folder(spark, out)}/missing_markets",
        ["report_month", "report"],
    )
    partition_filters = {"report_month": [month], "report": [report_type]}
    store.save(missing, ["sort_order"], **partition_filters)
    if market_names := [
        row.market for row in store.read(missing.schema, **partition_filters).collect()
    ]:
        log.warning(
            "%d markets are missing from the scorecard or without any figure: %s",
            len(market_names),
            market_names,
        )


def scorecard_store(spark: SparkSession, out: OutputPath) -> ReportStore:
    """Return the store for all scorecards, partitioned by ``report_month`` and ``report``."""
    return ReportStore(
        spark,
        f"{resolve_output_folder(spark, out)}/scorecards",
        ["report_month", "report"],
    )


def save_scorecard(
    scorecard: DataFrame,
    report_type: str,
    split_by: str,
    month: date,
    out: OutputPath,
    whole_kind: bool = False,
) -> None:
    """Write one report named ``<report_type>_<value>`` per value of ``split_by``, overwriting only those partitions.

    With ``whole_kind``, the month's other reports of this type are cleared, since their values no longer exist.
    """
    defaults = {"scope": F.lit("month"), "family": F.lit(None).cast("string")}
    report_rows = with_cell_text(scorecard).select(
        F.lit(month).alias("report_month"),
        F.concat(F.lit(f"{report_type}_"), split_by).alias("report"),
        *(
            name if name in scorecard.columns else value.alias(name)
            for name, value in defaults.items()
        ),
        "market",
        "metric",
        *VALUE_COLUMNS,
        "cell_text",
    )
    partition_filters = (
        {
            "report_month": [month],
            "report": lambda name: name.startswith(f"{report_type}_"),
        }
        if whole_kind
        else {}
    )
    scorecard_store(scorecard.sparkSession, out).save(
        report_rows, ["sort_order", "metric"], **partition_filters
    )
