"""Decompose each market's year-over-year change into segment contributions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.functions.columns import alias_columns
from funnelwright.functions.numbers import percent, safe_divide
from funnelwright.functions.predicates import is_converted
from funnelwright.months import start_of_year
from funnelwright.operators.comparison import align_prior, with_comparison_side
from funnelwright.operators.filters import filter_not_null
from funnelwright.operators.joins import join_dimension
from funnelwright.operators.reshape import explode_variants
from funnelwright.plans.inputs import read_market_leads
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike
from funnelwright.sources.workspace import materialize

_MEASURES = {"leads": "lead_points", "conversions": "conversion_points"}


def scorecard_change_drivers(
    spark: SparkSession,
    data: DatasetLike,
    *,
    month: date | None = None,
    ytd: bool = True,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Break down each market's change in qualified leads and conversions by country, channel and product.

    Distinct counts are not additive across segments, so a person in several segments of a dimension is weighted
    equally across them. Each dimension's percentage-point contributions then sum to the scorecard's percentage change.
    """
    month = (month or rules.report_month).replace(day=1)
    leads = filter_not_null(read_market_leads(spark, data, rules), "clean_email")
    leads = with_comparison_side(
        leads, "created_month", start_of_year(month) if ytd else month, month
    )
    dimensions = {
        name: F.col(name) for name in ("country", "first_source", "traffic_group")
    }
    dimensions["product"] = F.lower("product")
    variants = [
        {"dimension": F.lit(name), "segment": segment}
        for name, segment in dimensions.items()
    ]

    person_keys = ["market", "side", "clean_email"]
    memberships = explode_variants(leads, [*person_keys, "status"], variants).groupBy(
        *person_keys, "dimension", "segment"
    )
    memberships = memberships.agg(
        F.bool_or(is_converted(rules)).cast("int").alias("converted")
    )
    person_window = Window.partitionBy(*person_keys, "dimension")
    shares = memberships.withColumns(
        {
            "leads": 1 / F.count("*").over(person_window),
            "conversions": safe_divide(
                "converted", F.sum("converted").over(person_window)
            ),
        }
    )

    group_keys = ["market", "dimension"]
    segment_totals = materialize(
        align_prior(shares, [*group_keys, "segment"], list(_MEASURES)), "segments"
    )
    baselines = segment_totals.groupBy(group_keys).agg(
        *(F.round(F.sum(f"prior_{name}")).alias(f"base_{name}") for name in _MEASURES)
    )
    contributions = {
        output_col: percent(
            F.col(f"current_{name}") - F.col(f"prior_{name}"), f"base_{name}"
        )
        for name, output_col in _MEASURES.items()
    }
    value_cols = [
        f"{side}_{name}" for name in _MEASURES for side in ("prior", "current")
    ]
    return join_dimension(segment_totals, baselines, group_keys).select(
        *group_keys, "segment", *value_cols, *alias_columns(contributions)
    )
