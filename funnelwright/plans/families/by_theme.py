"""Product family reports based on the lead's first-touch campaign theme."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import to_column_name
from funnelwright.operators.classify import filter_to_periods, with_family
from funnelwright.operators.filters import (
    filter_by_geography,
    filter_by_date,
    filter_not_null,
)
from funnelwright.operators.funnel import aggregate_funnel
from funnelwright.operators.joins import join_dimension, with_family_by_code
from funnelwright.operators.metrics import with_conversion_rate
from funnelwright.operators.ranking import sort_report
from funnelwright.operators.reshape import pivot_measures
from funnelwright.operators.totals import (
    rollup_totals,
    append_totals,
    filter_by_min_total,
    sums_or_zero,
)
from funnelwright.plans.inputs import (
    read_market_leads,
    read_qualified_leads,
    read_theme_rules,
)
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table

NO_FAMILY = "OTHER"


def _with_theme_family(leads: DataFrame, data: DatasetLike, rules: Rules) -> DataFrame:
    return with_family(
        leads, read_theme_rules(leads.sparkSession, data), rules.family_rules
    )


def family_funnel_report(
    spark: SparkSession,
    data: DatasetLike,
    *,
    month: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one month's leads, conversions and rate per family and sub-family, omitting the excluded countries.

    A family's ``TOTAL`` row sums its sub-families, so a person in two sub-families is counted twice.
    """
    leads = filter_by_date(
        read_qualified_leads(spark, data, rules),
        "created_month",
        months=[month or rules.report_month],
    )
    leads = filter_by_geography(leads, "country", exclude=rules.excluded_countries)
    leads = filter_not_null(_with_theme_family(leads, data, rules), "family")
    keys = ["family", "sub_family"]
    counts = rollup_totals(
        aggregate_funnel(leads, keys, "email", rules),
        keys,
        ["family"],
        ["leads", "conversions"],
    )
    labelled_counts = counts.withColumn(
        "sub_family", F.when(F.col("is_total"), "TOTAL").otherwise(F.col("sub_family"))
    )
    return sort_report(
        with_conversion_rate(labelled_counts), ["family", "is_total", "sub_family"]
    )


def family_by_market(
    spark: SparkSession,
    data: DatasetLike,
    *,
    months: Sequence[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count qualified leads and conversions per creation month, market and theme-derived family."""
    leads = filter_by_date(
        read_market_leads(spark, data, rules), "created_month", months=months
    )
    leads = filter_not_null(_with_theme_family(leads, data, rules), "family")
    return aggregate_funnel(
        leads, ["created_month", "market", "family"], "email", rules
    )


def family_market_matrix(
    spark: SparkSession,
    data: DatasetLike,
    *,
    month: date | None = None,
    families: Sequence[str] = ("IDM", "SIEM"),
    total_label: str = "ROW TOTAL",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Pivot one month of ``family_by_market`` into a display table with two columns per family.

    Markets are sorted in their configured order, and those without leads are dropped. A grand total row is appended.
    """
    counts = family_by_market(
        spark, data, months=[month or rules.report_month], rules=rules
    )
    pivoted = pivot_measures(
        counts, ["market"], "family", families, ["leads", "conversions"]
    )
    measures = [name for name in pivoted.columns if name != "market"]
    active_markets = filter_by_min_total(
        pivoted, [f"{to_column_name(family)}_leads" for family in families], 1
    )
    detail_rows = join_dimension(
        active_markets,
        read_table(spark, data, "markets").select("market", "sort_order"),
        "market",
    )
    matrix = append_totals(
        detail_rows,
        detail_rows.agg(F.lit(total_label).alias("market"), *sums_or_zero(*measures)),
    )
    return sort_report(
        matrix.select("market", "is_total", "sort_order", *measures),
        ["is_total", "sort_order", "market"],
    )


def family_method_agreement(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cross-tabulate the code-derived and theme-derived families to explain discrepancies between the two reports."""
    leads = _with_theme_family(
        filter_to_periods(
            read_market_leads(spark, data, rules), "created_month", rules.periods
        ),
        data,
        rules,
    )
    leads = leads.withColumn(
        "theme_family", F.coalesce("family", F.lit(NO_FAMILY))
    ).drop("family")
    leads = with_family_by_code(
        leads, read_table(spark, data, "product_families"), "left"
    )
    leads = leads.withColumn("code_family", F.coalesce("family", F.lit(NO_FAMILY)))
    counts = aggregate_funnel(
        leads, ["market", "period", "code_family", "theme_family"], "email", rules
    )
    return counts.withColumn("agrees", F.col("code_family") == F.col("theme_family"))
