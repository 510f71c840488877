"""Validation of the brand list, theme rules and channel taxonomies against the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.numbers import coalesce_zero
from funnelwright.functions.predicates import is_brand
from funnelwright.functions.text import normalize_text
from funnelwright.operators.classify import filter_to_periods
from funnelwright.operators.filters import (
    filter_by_source,
    filter_paid_spend,
    filter_not_null,
)
from funnelwright.operators.funnel import count_distinct_people, aggregate_funnel
from funnelwright.operators.metrics import with_share
from funnelwright.operators.ranking import with_rank
from funnelwright.operators.reshape import (
    explode_axes,
    full_outer_join,
    fill_nulls_with_zero,
)
from funnelwright.operators.themes import find_matching_rules
from funnelwright.operators.totals import sums
from funnelwright.plans.inputs import read_qualified_leads
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.workspace import materialize


def _count_leads_per_theme(
    leads: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    leads_with_theme = filter_not_null(
        leads.withColumnRenamed("first_theme", "theme"), "theme"
    )
    return count_distinct_people(
        leads_with_theme, [*group_cols, "theme"], "email", {"leads": F.lit(True)}
    )


def brand_variant_audit(
    spark: SparkSession,
    data: DatasetLike,
    *,
    marker: str = "brand",
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find paid themes whose name contains ``marker`` but that are missing from the brand list.

    Their leads and cost are currently reported as non-brand. ``listed_as`` is the listed theme that differs only in
    case or leading and trailing whitespace, if there is one.
    """
    leads = read_qualified_leads(spark, data, rules, dated=False)
    return find_brand_variants(
        leads, read_table(spark, data, "spend", dated=False), [], marker, rules
    )


def find_brand_variants(
    qualified_leads: DataFrame,
    spend: DataFrame,
    group_cols: Sequence[str],
    marker: str = "brand",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the ``brand_variant_audit`` rows per ``group_cols`` from the given qualified leads and spend."""
    is_variant = F.lower("theme").contains(marker.lower()) & ~is_brand("theme", rules)
    lead_counts = _count_leads_per_theme(
        filter_by_source(qualified_leads, "first_source", rules.paid_sources),
        group_cols,
    )
    costs = (
        filter_paid_spend(spend, rules)
        .groupBy(*group_cols, "theme")
        .agg(F.count("*").alias("spend_rows"), *sums("cost_usd"))
    )
    variants = full_outer_join(
        [*group_cols, "theme"], lead_counts.filter(is_variant), costs.filter(is_variant)
    )

    brand_themes = F.lit(list(rules.brand_themes)).cast("array<string>")
    normalized_matches = F.filter(
        brand_themes, lambda brand: normalize_text(brand) == normalize_text("theme")
    )
    return fill_nulls_with_zero(
        variants, ["leads", "spend_rows", "cost_usd"]
    ).withColumn("listed_as", F.array_min(normalized_matches))


def theme_rule_audit(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate each rule set against each theme in use and classify it as ``unmatched``, ``clear`` or ``ambiguous``.

    Each theme includes its qualified lead count so that gaps can be prioritized. An ambiguous theme matches multiple
    labels, so its product depends on rule order.
    """
    themes = materialize(
        _count_leads_per_theme(read_qualified_leads(spark, data, rules, dated=False)),
        "themes",
    )
    theme_rules = read_table(spark, data, "theme_rules")
    matches = find_matching_rules(
        themes.withColumnRenamed("theme", "first_theme"), theme_rules
    )
    match_summary = matches.groupBy(
        "rule_set", F.col("first_theme").alias("theme")
    ).agg(
        F.count_distinct("rule_label").alias("labels"),
        F.min_by("rule_label", "rule_order").alias("rule_label"),
    )
    themes_with_rule_sets = themes.withColumn(
        "rule_sets", theme_rules.agg(F.collect_set("rule_set")).scalar()
    )
    audit = explode_axes(themes_with_rule_sets, rule_set=F.col("rule_sets")).join(
        match_summary, ["rule_set", "theme"], "left"
    )

    label_count = coalesce_zero("labels").alias("matched_labels")
    outcome = (
        F.when(label_count == 0, "unmatched")
        .when(label_count == 1, "clear")
        .otherwise("ambiguous")
    )
    return audit.select(
        "rule_set",
        "theme",
        label_count,
        outcome.alias("outcome"),
        "rule_label",
        "leads",
    )


def channel_taxonomy_crosstab(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cross-tabulate qualified leads and conversions by ``first_source`` and ``traffic_group`` for each period.

    ``is_main`` flags the traffic group with the most leads for a source, so a large ``source_share`` in any other
    group means that the two taxonomies disagree.
    """
    leads = filter_to_periods(
        read_qualified_leads(spark, data, rules), "created_month", rules.periods
    )
    source_keys = ["period", "first_source"]
    crosstab = with_share(
        aggregate_funnel(leads, [*source_keys, "traffic_group"], "email", rules),
        "leads",
        source_keys,
        "source_share",
    )
    ranked = with_rank(crosstab, source_keys, "leads", ["traffic_group"], "rank")
    return ranked.withColumn("is_main", F.col("rank") == 1).drop("rank")
