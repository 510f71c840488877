"""Product family reports based on the product code recorded in the CRM and the spend table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.operators.comparison import with_comparison_window
from funnelwright.operators.filters import (
    filter_by_brand,
    filter_by_geography,
    filter_by_date,
    filter_by_lead_type,
)
from funnelwright.operators.joins import (
    with_family_by_code,
    with_market,
    with_spend_family,
    with_spend_market,
)
from funnelwright.operators.reshape import explode_axes
from funnelwright.operators.totals import aggregate_spend
from funnelwright.plans.scorecards.metrics import (
    METRICS,
    pivot_scorecard,
    assemble_scorecard,
    aggregate_lead_metrics,
    save_scorecard,
)
from funnelwright.plans.scorecards.monthly import aggregate_tier_funnels
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.sinks import ReportStore
from funnelwright.sources.workspace import (
    OutputPath,
    materialize,
    resolve_output_folder,
)


def _aggregate_family_spend(
    spend: DataFrame, families: DataFrame, keys: Sequence[str], rules: Rules
) -> DataFrame:
    """Aggregate non-brand spend and credited leads by ``keys``.

    Unlike the market scorecard, this uses the all-leads lead type for every source, including suspect ones.
    """
    spend = filter_by_lead_type(
        filter_by_brand(spend, "theme", brand=False, rules=rules), rules.all_leads_type
    )
    totals = aggregate_spend(with_spend_family(spend, families), keys)
    return totals.select(
        *keys, F.col("spend_usd").alias("sem_spend"), F.col("leads").alias("sem_leads")
    )


def _build_family_scorecard(
    spark: SparkSession, data: DatasetLike, month: date, rules: Rules
) -> DataFrame:
    markets = read_table(spark, data, "markets")
    families = read_table(spark, data, "product_families")
    leads = with_comparison_window(
        read_table(spark, data, "leads"), "created_month", month
    )
    leads = with_family_by_code(
        with_market(leads, read_table(spark, data, "country_market")), families
    )
    spend = with_spend_market(
        with_comparison_window(read_table(spark, data, "spend"), "spend_month", month),
        markets,
    )

    keys = ["family", "market"]
    lead_metrics = aggregate_lead_metrics(leads, [*keys, "side"], rules)
    spend_metrics = _aggregate_family_spend(spend, families, [*keys, "side"], rules)
    markets_with_families = markets.withColumn(
        "families", families.agg(F.collect_set("family")).scalar()
    )
    spine = explode_axes(markets_with_families, family=F.col("families"))
    return assemble_scorecard(spine, lead_metrics, spend_metrics, keys, rules)


def family_scorecard(
    spark: SparkSession,
    data: DatasetLike,
    *,
    month: date | None = None,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the month's seven scorecard metrics for each family in ``product_families``.

    A person who enquires about products in two families counts as a lead in both. Saves one ``family_<name>`` report
    per family alongside the month's market scorecard, which is left unchanged. A rerun also clears the reports of
    families that no longer exist.
    """
    month = (month or rules.report_month).replace(day=1)
    scorecard = materialize(
        _build_family_scorecard(spark, data, month, rules), "scorecard"
    )
    save_scorecard(scorecard, "family", "family", month, out, whole_kind=True)
    return scorecard


def family_scorecard_sheet(
    spark: SparkSession,
    data: DatasetLike,
    *,
    month: date | None = None,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Pivot the family scorecard for display: per family, markets in sort order and formatted metrics as columns.

    Saves one sheet per family in ``family_sheets`` under ``out``, where ``<metric>_trend`` marks each cell ``up``,
    ``down`` or ``flat`` based on its unrounded change. A rerun overwrites all sheets for that month.
    """
    month = (month or rules.report_month).replace(day=1)
    keys = ["family", "market", "owner", "sort_order"]
    pivoted = pivot_scorecard(
        _build_family_scorecard(spark, data, month, rules),
        keys,
        F.struct("cell_text", "trend"),
    )
    sheets = pivoted.select(
        F.lit(month).alias("report_month"),
        F.concat(F.lit("family_"), "family").alias("sheet"),
        *keys,
        *(F.col(metric)["cell_text"].alias(metric) for metric in METRICS),
        *(F.col(metric)["trend"].alias(f"{metric}_trend") for metric in METRICS),
    )
    store = ReportStore(
        spark,
        f"{resolve_output_folder(spark, out)}/family_sheets",
        ["report_month", "sheet"],
    )
    store.save(
        sheets, ["sort_order", "market"], report_month=[month], sheet=lambda _: True
    )
    return store.read(sheets.schema, report_month=[month]).select(*keys, *METRICS)


def family_market_funnel(
    spark: SparkSession,
    data: DatasetLike,
    *,
    months: Sequence[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count valid, qualified and non-brand paid-search leads and conversions per family, market and month."""
    leads = filter_by_date(
        read_table(spark, data, "leads"), "created_month", months=months
    )
    leads = with_market(leads, read_table(spark, data, "country_market"))
    leads = with_family_by_code(leads, read_table(spark, data, "product_families"))
    return aggregate_tier_funnels(leads, ["family", "market", "created_month"], rules)


def family_spend(
    spark: SparkSession,
    data: DatasetLike,
    *,
    months: Sequence[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sum non-brand spend and credited leads per family, spend key and month, omitting the excluded countries."""
    spend = filter_by_date(
        read_table(spark, data, "spend"), "spend_month", months=months
    )
    spend = filter_by_geography(spend, "spend_key", exclude=rules.excluded_countries)
    families = read_table(spark, data, "product_families")
    return _aggregate_family_spend(
        spend, families, ["family", "spend_key", "spend_month"], rules
    )
