"""Monthly scorecards with year-over-year comparisons."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.predicates import is_non_brand_search, is_qualified
from funnelwright.operators.comparison import (
    MONTH,
    YEAR_TO_DATE,
    with_comparison_window,
)
from funnelwright.operators.filters import (
    filter_by_geography,
    filter_by_date,
    valid_leads,
)
from funnelwright.operators.funnel import count_distinct_people
from funnelwright.operators.joins import with_market, with_spend_market
from funnelwright.operators.reshape import build_grid, explode_axes
from funnelwright.plans.scorecards.metrics import (
    pivot_scorecard,
    assemble_scorecard,
    aggregate_lead_metrics,
    lead_metric_conditions,
    save_scorecard,
    aggregate_spend_metrics,
    warn_of_missing_markets,
)
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.workspace import (
    OutputPath,
    materialize,
    resolve_output_folder,
)

_INPUT_TABLES = ("leads", "spend", "markets", "country_market")


def build_scorecard(
    leads: DataFrame,
    spend: DataFrame,
    markets: DataFrame,
    country_market: DataFrame,
    month: date,
    ytd: bool,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute all metrics per market and scope, scanning each fact table once."""
    keys = ["scope", "market"]
    leads = with_market(
        with_comparison_window(leads, "created_month", month, ytd), country_market
    )
    spend = with_spend_market(
        with_comparison_window(spend, "spend_month", month, ytd), markets
    )
    spine = explode_axes(markets, scope=[MONTH, YEAR_TO_DATE] if ytd else [MONTH])
    group_cols = [*keys, "side"]
    return assemble_scorecard(
        spine,
        aggregate_lead_metrics(leads, group_cols, rules),
        aggregate_spend_metrics(spend, group_cols, rules),
        keys,
        rules,
    )


def market_scorecard(
    spark: SparkSession,
    data: DatasetLike,
    *,
    month: date | None = None,
    ytd: bool = True,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the month-end report of leads, conversions and paid search per market, with year-over-year change and trend.

    Covers the month and, if ``ytd`` is set, the year to date, where people are deduplicated across months.
    Conversions are attributed to the month in which their lead was created. Warns about markets with no data,
    then saves the ``market_month`` and ``market_ytd`` reports with display labels.
    """
    month = (month or rules.report_month).replace(day=1)
    tables = {name: read_table(spark, data, name) for name in _INPUT_TABLES}
    scorecard = materialize(
        build_scorecard(**tables, month=month, ytd=ytd, rules=rules), "scorecard"
    )
    out = resolve_output_folder(spark, out)
    warn_of_missing_markets(scorecard, tables["markets"], "market", month, out)
    save_scorecard(scorecard, "market", "scope", month, out)
    return scorecard


def excluded_country_scorecard(
    spark: SparkSession,
    data: DatasetLike,
    *,
    month: date | None = None,
    ytd: bool = True,
    owner: str = "presales",
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the scorecard for the large countries not mapped to a market, treating each as its own market.

    Uses the same schema and metric definitions as the market scorecard, so together they cover the whole business.
    Saves the ``excluded_month`` and ``excluded_ytd`` reports alongside the month's other scorecards.
    """
    month = (month or rules.report_month).replace(day=1)
    countries = list(dict.fromkeys(rules.excluded_countries))
    country_array = F.lit(countries).cast("array<string>")
    markets = build_grid(spark, market=country_array).withColumns(
        {
            "country": F.col("market"),
            "spend_key": F.col("market"),
            "owner": F.lit(owner),
            "sort_order": F.array_position(country_array, F.col("market")).cast("int"),
        }
    )
    leads = filter_by_geography(read_table(spark, data, "leads"), "country", countries)
    spend = filter_by_geography(
        read_table(spark, data, "spend"), "spend_key", countries
    )
    scorecard = materialize(
        build_scorecard(leads, spend, markets, markets, month, ytd, rules), "scorecard"
    )
    out = resolve_output_folder(spark, out)
    warn_of_missing_markets(scorecard, markets, "excluded", month, out)
    save_scorecard(scorecard, "excluded", "scope", month, out)
    return scorecard


def scorecard_sheet(
    spark: SparkSession,
    data: DatasetLike,
    *,
    month: date | None = None,
    ytd: bool = True,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Pivot the market scorecard for display, with markets as sorted rows and labelled metrics as columns."""
    tables = {name: read_table(spark, data, name) for name in _INPUT_TABLES}
    scorecard = build_scorecard(
        **tables, month=month or rules.report_month, ytd=ytd, rules=rules
    )
    sheet = pivot_scorecard(
        scorecard, ["scope", "sort_order", "market", "owner"], F.col("cell_text")
    )
    return sheet.orderBy("scope", "sort_order")


def aggregate_tier_funnels(
    leads: DataFrame, group_cols: Sequence[str], rules: Rules
) -> DataFrame:
    """Aggregate the scorecard's lead metrics plus ``sem_crm_leads``, the base population for ``sem_conversions``."""
    conditions = {
        **lead_metric_conditions(rules),
        "sem_crm_leads": is_qualified(rules) & is_non_brand_search(rules),
    }
    return count_distinct_people(
        valid_leads(leads, rules), group_cols, "clean_email", conditions
    )


def market_funnel(
    spark: SparkSession,
    data: DatasetLike,
    *,
    months: Sequence[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count valid, qualified and non-brand paid-search leads and conversions per market and creation month."""
    leads = filter_by_date(
        read_table(spark, data, "leads"), "created_month", months=months
    )
    leads = with_market(leads, read_table(spark, data, "country_market"))
    return aggregate_tier_funnels(leads, ["market", "created_month"], rules)


def market_spend(
    spark: SparkSession,
    data: DatasetLike,
    *,
    months: Sequence[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate scorecard spend and credited leads per spend key and month, including keys with no market."""
    spend = filter_by_date(
        read_table(spark, data, "spend"), "spend_month", months=months
    )
    return aggregate_spend_metrics(spend, ["spend_key", "spend_month"], rules)
