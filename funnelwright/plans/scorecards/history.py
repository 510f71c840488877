"""Multi-month scorecard metrics computed in a single pass over the fact tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.functions.columns import alias_columns
from funnelwright.functions.dates import month_sequence
from funnelwright.functions.numbers import total, whole
from funnelwright.functions.predicates import is_converted, is_non_brand_search
from funnelwright.months import start_of_year, shift_month
from funnelwright.operators.comparison import with_prior_year, with_yoy
from funnelwright.operators.filters import (
    filter_by_date,
    filter_non_brand_spend,
    filter_not_null,
    drop_excluded_spend,
)
from funnelwright.operators.funnel import count_distinct_people
from funnelwright.operators.joins import with_spend_market
from funnelwright.operators.metrics import missing_from
from funnelwright.operators.reshape import (
    join_to_market_spine,
    explode_axes,
    full_outer_join,
)
from funnelwright.operators.totals import sums
from funnelwright.plans.inputs import read_market_leads
from funnelwright.plans.scorecards.metrics import with_cell_text
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.sinks import ReportStore
from funnelwright.sources.workspace import OutputPath, resolve_output_folder

_KEYS = ["market", "report_month"]


def _read_scorecard_inputs(
    spark: SparkSession,
    data: DatasetLike,
    first_month: date,
    last_month: date,
    rules: Rules,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the markets, plus their qualified leads and non-excluded non-brand spend in the ``report_month`` range."""
    markets = read_table(spark, data, "markets")
    leads = read_market_leads(spark, data, rules).withColumnRenamed(
        "created_month", "report_month"
    )
    spend = drop_excluded_spend(
        filter_non_brand_spend(read_table(spark, data, "spend"), rules), rules
    )
    spend = spend.withColumnRenamed("spend_month", "report_month")
    return (
        markets,
        filter_by_date(leads, "report_month", first_month, last_month),
        with_spend_market(
            filter_by_date(spend, "report_month", first_month, last_month), markets
        ),
    )


def aggregate_monthly_and_ytd_funnel(leads: DataFrame, rules: Rules) -> DataFrame:
    """Compute exact monthly and year-to-date lead and conversion counts per ``market`` and ``report_month``.

    Distinct counts are not additive across months. Instead, each person's year is encoded as two 12-bit masks, one
    for enquiry months and one for conversion months, from which any month range can be counted with a bitwise AND.
    """
    month_bit = F.expr("shiftleft(1, month(report_month) - 1)")
    by_person_year = filter_not_null(leads, "clean_email").groupBy(
        "market", F.year("report_month").alias("year"), "clean_email"
    )
    person_masks = by_person_year.agg(
        F.bit_or(month_bit).alias("enquired"),
        F.bit_or(F.when(is_converted(rules), month_bit)).alias("converted"),
    )
    mask_counts = person_masks.groupBy("market", "year", "enquired", "converted").agg(
        F.count("*").alias("people")
    )
    monthly_masks = explode_axes(mask_counts, month=F.sequence(F.lit(1), F.lit(12)))
    monthly_masks = monthly_masks.withColumn(
        "report_month", F.make_date("year", "month", F.lit(1))
    )
    aggregations = {
        f"{prefix}{measure}": total(
            "people", where=F.col(mask_col).bitwiseAND(period_mask) != 0
        )
        for prefix, period_mask in (("", month_bit), ("ytd_", month_bit * 2 - 1))
        for measure, mask_col in (("leads", "enquired"), ("conversions", "converted"))
    }
    return monthly_masks.groupBy(*_KEYS).agg(*alias_columns(aggregations))


def scorecard_backfill(
    spark: SparkSession,
    data: DatasetLike,
    *,
    first_month: date | None = None,
    last_month: date | None = None,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill monthly and year-to-date scorecard metrics for every market and month in one run.

    Writes ``scorecard_history`` under ``out``, partitioned by month. A rerun overwrites only the months it covers.
    """
    first_month = (first_month or rules.first_month).replace(day=1)
    last_month = last_month or rules.report_month
    if first_month > last_month:
        raise ValueError("first_month lies after last_month")
    lookback_start = start_of_year(shift_month(first_month, -12))
    markets, leads, spend = _read_scorecard_inputs(
        spark, data, lookback_start, last_month, rules
    )
    metrics = full_outer_join(
        _KEYS,
        aggregate_monthly_and_ytd_funnel(leads, rules),
        spend.groupBy(*_KEYS).agg(*sums("cost_usd")),
    )
    history = join_to_market_spine(
        markets.select("market"),
        metrics,
        report_month=month_sequence(lookback_start, last_month),
    )

    history = with_prior_year(
        history, ["market"], "report_month", ["leads", "ytd_leads"]
    )
    ytd_window = Window.partitionBy("market", F.year("report_month")).orderBy(
        "report_month"
    )
    history = history.withColumn("cost_usd", whole(F.sum("cost_usd").over(ytd_window)))
    history = history.withColumnRenamed("cost_usd", "ytd_spend_usd")
    history = with_yoy(
        filter_by_date(history, "report_month", first_month),
        "ytd_leads",
        "prior_ytd_leads",
        "ytd_yoy_pct",
    )

    store = ReportStore(
        spark,
        f"{resolve_output_folder(spark, out)}/scorecard_history",
        ["report_month"],
    )
    store.save(history, order_by=["market"])
    return filter_by_date(
        store.read(history.schema), "report_month", first_month, last_month
    )


def scorecard_display_labels(
    spark: SparkSession,
    data: DatasetLike,
    *,
    first_month: date | None = None,
    last_month: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Format each market's monthly qualified leads and spend as display labels, such as ``$1,234 (+9%)``.

    ``first_month`` defaults to the first month whose prior-year month is within the reporting calendar.
    """
    first_month = (first_month or shift_month(rules.first_month, 12)).replace(day=1)
    lookback_start = shift_month(first_month, -12)
    last_month = last_month or rules.report_month
    markets, leads, spend = _read_scorecard_inputs(
        spark, data, lookback_start, last_month, rules
    )
    lead_counts = count_distinct_people(
        leads, _KEYS, "clean_email", {"value": F.lit(True)}
    )
    spend_totals = spend.groupBy(*_KEYS).agg(whole(F.sum("cost_usd")).alias("value"))
    metrics = lead_counts.withColumn("metric", F.lit("qualified_leads")).union(
        spend_totals.withColumn("metric", F.lit("sem_spend"))
    )

    axes = {
        "report_month": month_sequence(lookback_start, last_month),
        "metric": ["qualified_leads", "sem_spend"],
    }
    densified = join_to_market_spine(markets.select("market"), metrics, **axes)
    comparison = with_prior_year(
        densified, ["market", "metric"], "report_month", ["value"]
    )
    return with_cell_text(
        filter_by_date(comparison, "report_month", first_month).withColumnRenamed(
            "value", "current_value"
        )
    )


def report_missing_markets(
    spark: SparkSession,
    data: DatasetLike,
    *,
    first_month: date | None = None,
    last_month: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the markets that have no source rows for a scorecard section in a month, with their owners.

    The scorecard shows these as zero, which makes a broken feed indistinguishable from a month with no activity.
    """
    first_month = (first_month or rules.first_month).replace(day=1)
    last_month = last_month or rules.report_month
    markets, leads, spend = _read_scorecard_inputs(
        spark, data, first_month, last_month, rules
    )
    lead_months = leads.groupBy(*_KEYS).agg(
        F.bool_or(is_non_brand_search(rules)).alias("has_search")
    )
    lead_sections = F.array(
        F.lit("qualified"), F.when(F.col("has_search"), "sem_funnel")
    )
    observed = explode_axes(lead_months, section=lead_sections).drop("has_search")
    observed = observed.union(spend.select(*_KEYS, F.lit("sem_spend")).distinct())

    axes = {
        "report_month": month_sequence(first_month, last_month),
        "section": ["qualified", "sem_funnel", "sem_spend"],
    }
    expected = explode_axes(markets.select("market", "owner"), **axes)
    return missing_from(observed, expected, ["report_month", "section", "market"])
