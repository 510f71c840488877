"""Monthly lead forecasts per market, compared with actuals."""

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.dates import month_index, month_sequence
from funnelwright.functions.numbers import coalesce_zero, percent
from funnelwright.months import start_of_year
from funnelwright.operators.filters import filter_by_date
from funnelwright.operators.funnel import count_distinct_people
from funnelwright.operators.joins import join_dimension
from funnelwright.operators.reshape import join_to_market_spine
from funnelwright.operators.totals import sums
from funnelwright.plans.inputs import read_market_leads
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.sinks import save_table
from funnelwright.sources.workspace import (
    OutputPath,
    materialize,
    resolve_output_folder,
)


def market_lead_forecast(
    spark: SparkSession,
    data: DatasetLike,
    *,
    first_month: date | None = None,
    last_month: date | None = None,
    half_life_months: float = 6.0,
    growth_limits: Sequence[float] = (0.5, 2.0),
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return actual and forecast monthly qualified leads per market, fitted on the months before ``first_month``.

    Growth and seasonality are fitted on all markets combined, since most are too small for a reliable estimate, and
    then scaled by each market's share. All earlier months are used, with weights that halve every
    ``half_life_months``. Annual growth is clipped to ``growth_limits``, as more extreme values are treated as noise
    from sparse data. By default the forecast covers the report year through the report month. Writes per-market
    error metrics to ``forecast_errors`` under ``out``.
    """
    if half_life_months <= 0 or min(growth_limits) < 0.5 ** (12 / half_life_months):
        raise ValueError(
            "weights must fade at least as fast as the lower growth limit lets leads decline"
        )
    first_month = (first_month or start_of_year(rules.report_month)).replace(day=1)
    last_month = last_month or rules.report_month
    leads = filter_by_date(
        read_market_leads(spark, data, rules), "created_month", end=last_month
    )
    leads = leads.withColumnRenamed("created_month", "report_month")
    counts = count_distinct_people(
        leads, ["market", "report_month"], "clean_email", {"actual_leads": F.lit(True)}
    )
    counts = materialize(counts, "lead-series")

    month_offset = (
        month_index("report_month") - month_index(F.lit(first_month))
    ).alias("step")
    history = counts.filter(F.col("report_month") < first_month)
    monthly_totals = dict(
        history.filter("actual_leads > 0")
        .groupBy(month_offset)
        .sum("actual_leads")
        .collect()
    )
    growth, seasonal_factors = _fit_growth_and_seasonality(
        monthly_totals, half_life_months, growth_limits
    )
    weighted_leads = F.sum(
        F.pow(F.lit(2.0), month_offset / half_life_months) * F.col("actual_leads")
    )
    levels = history.groupBy("market").agg(weighted_leads.alias("level"))

    markets = read_table(spark, data, "markets").select("market")
    actuals = join_to_market_spine(
        markets, counts, report_month=month_sequence(first_month, last_month)
    )
    multiplier = F.pow(F.lit(growth), month_offset / 12) * F.get(
        F.lit(seasonal_factors), F.pmod(month_offset, F.lit(12))
    )
    forecast_leads = (coalesce_zero("level") * multiplier).alias("forecast_leads")
    forecast = join_dimension(actuals, levels, "market", "left").select(
        *actuals.columns, forecast_leads
    )

    error = F.col("forecast_leads") - F.col("actual_leads")
    error_metrics = forecast.groupBy("market").agg(
        *sums("actual_leads", "forecast_leads"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        percent(F.sum(F.abs(error)), F.sum("actual_leads")).alias("error_pct"),
        percent(F.sum(error), F.sum("actual_leads")).alias("bias_pct"),
    )
    save_table(error_metrics, f"{resolve_output_folder(spark, out)}/forecast_errors")
    return forecast


def _fit_growth_and_seasonality(
    monthly_totals: Mapping[int, int],
    half_life_months: float,
    growth_limits: Sequence[float],
) -> tuple[float, list[float]]:
    """Return the annual growth factor and twelve seasonal factors, in expected leads per weighted historical lead.

    ``monthly_totals`` holds the non-zero monthly lead totals, keyed by month offset from the first forecast month.
    """
    yoy_offsets = [offset for offset in monthly_totals if offset - 12 in monthly_totals]
    growth = (
        sum(monthly_totals[offset] for offset in yoy_offsets)
        / sum(monthly_totals[offset - 12] for offset in yoy_offsets)
        if yoy_offsets
        else 1.0
    )
    growth = float(np.clip(growth, *growth_limits))

    offsets = np.arange(min(monthly_totals, default=0), 0)
    weighted_leads = np.exp2(offsets / half_life_months) * [
        monthly_totals.get(offset, 0) for offset in offsets
    ]
    if not weighted_leads.sum():
        return growth, [0.0] * 12
    trend = np.exp2(offsets * (1 / half_life_months + np.log2(growth) / 12))
    shares, exposures = (
        np.bincount(offsets % 12, values, 12)
        for values in (weighted_leads / weighted_leads.sum(), trend)
    )
    return (
        growth,
        np.divide(
            shares, exposures, out=np.full(12, 1 / trend.sum()), where=exposures > 0
        ).tolist(),
    )
