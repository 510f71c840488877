"""Conversion cohorts over fixed horizons, compared across the same months of several years."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import to_column_name, alias_columns
from funnelwright.functions.labels import count_with_rate
from funnelwright.functions.numbers import percent
from funnelwright.operators.classify import with_conversion_lag
from funnelwright.operators.filters import (
    filter_by_geography,
    filter_by_season,
    filter_by_date,
    qualified_leads,
    filter_not_null,
)
from funnelwright.operators.funnel import horizon_column, aggregate_funnel_by_horizon
from funnelwright.operators.ranking import sort_by_custom_order
from funnelwright.operators.reshape import (
    densify,
    explode_variants,
    build_grid,
    transpose_metrics,
    full_outer_join,
    fill_nulls_with_zero,
)
from funnelwright.plans.inputs import read_qualified_leads
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.sinks import save_table
from funnelwright.sources.workspace import OutputPath, resolve_output_folder

# Default region and countries for the cohort report.
FOCUS_REGION = "APAC"
FOCUS_COUNTRIES = (
    "Vietnam",
    "Singapore",
    "Philippines",
    "Indonesia",
    "Malaysia",
    "Thailand",
)


def _resolve_season(season: Sequence[int] | None, rules: Rules) -> tuple[int, int]:
    """Return the first and last month to compare, defaulting to January through the report month."""
    first_month, last_month = season or (1, rules.report_month.month)
    if not 1 <= first_month <= last_month <= 12:
        raise ValueError("a season is a first and a last month number within one year")
    return first_month, last_month


def build_regional_cohorts(
    leads: DataFrame,
    years: Sequence[int],
    season: tuple[int, int],
    horizons: Sequence[int],
    rules: Rules,
) -> DataFrame:
    """Aggregate the funnel by horizon per region, country and year, with regional rollups flagged as ``is_total``."""
    leads = filter_by_season(
        qualified_leads(leads, rules), "created_month", years, *season
    )
    leads = leads.withColumn("cohort_year", F.year("created_month"))
    group_keys = ["sales_region", "country", "cohort_year"]
    counts = aggregate_funnel_by_horizon(
        leads,
        group_keys,
        horizons,
        "clean_email",
        rules,
        totals=[["sales_region", "cohort_year"]],
    )
    counts = counts.withColumn("is_total", F.col("rolled_up") > 0).drop("rolled_up")
    return counts.filter(F.col("is_total") | F.col("country").isNotNull())


def conversion_cohorts_all_regions(
    spark: SparkSession,
    data: DatasetLike,
    *,
    regions: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    season: Sequence[int] | None = None,
    horizons: Sequence[int] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count leads and conversions within each horizon per sales region, country and year, over the same months.

    Every country and regional total has a row for every year; years without leads are zero-filled.
    """
    years = sorted(set(years or rules.years))
    leads = filter_by_geography(
        read_table(spark, data, "leads"), "sales_region", regions
    )
    counts = build_regional_cohorts(
        leads, years, _resolve_season(season, rules), horizons or rules.horizons, rules
    )
    return densify(
        counts, ["sales_region", "country", "is_total"], "cohort_year", years
    )


def conversion_cohort_report(
    spark: SparkSession,
    data: DatasetLike,
    *,
    region: str = FOCUS_REGION,
    countries: Sequence[str] = FOCUS_COUNTRIES,
    years: Sequence[int] | None = None,
    season: Sequence[int] | None = None,
    horizons: Sequence[int] | None = None,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the formatted cohort report for one sales region, with cells such as ``12 (3.4%)``.

    Each year has one row for leads and one per horizon; each country has a column. The last column is aggregated over
    the whole region, so it includes countries that are not shown. Writes the table under ``out`` as
    ``conversion_cohorts/<region>/report``, along with a ``notes`` table that flags years whose latest leads have not
    yet reached the longest horizon.
    """
    years, horizons, season = (
        sorted(set(years or rules.years)),
        horizons or rules.horizons,
        _resolve_season(season, rules),
    )
    leads = filter_by_geography(
        read_table(spark, data, "leads"), "sales_region", [region]
    )
    report_columns = [*countries, f"{region} total"]
    counts = build_regional_cohorts(leads, years, season, horizons, rules)
    counts = counts.filter(F.col("is_total") | F.col("country").isin(*countries))
    counts = counts.withColumn(
        "country", F.coalesce("country", F.lit(report_columns[-1]))
    ).drop("sales_region", "is_total")

    cells = full_outer_join(
        ["country", "cohort_year"],
        build_grid(spark, cohort_year=years, country=report_columns),
        counts,
    )
    cells = fill_nulls_with_zero(cells, ["leads", *map(horizon_column, horizons)])
    metrics = {"Leads": F.col("leads").cast("string")}
    metrics |= {
        f"{days}d Convs": count_with_rate(horizon_column(days), "leads")
        for days in horizons
    }
    report = transpose_metrics(
        cells, ["cohort_year"], metrics, "country", report_columns
    )

    folder = f"{resolve_output_folder(spark, out)}/conversion_cohorts/{to_column_name(region)}"
    saved_report = save_table(report, f"{folder}/report")
    notes = _with_maturity_notes(
        build_grid(spark, cohort_year=years), season[1], max(horizons), rules.as_of
    )
    save_table(notes, f"{folder}/notes")
    return sort_by_custom_order(
        saved_report, "metric", list(metrics), then=["cohort_year"]
    )


def _with_maturity_notes(
    cohorts: DataFrame, last_month: int, horizon: int, as_of: date
) -> DataFrame:
    complete_on = F.date_add(
        F.last_day(F.make_date("cohort_year", F.lit(last_month), F.lit(1))), horizon
    )
    maturity_cutoff = F.date_sub(F.lit(as_of), horizon)
    warning = F.concat(
        F.lit("Leads created after "),
        maturity_cutoff,
        F.lit(f" have not had their full {horizon} days."),
    )
    note_columns = {
        "horizon_days": F.lit(horizon),
        "complete_on": complete_on,
        "is_complete": complete_on <= as_of,
        "note": F.when(complete_on > as_of, warning),
    }
    return cohorts.withColumns(note_columns)


def cohort_maturity(
    spark: SparkSession,
    data: DatasetLike,
    *,
    as_of: date | None = None,
    horizons: Sequence[int] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report whether each region's monthly cohort has reached each horizon, and its mature leads' conversion rate.

    Recent leads have had less time to convert and would bias the rate downward, so ``mature_pct`` excludes them.
    """
    as_of, horizons = as_of or rules.as_of, sorted(set(horizons or rules.horizons))
    leads = filter_not_null(read_qualified_leads(spark, data, rules), "clean_email")
    leads = with_conversion_lag(filter_by_date(leads, "created_date", end=as_of), rules)
    group_keys = ["sales_region", "created_month"]

    age_days = F.datediff(F.lit(as_of), "created_date")
    conditions = {}
    for days in horizons:
        conditions[f"mature_{days}"] = age_days >= days
        conditions[f"converted_{days}"] = (age_days >= days) & (
            F.col("lag_days") <= days
        )
    max_created_date = F.max("created_date").alias("created_date")
    person_flags = leads.groupBy(*group_keys, "clean_email").agg(
        max_created_date,
        *(F.bool_or(cond).alias(name) for name, cond in conditions.items()),
    )
    cohorts = person_flags.groupBy(*group_keys).agg(
        max_created_date,
        F.count("*").alias("people"),
        *alias_columns({name: F.count_if(name) for name in conditions}),
    )

    def build_horizon_columns(days: int) -> dict[str, Column]:
        complete_on = F.date_add("created_date", days)
        return {
            "horizon_days": F.lit(days),
            "leads": F.col("people"),
            "mature_leads": F.col(f"mature_{days}"),
            "mature_conversions": F.col(f"converted_{days}"),
            "mature_pct": percent(f"converted_{days}", f"mature_{days}"),
            "complete_on": complete_on,
            "is_complete": complete_on <= as_of,
        }

    return explode_variants(cohorts, group_keys, map(build_horizon_columns, horizons))
