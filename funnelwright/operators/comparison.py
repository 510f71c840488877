"""Year-over-year comparisons."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.functions.columns import alias_columns
from funnelwright.functions.dates import month_index
from funnelwright.functions.numbers import percent
from funnelwright.months import start_of_year, shift_month
from funnelwright.operators.reshape import explode_variants, pivot_measures

MONTH, YEAR_TO_DATE = "month", "ytd"
CURRENT, PRIOR = "current", "prior"


def with_comparison_side(
    df: DataFrame, month_col: str, first_month: date, last_month: date
) -> DataFrame:
    """Filter to the given months and the same months a year earlier, setting ``side`` to ``current`` or ``prior``."""
    if shift_month(last_month, -12) >= first_month:
        raise ValueError(
            "a span compared with the year before cannot be longer than a year"
        )
    is_current = F.col(month_col).between(first_month, last_month)
    is_prior = F.col(month_col).between(
        shift_month(first_month, -12), shift_month(last_month, -12)
    )
    return df.filter(is_current | is_prior).withColumn(
        "side", F.when(is_current, CURRENT).otherwise(PRIOR)
    )


def with_comparison_window(
    df: DataFrame, month_col: str, report_month: date, ytd: bool = False
) -> DataFrame:
    """Filter to the rows that a monthly report compares, and add ``scope`` and ``side``.

    The scope is ``month``, plus ``ytd`` if requested. Rows in the report month then appear once per scope.
    """
    report_month = report_month.replace(day=1)
    if not ytd:
        return with_comparison_side(
            df, month_col, report_month, report_month
        ).withColumn("scope", F.lit(MONTH))
    is_report_month = F.month(month_col) == report_month.month
    scopes = F.when(is_report_month, F.lit([MONTH, YEAR_TO_DATE])).otherwise(
        F.lit([YEAR_TO_DATE])
    )
    return with_comparison_side(
        df, month_col, start_of_year(report_month), report_month
    ).withColumn("scope", F.explode(scopes))


def align_prior(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pivot on ``side`` to one row per key, with ``current_<measure>`` and ``prior_<measure>`` columns."""
    return pivot_measures(df, keys, "side", [CURRENT, PRIOR], measures)


def with_prior_year(
    df: DataFrame, keys: Sequence[str], month_col: str, measures: Sequence[str]
) -> DataFrame:
    """Add ``prior_<measure>`` from the same key's row twelve calendar months earlier, or null if there is none."""
    prior_year_window = (
        Window.partitionBy(*keys).orderBy(month_index(month_col)).rangeBetween(-12, -12)
    )
    return df.withColumns(
        {f"prior_{name}": F.max(name).over(prior_year_window) for name in measures}
    )


def with_yoy(
    df: DataFrame, current_col: str, prior_col: str, output_col: str = "yoy_pct"
) -> DataFrame:
    """Add the year-over-year percentage change, which is null when the prior value is 0."""
    return df.withColumn(
        output_col, percent(F.col(current_col) - F.col(prior_col), prior_col)
    )


def with_trend(
    df: DataFrame, threshold_pct: float, change_col: str = "yoy_pct"
) -> DataFrame:
    """Add ``trend``: ``up`` or ``down`` if the unrounded change reaches the threshold, otherwise ``flat``."""
    trend = F.when(F.col(change_col) >= threshold_pct, "up").when(
        F.col(change_col) <= -threshold_pct, "down"
    )
    return df.withColumn("trend", trend.otherwise("flat"))


def compare_distinct_people(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Count the distinct people who match on each ``side`` and on both, per group and named condition (``metric``)."""
    sides = {side: F.col("side") == side for side in (CURRENT, PRIOR)}
    flags = {
        f"{side}_{name}": F.bool_or(cond & sides[side])
        for name, cond in conditions.items()
        for side in sides
    }
    people = (
        df.filter(F.col(id_col).isNotNull())
        .groupBy(*group_cols, id_col)
        .agg(*alias_columns(flags))
    )
    shared_flags = {
        f"shared_{name}": F.col(f"{CURRENT}_{name}") & F.col(f"{PRIOR}_{name}")
        for name in conditions
    }
    totals = (
        people.withColumns(shared_flags)
        .groupBy(*group_cols)
        .agg(*(F.count_if(flag).alias(flag) for flag in flags | shared_flags))
    )
    prefixes = {
        "current_value": CURRENT,
        "prior_value": PRIOR,
        "shared_people": "shared",
    }
    metrics = (
        {"metric": F.lit(name)}
        | {column: F.col(f"{prefix}_{name}") for column, prefix in prefixes.items()}
        for name in conditions
    )
    return explode_variants(totals, group_cols, metrics)
