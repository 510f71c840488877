"""Exact distinct counts of people.

Multiple ``count_distinct`` calls in one aggregation make Spark expand every row once per count. These
operators instead pre-aggregate to one row per group and person, with a boolean flag for each count, and then
count the flags. This needs one large shuffle regardless of the number of counts. The shuffle key includes the
person, so large groups are spread across all tasks, and an email address shared by many rows is reduced map-side.

Null identities are never counted, but a group with only null identities still appears, with zero counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.functions.predicates import is_converted
from funnelwright.operators.classify import filter_to_periods, with_conversion_lag
from funnelwright.rules import DEFAULT_RULES, Rules

GroupingSets = Sequence[Sequence[str]]


def count_distinct_people(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    conditions: Mapping[str, Column],
    totals: GroupingSets = (),
) -> DataFrame:
    """For each group and named condition, count the distinct identities with at least one matching row.

    ``totals`` lists subsets of ``group_cols`` to compute as extra grouping sets in the same scan, counting each
    person once per set. Their rows are null in the omitted columns, and the result gains a ``rolled_up`` bitmask
    with one bit per omitted column. The last of ``group_cols`` is the least significant bit; detail rows have 0.
    """
    flags = [F.bool_or(condition).alias(name) for name, condition in conditions.items()]
    if totals:
        grouping_sets = [[id_col, *level] for level in (group_cols, *totals)]
        rolled_up = F.grouping_id().cast("int").alias("rolled_up")
        person_flags = df.groupingSets(grouping_sets, id_col, *group_cols).agg(
            rolled_up, *flags
        )
        grouped = person_flags.groupBy(*group_cols, "rolled_up")
    else:
        grouped = df.groupBy(*group_cols, id_col).agg(*flags).groupBy(*group_cols)
    person_id = F.col(id_col)
    return grouped.agg(
        *(F.count(F.when(F.col(name), person_id)).alias(name) for name in conditions)
    )


def aggregate_funnel(
    leads: DataFrame,
    group_cols: Sequence[str],
    id_col: str = "email",
    rules: Rules = DEFAULT_RULES,
    totals: GroupingSets = (),
) -> DataFrame:
    """Count distinct people per group as ``leads``, and those with a converted row in the group as ``conversions``."""
    return count_distinct_people(
        leads,
        group_cols,
        id_col,
        {"leads": F.lit(True), "conversions": is_converted(rules)},
        totals,
    )


def aggregate_funnel_by_period(
    leads: DataFrame,
    group_cols: Sequence[str],
    id_col: str = "email",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate the funnel into ``leads_<period>`` and ``conversions_<period>`` columns for every period."""
    period_conditions = {
        period.suffix: F.col("period") == period.label for period in rules.periods
    }
    converted = is_converted(rules)
    conditions = {
        f"leads_{suffix}": in_period for suffix, in_period in period_conditions.items()
    }
    conditions |= {
        f"conversions_{suffix}": in_period & converted
        for suffix, in_period in period_conditions.items()
    }
    return count_distinct_people(
        filter_to_periods(leads, "created_month", rules.periods),
        group_cols,
        id_col,
        conditions,
    )


def horizon_column(days: int) -> str:
    return f"conversions_{days}d"


def aggregate_funnel_by_horizon(
    leads: DataFrame,
    group_cols: Sequence[str],
    horizons: Sequence[int],
    id_col: str = "clean_email",
    rules: Rules = DEFAULT_RULES,
    totals: GroupingSets = (),
) -> DataFrame:
    """Count distinct people per group as ``leads``, and those who converted within n days as ``conversions_<n>d``."""
    conditions = {horizon_column(days): F.col("lag_days") <= days for days in horizons}
    return count_distinct_people(
        with_conversion_lag(leads, rules),
        group_cols,
        id_col,
        {"leads": F.lit(True), **conditions},
        totals,
    )
