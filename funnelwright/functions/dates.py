"""Date parsing and reporting-calendar expressions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelwright.functions.columns import ColumnOrName, column, first_match
from funnelwright.rules import Period


def parse_crm_date(text: ColumnOrName) -> Column:
    """Parse the date from a CRM timestamp such as ``05 Mar 2025 14:02:11`` or ``5 MAR 2025``; null if invalid."""
    date_str = F.trim(F.substring(text, 1, 11))
    # The date pattern alone would accept a negative year.
    return F.when(~date_str.contains("-"), F.try_to_date(date_str, "d MMM yyyy"))


def parse_month_prefix(text: ColumnOrName) -> Column:
    """Parse the month from a string starting with ``yyyy-MM``; null for any other format."""
    month_str = F.substring(text, 1, 7)
    return F.when(
        month_str.rlike("^[0-9]{4}-(0[1-9]|1[0-2])"), month_str.try_cast("date")
    )


def truncate_to_month(date_col: ColumnOrName) -> Column:
    return F.trunc(date_col, "month")


def format_month(date_col: ColumnOrName) -> Column:
    """Format the month as a string such as ``2026-07-01``, so years outside Python's date range can be collected."""
    return truncate_to_month(date_col).cast("string")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential month number for month arithmetic and window range frames."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_sequence(first_month: date, last_month: date) -> Column:
    """Return an array of all months from ``first_month`` to ``last_month``, inclusive."""
    if first_month > last_month:
        raise ValueError(
            f"the first month, {first_month}, lies after the last, {last_month}"
        )
    return F.sequence(
        F.lit(first_month.replace(day=1)), F.lit(last_month), F.expr("INTERVAL 1 MONTH")
    )


def in_period(month: ColumnOrName, period: Period) -> Column:
    return column(month).between(period.first_month, period.last_month)


def get_period_label(month: ColumnOrName, periods: Sequence[Period]) -> Column:
    """Return the label of the first period containing the month, or null if there is none."""
    return first_match((in_period(month, period), period.label) for period in periods)
