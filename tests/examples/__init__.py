"""Small synthetic inputs and hand-calculated expected results that cover each job's edge cases."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

JAN, FEB, MAR, APR, MAY, JUN, JUL, AUG = (date(2026, month, 1) for month in range(1, 9))

# Dimension snapshots that link the default ad stats rows to the default spend rows.
AD_DIMENSION_TABLES = {
    "campaigns": [(1, " CAMPAIGN 1", JAN)],
    "ad_groups": [(1, "group 1\t", JAN), (1, "Group 1", FEB)],
}

PERIOD_COLUMNS_DDL = ", ".join(
    f"{metric}_{period} long"
    for metric in ("leads", "conversions")
    for period in (2024, 2025, "h12026")
)


class Example(NamedTuple):
    job: Callable
    columns: str
    expected: list[tuple]
    where: str
    tables: dict


def make_example(
    job: Callable, columns: str, *expected: tuple, where: str = "true", **tables
) -> Example:
    """Build a test case for a job. ``where`` filters a zero-filled result down to the rows to compare."""
    return Example(job, columns, list(expected), where, tables)
