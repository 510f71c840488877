"""Test data for the country deep-dive reports."""

from datetime import date
from tests.examples import PERIOD_COLUMNS_DDL, JUL, MAR
from tests.support.tables import lead, spend

PAGES_SCHEMA = f"url_path string, page_type string, {PERIOD_COLUMNS_DDL}, page_rank int"
MARCH_2025 = date(2025, 3, 1)


def visits(count, url, created=MARCH_2025, **overrides):
    return [
        lead(
            created=created,
            landing_url=url,
            first_source="google / organic",
            **overrides,
        )
        for _ in range(count)
    ]


SPEND_ROWS = [
    spend("10.5", "1.4", MAR),
    spend("90", "2.1", MAR, product="GAM"),
    spend(day=JUL),
    spend(day=MAR, theme=None),
]
LANDING_PAGE_LEADS = [
    *visits(4, "/IT/a/?x"),
    *visits(1, "/it/a", MAR, lag=1),
    *visits(5, "/de"),
    *visits(4, "/small"),
]
