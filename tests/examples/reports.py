"""Test data for the saved reports, run with their default arguments."""

from datetime import date
from tests.support.tables import lead, spend

SCORECARD_SCHEMA = (
    "market string, metric string, owner string, sort_order int, current_value long, prior_value long, "
    "yoy_pct double, trend string"
)
COHORT_COLUMNS = (
    "vietnam singapore philippines indonesia malaysia thailand apac_total".split()
)
LAST_JULY = date(2025, 7, 1)
YOY_SPEND_ROWS = [
    spend("110"),
    spend("100", day=LAST_JULY),
    spend("22", day="2025-01-31"),
]
