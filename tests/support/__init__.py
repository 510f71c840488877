"""Helpers shared by the tests."""

from funnelwright import jobs

# Jobs whose only input is a dataset. spend_export_intake reads a directory of exports and is tested separately.
TABLE_JOBS = [name for name in jobs.__all__ if name != "spend_export_intake"]
