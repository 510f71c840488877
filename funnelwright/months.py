"""Calendar arithmetic for job parameters. A month is represented by the date of its first day."""

from datetime import date


def parse_day(text: str) -> date:
    """Parse a date such as ``2026-07-15``, or a month such as ``2026-07`` as its first day."""
    return date.fromisoformat(text if text.count("-") == 2 else f"{text}-01")


def shift_month(month: date, offset: int) -> date:
    """Return the first day of the month ``offset`` months after ``month``."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)


def start_of_year(month: date) -> date:
    """Return January 1 of the year containing ``month``."""
    return date(month.year, 1, 1)
