"""Business rules shared by all jobs.

Jobs take a ``Rules`` object instead of hard-coding values, so each definition can be changed in
one place. The defaults describe the sample company; ``Rules.from_mapping`` overrides any of them.
"""

from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import date
from typing import Any

from funnelwright.functions.columns import to_column_name
from funnelwright.months import parse_day


def _validate_month_range(label: str, first_month: date, last_month: date) -> None:
    if first_month.day != 1 or last_month.day != 1:
        raise ValueError(f"{label}: a month is given as the date of its first day")
    if first_month > last_month:
        raise ValueError(f"{label}: ends before it starts")


@dataclass(frozen=True)
class Period:
    """A named, inclusive range of whole months."""

    label: str
    first_month: date
    last_month: date

    def __post_init__(self) -> None:
        _validate_month_range(f"period {self.label}", self.first_month, self.last_month)

    @property
    def suffix(self) -> str:
        """The label as it appears in column names such as ``leads_h12026``."""
        return to_column_name(self.label)


@dataclass(frozen=True)
class SpendExclusion:
    """Products whose cost is unreliable over a range of months. Their credited leads are unaffected."""

    products: tuple[str, ...]
    first_month: date
    last_month: date

    def __post_init__(self) -> None:
        _validate_month_range("spend exclusion", self.first_month, self.last_month)


@dataclass(frozen=True)
class Rules:
    """Configuration that defines lead quality, paid traffic, brand themes and reporting periods."""

    # Values of the CRM's lead-quality columns.
    junk_flag: str = "true"
    not_junk_flag: str = "false"
    product_line: str = "AD_GROUP"
    user_types: tuple[str, ...] = (
        "new",
        "adcs",
        "mecs",
        "inactive customer",
        "inactive lead",
    )
    email_status: str = "Non Junk Email"
    converted_status: str = "converted"

    # Traffic sources, campaign types and ad networks.
    google: str = "google / cpc"
    bing: str = "bing / cpc"
    organic_sources: tuple[str, ...] = (
        "google / organic",
        "bing / organic",
        "organic / (not set)",
        "organic",
    )
    organic_engine_sources: tuple[str, ...] = ("google / organic", "bing / organic")
    non_search_campaign_types: tuple[str, ...] = ("Display", "Performance Max")
    search_networks: tuple[str, ...] = ("SEARCH", "SEARCH_PARTNERS")

    # All spelling variants of the brand campaign themes, and the company name they target.
    brand_themes: tuple[str, ...] = (
        "Branding",
        "Delta - Branding",
        "Cloud Branding",
        "cloud branding",
        "GAM - Branding",
        "Omega - Branding",
        "Omega Branding",
    )
    company_name: str = "quorvane"

    # Names of the rule sets in the theme_rules table.
    full_product_rules: str = "product7"
    core_product_rules: str = "product5"
    family_rules: str = "family"

    # The spend table's lead type that covers all leads, and exclusions for cost known to be double-counted.
    all_leads_type: str = "All Leads"
    spend_exclusions: tuple[SpendExclusion, ...] = (
        SpendExclusion(
            ("GAM", "DELTA", "DELTACLOUD"), date(2026, 1, 1), date(2026, 6, 1)
        ),
    )

    # The large countries that a separate team reports on, and the site's locale path prefixes.
    excluded_countries: tuple[str, ...] = (
        "United States",
        "India",
        "United Kingdom",
        "Canada",
        "Australia",
    )
    locales: tuple[str, ...] = (
        "br",
        "fr",
        "de",
        "latam",
        "es",
        "au",
        "za",
        "it",
        "nl",
        "jp",
        "in",
        "uk",
    )

    # The reporting calendar.
    periods: tuple[Period, ...] = (
        Period("2024", date(2024, 1, 1), date(2024, 12, 1)),
        Period("2025", date(2025, 1, 1), date(2025, 12, 1)),
        Period("H12026", date(2026, 1, 1), date(2026, 6, 1)),
    )
    report_month: date = date(2026, 7, 1)
    as_of: date = date(2026, 8, 14)
    horizons: tuple[int, ...] = (30, 60, 90)
    trend_threshold_pct: float = 10.0

    def __post_init__(self) -> None:
        for field in fields(self):
            if isinstance(field.default, tuple) and isinstance(
                getattr(self, field.name), str
            ):
                raise ValueError(f"{field.name}: give a list of values")
        _validate_month_range("report_month", self.report_month, self.report_month)
        if not self.periods or len({period.suffix for period in self.periods}) < len(
            self.periods
        ):
            raise ValueError("periods: give at least one, each with a label of its own")
        if not self.horizons or min(self.horizons) < 0:
            raise ValueError("horizons: give at least one, none of them negative")

    @property
    def paid_sources(self) -> tuple[str, str]:
        return (self.google, self.bing)

    @property
    def first_month(self) -> date:
        """The first month of the earliest period."""
        return min(period.first_month for period in self.periods)

    @property
    def last_month(self) -> date:
        """The last month of the latest period."""
        return max(period.last_month for period in self.periods)

    @property
    def latest_period(self) -> Period:
        return max(self.periods, key=lambda period: period.last_month)

    @property
    def years(self) -> tuple[int, ...]:
        """The calendar years from the earliest period to the latest."""
        return tuple(range(self.first_month.year, self.last_month.year + 1))

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> "Rules":
        """Build rules from parsed JSON, with dates as ISO strings. Missing settings keep their defaults."""
        unknown_keys = sorted(set(settings) - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(f"unknown rules: {', '.join(unknown_keys)}")
        values = _parse_settings(settings)
        for name, entry_cls in (
            ("periods", Period),
            ("spend_exclusions", SpendExclusion),
        ):
            if name in values:
                values[name] = tuple(
                    entry_cls(**_parse_settings(entry)) for entry in values[name]
                )
        return cls(**values)


_DATE_SETTINGS = ("first_month", "last_month", "report_month", "as_of")


def _parse_settings(settings: Mapping[str, Any]) -> dict[str, Any]:
    values = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in settings.items()
    }
    return values | {
        name: parse_day(values[name]) for name in _DATE_SETTINGS if name in values
    }


DEFAULT_RULES = Rules()
