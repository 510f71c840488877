"""Add the dimension columns that reports group by. Rows are neither added nor dropped unless stated otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.functions.dates import get_period_label
from funnelwright.functions.pages import extract_page_locale, url_path
from funnelwright.functions.predicates import (
    conversion_lag_days,
    is_brand,
    is_qualified,
    is_valid,
)
from funnelwright.operators.themes import ThemeRules
from funnelwright.rules import DEFAULT_RULES, Period, Rules

# Report labels for the two theme types and the two landing page types.
BRAND, NON_BRAND = "Brand", "Non-Brand"
PAGE_TYPES = ("Local (any country page)", "Global (EN)")


def with_period(rows: DataFrame, month: str, periods: Sequence[Period]) -> DataFrame:
    """Add ``period``: the label of the first period that contains the month, or null if none does."""
    return rows.withColumn("period", get_period_label(month, periods))


def filter_to_periods(
    rows: DataFrame, month: str, periods: Sequence[Period]
) -> DataFrame:
    """Add ``period`` and drop rows that fall outside all periods."""
    return with_period(rows, month, periods).filter(F.col("period").isNotNull())


def with_tier(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``tier``: ``qualified``, ``valid`` (but not qualified), or ``rejected``."""
    tier = (
        F.when(is_qualified(rules), "qualified")
        .when(is_valid(rules), "valid")
        .otherwise("rejected")
    )
    return leads.withColumn("tier", tier)


def with_brand_flag(
    rows: DataFrame, theme: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``brand_flag``. A null theme is flagged ``Non-Brand``, although ``filter_by_brand`` drops it."""
    return rows.withColumn(
        "brand_flag", F.when(is_brand(theme, rules), BRAND).otherwise(NON_BRAND)
    )


def with_product(
    leads: DataFrame, themes: ThemeRules, rule_set: str, name: str = "theme_product"
) -> DataFrame:
    """Add the product for the first-touch theme, falling back to the theme itself if no rule matches."""
    return themes.label(leads, rule_set, **{name: "rule_label"}).withColumn(
        name, F.coalesce(name, "first_theme")
    )


def with_family(leads: DataFrame, themes: ThemeRules, rule_set: str) -> DataFrame:
    """Add ``family`` and ``sub_family`` for the first-touch theme. Both are null if no rule matches."""
    return themes.label(leads, rule_set, family="family", sub_family="rule_label")


def with_page_type(
    leads: DataFrame, locales: Sequence[str], labels: tuple[str, str] = PAGE_TYPES
) -> DataFrame:
    """Add ``page_locale`` and ``page_type``, using the first label for local pages and the second for all others."""
    local_label, other_label = labels
    with_locale = leads.withColumn(
        "page_locale", extract_page_locale("landing_url", locales)
    )
    return with_locale.withColumn(
        "page_type",
        F.when(F.col("page_locale").isNotNull(), local_label).otherwise(other_label),
    )


def with_url_path(leads: DataFrame) -> DataFrame:
    """Add ``url_path``, the normalised path shared by all URL variants of a landing page."""
    return leads.withColumn("url_path", url_path("landing_url"))


def with_conversion_lag(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``lag_days``, the number of days a converted lead took to convert."""
    return leads.withColumn("lag_days", conversion_lag_days(rules))
