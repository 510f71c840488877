"""Row filters. Null values fail every predicate, including negated ones, unless a filter documents otherwise."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.functions import predicates
from funnelwright.functions.columns import all_of
from funnelwright.months import shift_month
from funnelwright.rules import DEFAULT_RULES, Rules


def _is_in(col_name: str, values: Sequence[str], ignore_case: bool) -> Column:
    if isinstance(values, str):
        raise TypeError(
            f"expected a list of values for {col_name}, got the text {values!r}"
        )
    if ignore_case:
        return F.lower(col_name).isin([value.lower() for value in values])
    return F.col(col_name).isin(*values)


def qualified_leads(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep leads that pass all four quality checks."""
    return leads.filter(predicates.is_qualified(rules))


def valid_leads(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep non-junk leads in the product line. This is less strict than ``qualified_leads``."""
    return leads.filter(predicates.is_valid(rules))


def filter_by_geography(
    df: DataFrame,
    geo_col: str,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    ignore_case: bool = False,
) -> DataFrame:
    """Keep rows whose ``geo_col`` is non-null, in ``include`` (if given) and not in ``exclude``."""
    conditions = [F.col(geo_col).isNotNull()]
    if include is not None:
        conditions.append(_is_in(geo_col, include, ignore_case))
    if exclude:
        conditions.append(~_is_in(geo_col, exclude, ignore_case))
    return df.filter(all_of(conditions))


def filter_by_source(
    df: DataFrame, source_col: str, sources: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``source_col`` exactly matches one of the given traffic sources."""
    return df.filter(_is_in(source_col, sources, ignore_case=False))


def filter_by_brand(
    df: DataFrame, theme_col: str, brand: bool, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep brand rows if ``brand`` is true, otherwise non-brand rows. Null themes are dropped in both cases."""
    is_brand = predicates.is_brand(theme_col, rules)
    return df.filter(is_brand if brand else ~is_brand)


def filter_search_leads(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop leads from display and other non-search campaigns. Leads without a campaign type are kept."""
    return leads.filter(predicates.is_search_campaign(rules))


def filter_by_lead_type(spend: DataFrame, lead_type: str) -> DataFrame:
    """Keep spend rows with the given lead type."""
    return spend.filter(F.col("lead_type") == lead_type)


def filter_by_product(
    df: DataFrame, codes: Sequence[str], ignore_case: bool = False
) -> DataFrame:
    """Keep rows with the given product codes. CRM codes need ``ignore_case``; spend codes do not."""
    return df.filter(_is_in("product", codes, ignore_case))


def filter_by_date(
    df: DataFrame,
    date_col: str,
    start: date | None = None,
    end: date | None = None,
    years: Sequence[int] | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Keep rows whose ``date_col`` is non-null and meets every given constraint. ``start`` and ``end`` are inclusive."""
    conditions = [F.col(date_col).isNotNull()]
    if start is not None:
        conditions.append(F.col(date_col) >= start)
    if end is not None:
        conditions.append(F.col(date_col) <= end)
    if years is not None:
        conditions.append(F.year(date_col).isin(*years))
    if months is not None:
        conditions.append(
            F.trunc(date_col, "month").isin([month.replace(day=1) for month in months])
        )
    return df.filter(all_of(conditions))


def filter_to_reporting_range(
    df: DataFrame, date_col: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep rows from the first through the last reporting month, using a plain range to allow predicate pushdown."""
    return df.filter(
        (F.col(date_col) >= rules.first_month)
        & (F.col(date_col) < shift_month(rules.last_month, 1))
    )


def filter_by_season(
    df: DataFrame, date_col: str, years: Sequence[int], start_month: int, end_month: int
) -> DataFrame:
    """Keep rows from ``start_month`` through ``end_month`` of each given year, for year-over-year comparisons."""
    return filter_by_date(df, date_col, years=years).filter(
        F.month(date_col).between(start_month, end_month)
    )


def drop_excluded_spend(spend: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop rows that match a spend exclusion rule."""
    return spend.filter(~predicates.is_excluded_spend(rules))


def filter_by_networks(ad_stats: DataFrame, networks: Sequence[str]) -> DataFrame:
    """Keep statistics for ads shown on the given networks."""
    return ad_stats.filter(_is_in("network", networks, ignore_case=False))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return df.filter(all_of(F.col(name).isNotNull() for name in columns))


def filter_paid_search_leads(
    leads: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep qualified leads whose first touch was a paid search ad."""
    return filter_search_leads(
        filter_by_source(
            qualified_leads(leads, rules), "first_source", rules.paid_sources
        ),
        rules,
    )


def filter_non_brand_search_leads(
    leads: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep paid search leads whose first-touch theme is non-brand."""
    return filter_by_brand(
        filter_paid_search_leads(leads, rules), "first_theme", brand=False, rules=rules
    )


def filter_paid_spend(spend: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep spend from the paid search sources, regardless of theme or lead type."""
    return filter_by_source(spend, "source_name", rules.paid_sources)


def filter_non_brand_spend(spend: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep paid non-brand spend, regardless of lead type."""
    return filter_by_brand(
        filter_paid_spend(spend, rules), "theme", brand=False, rules=rules
    )


def filter_non_brand_lead_spend(
    spend: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep paid non-brand spend for the lead type that credits all leads, where cost and lead counts correspond."""
    return filter_by_lead_type(
        filter_non_brand_spend(spend, rules), rules.all_leads_type
    )
