"""Business rules expressed as row-level predicates.

They follow SQL's three-valued logic: a null value satisfies neither a predicate nor its negation. Reports use them
both as filters and as flags, so a single scan can compute several conditional counts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelwright.functions.columns import ColumnOrName, all_of, any_of, column, is_true
from funnelwright.rules import Rules


def valid_lead_conditions(rules: Rules) -> list[Column]:
    """Return the two conditions for a valid lead: not junk, and in the reported product line."""
    return [
        F.col("junk") == rules.not_junk_flag,
        F.col("product_line") == rules.product_line,
    ]


def qualified_lead_conditions(rules: Rules) -> list[Column]:
    """Return the four conditions for a qualified lead, in the order they are applied."""
    return [
        *valid_lead_conditions(rules),
        F.col("user_type").isin(*rules.user_types),
        F.col("email_status") == rules.email_status,
    ]


def is_valid(rules: Rules) -> Column:
    """Whether a lead meets the less strict of the two quality tiers."""
    return all_of(valid_lead_conditions(rules))


def is_qualified(rules: Rules) -> Column:
    """Whether a lead meets all four quality conditions, as nearly every report requires."""
    return all_of(qualified_lead_conditions(rules))


def is_converted(rules: Rules) -> Column:
    return F.col("status") == rules.converted_status


def conversion_lag_days(rules: Rules) -> Column:
    """Return days from creation to conversion; null if not converted, a date is missing, or the lag is negative."""
    lag_days = F.datediff("converted_date", "created_date")
    return F.when(is_converted(rules) & (lag_days >= 0), lag_days)


def is_paid(source: ColumnOrName, rules: Rules) -> Column:
    return column(source).isin(*rules.paid_sources)


def is_brand(theme: ColumnOrName, rules: Rules) -> Column:
    return column(theme).isin(*rules.brand_themes)


def is_search_campaign(rules: Rules) -> Column:
    """Whether a lead came from a search campaign. A null campaign type counts as search."""
    return F.coalesce(
        ~F.col("campaign_type").isin(*rules.non_search_campaign_types), F.lit(True)
    )


def is_paid_search(rules: Rules) -> Column:
    """Whether a lead's first touch was a search ad on either engine."""
    return is_paid("first_source", rules) & is_search_campaign(rules)


def is_non_brand_search(rules: Rules) -> Column:
    """Whether a lead's first touch was a paid search with a non-brand theme."""
    return is_paid_search(rules) & ~is_brand("first_theme", rules)


def is_all_leads_slice(rules: Rules) -> Column:
    """Whether a spend row belongs to the slice that covers all lead types."""
    return F.col("lead_type") == rules.all_leads_type


def is_excluded_spend(rules: Rules) -> Column:
    """Whether a spend row matches a spend exclusion. Never null.

    A row with a null product could belong to an excluded product, so it also matches during the excluded months.
    """
    product = F.col("product")
    month = F.col("spend_month")
    return is_true(
        any_of(
            month.between(exclusion.first_month, exclusion.last_month)
            & (product.isin(*exclusion.products) | product.isNull())
            for exclusion in rules.spend_exclusions
        )
    )
