"""Lead and conversion funnels for paid search."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.functions.numbers import safe_divide
from funnelwright.functions.predicates import is_brand
from funnelwright.operators.classify import (
    filter_to_periods,
    with_brand_flag,
    with_product,
)
from funnelwright.operators.filters import (
    filter_by_brand,
    filter_to_reporting_range,
    filter_by_geography,
    filter_non_brand_lead_spend,
    filter_non_brand_search_leads,
    filter_paid_search_leads,
)
from funnelwright.operators.funnel import aggregate_funnel, aggregate_funnel_by_period
from funnelwright.operators.joins import with_market, with_spend_market
from funnelwright.operators.metrics import with_conversion_rate
from funnelwright.operators.reshape import full_outer_join, fill_nulls_with_zero
from funnelwright.operators.themes import ThemeRules
from funnelwright.operators.totals import aggregate_spend
from funnelwright.plans.deep_dive.scope import Countries, read_country_leads
from funnelwright.plans.inputs import read_theme_rules
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table

# Scores within this tolerance are treated as ties, so floating-point error cannot shift a change point.
SCORE_TOLERANCE = 1e-9


def paid_funnel(
    spark: SparkSession,
    data: DatasetLike,
    *,
    countries: Countries = None,
    identity: str = "email",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return paid-search leads, conversions and conversion rate per country, period, engine and brand flag.

    Rows with a null ``country_key`` hold the total across all countries, including leads without a country. The
    total is a separate distinct count, so a person who enquired from two countries counts as one lead.
    """
    leads = filter_paid_search_leads(read_table(spark, data, "leads"), rules)
    if countries is not None:
        leads = filter_by_geography(leads, "country", countries, ignore_case=True)
    leads = with_brand_flag(
        filter_to_periods(leads, "created_month", rules.periods), "first_theme", rules
    )
    leads = leads.withColumns(
        {"country_key": F.lower("country"), "engine": F.col("first_source")}
    )
    segment_keys = ["period", "engine", "brand_flag"]
    counts = aggregate_funnel(
        leads, ["country_key", *segment_keys], identity, rules, totals=[segment_keys]
    )
    filtered_counts = counts.filter(
        (F.col("rolled_up") > 0) | F.col("country_key").isNotNull()
    )
    return with_conversion_rate(filtered_counts.drop("rolled_up"))


def with_paid_product(
    leads: DataFrame, theme_rules: ThemeRules, rules: Rules
) -> DataFrame:
    """Add ``theme_product``. Only non-brand Google campaigns advertise the full product range."""
    full_classified = with_product(
        leads, theme_rules, rules.full_product_rules, "_full"
    )
    classified = with_product(
        full_classified, theme_rules, rules.core_product_rules, "_core"
    )
    has_full_range = (F.col("first_source") == rules.google) & ~is_brand(
        "first_theme", rules
    )
    product = F.when(has_full_range, F.col("_full")).otherwise(F.col("_core"))
    return classified.withColumn("theme_product", product).drop("_full", "_core")


def paid_product_funnel(
    spark: SparkSession,
    data: DatasetLike,
    *,
    countries: Countries = None,
    brand: bool = False,
    identity: str = "email",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the paid-search funnel (non-brand by default) per country, engine and product, pivoted by period.

    The product is derived from the first-touch theme and falls back to the theme name when no rule matches.
    """
    leads = filter_to_reporting_range(
        filter_paid_search_leads(
            read_country_leads(spark, data, countries, rules), rules
        ),
        "created_month",
        rules,
    )
    leads = with_paid_product(
        filter_by_brand(leads, "first_theme", brand, rules),
        read_theme_rules(spark, data),
        rules,
    )
    leads = leads.withColumnRenamed("first_source", "engine")
    return aggregate_funnel_by_period(
        leads, ["country_key", "engine", "theme_product"], identity, rules
    )


def brand_product_funnel(
    spark: SparkSession,
    data: DatasetLike,
    *,
    countries: Countries = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the paid product funnel for brand themes. Most match no product and fall back to the theme name."""
    return paid_product_funnel(
        spark, data, countries=countries, brand=True, rules=rules
    )


def monthly_funnel(
    spark: SparkSession,
    data: DatasetLike,
    *,
    countries: Countries = None,
    identity: str = "lead_id",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count non-brand paid-search lead records and conversions per country, engine and creation month."""
    leads = filter_non_brand_search_leads(
        read_country_leads(spark, data, countries, rules), rules
    )
    leads = filter_to_periods(leads, "created_month", rules.periods).withColumnRenamed(
        "first_source", "engine"
    )
    return aggregate_funnel(
        leads, ["country_key", "engine", "created_month"], identity, rules
    )


def conversion_rate_change_point(
    spark: SparkSession,
    data: DatasetLike,
    *,
    countries: Countries = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Detect the largest level shift, up or down, in the monthly non-brand conversion rate per country and engine.

    Each month after the first is a candidate change point, and the one that explains the most variance is selected.
    The score is the squared rate difference, weighted by lead counts so that small samples score low.
    """
    monthly = monthly_funnel(spark, data, countries=countries, rules=rules)
    series_window = Window.partitionBy("country_key", "engine")
    before_window = series_window.orderBy("created_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = series_window.orderBy("created_month").rowsBetween(
        0, Window.unboundedFollowing
    )
    split_columns = {"change_month": F.col("created_month")}
    split_columns |= {
        "leads_before": F.sum("leads").over(before_window),
        "leads_after": F.sum("leads").over(after_window),
    }
    split_columns |= {
        "rate_before": safe_divide(
            F.sum("conversions").over(before_window), split_columns["leads_before"]
        ),
        "rate_after": safe_divide(
            F.sum("conversions").over(after_window), split_columns["leads_after"]
        ),
    }
    candidates = monthly.withColumns(split_columns).filter(
        F.col("leads_before").isNotNull()
    )

    n_before = F.col("leads_before").cast("double")
    n_after = F.col("leads_after").cast("double")
    score = (
        F.pow(F.col("rate_after") - F.col("rate_before"), 2)
        * n_before
        * n_after
        / (n_before + n_after)
    )
    best_splits = candidates.withColumn(
        "is_best", F.max(score).over(series_window) - score <= SCORE_TOLERANCE
    ).filter("is_best")
    earliest_splits = best_splits.groupBy("country_key", "engine").agg(
        F.min(F.struct(*split_columns)).alias("split")
    )
    return earliest_splits.select("country_key", "engine", "split.*")


def blended_conversion_rate(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the official non-brand conversion rate: CRM conversions divided by the spend table's credited leads.

    The CRM lead count and rate are included for comparison. A large discrepancy indicates a tracking problem.
    """
    keys = ["market", "period", "engine"]
    leads = filter_non_brand_search_leads(read_table(spark, data, "leads"), rules)
    leads = with_market(
        filter_to_periods(leads, "created_month", rules.periods),
        read_table(spark, data, "country_market"),
    )
    crm_counts = aggregate_funnel(
        leads.withColumnRenamed("first_source", "engine"), keys, "email", rules
    )

    spend = filter_non_brand_lead_spend(read_table(spark, data, "spend"), rules)
    spend = with_spend_market(
        filter_to_periods(spend, "spend_month", rules.periods),
        read_table(spark, data, "markets"),
    )
    spend_totals = aggregate_spend(
        spend.withColumnRenamed("source_name", "engine"), keys
    )
    credited_leads = spend_totals.select(*keys, F.col("leads").alias("credited_leads"))

    joined = full_outer_join(
        keys, crm_counts.withColumnRenamed("leads", "crm_leads"), credited_leads
    )
    counts = fill_nulls_with_zero(
        joined, ["crm_leads", "conversions", "credited_leads"]
    )
    blended = with_conversion_rate(counts, leads="credited_leads", name="blended_pct")
    return with_conversion_rate(blended, leads="crm_leads", name="crm_pct")
