"""Reconciliation of reports that use different definitions of a lead, a person and cost."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import first_match, is_true, alias_columns
from funnelwright.functions.numbers import total
from funnelwright.functions.predicates import (
    is_all_leads_slice,
    is_converted,
    is_paid,
    is_excluded_spend,
    qualified_lead_conditions,
)
from funnelwright.functions.text import normalize_text_or_null
from funnelwright.operators.classify import filter_to_periods
from funnelwright.operators.filters import filter_by_brand, filter_not_null
from funnelwright.operators.joins import join_dimension
from funnelwright.operators.reshape import explode_variants
from funnelwright.plans.inputs import read_market_leads
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table


def qualification_waterfall(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the records and people remaining after each of the four qualification filters, per sales region and period.

    Stage 0 is unfiltered; stages 1 to 4 cumulatively apply the junk, product-line, user-type and email filters.
    """
    conditions = qualified_lead_conditions(rules)
    stages_passed = first_match(
        ((~is_true(condition), index) for index, condition in enumerate(conditions)),
        otherwise=len(conditions),
    )
    leads = filter_to_periods(
        read_table(spark, data, "leads"), "created_month", rules.periods
    ).withColumn("passed", stages_passed)

    # A record or person is counted in every stage up to the maximum stage reached by any of its rows.
    keys = ["sales_region", "period"]
    max_stages = leads.groupingSets(
        [[*keys, "lead_id"], [*keys, "email"]], *keys, "lead_id", "email"
    ).agg(
        F.max("passed").alias("reach"),
        F.max(F.when(is_converted(rules), F.col("passed"))).alias("converted_reach"),
    )

    def count_at_stage(stage: int, id_col: str, max_stage_col: str = "reach") -> Column:
        return F.count(F.when(F.col(max_stage_col) >= stage, F.col(id_col)))

    stages = [
        F.struct(
            F.lit(stage).alias("stage"),
            count_at_stage(stage, "lead_id").alias("records"),
            count_at_stage(stage, "email").alias("leads"),
            count_at_stage(stage, "email", "converted_reach").alias("conversions"),
            (
                count_at_stage(max(stage - 1, 0), "email")
                - count_at_stage(stage, "email")
            ).alias("leads_lost"),
        )
        for stage in range(len(conditions) + 1)
    ]
    return (
        max_stages.groupBy(*keys)
        .agg(F.array(*stages).alias("stages"))
        .select(*keys, F.inline("stages"))
    )


def identity_count_comparison(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each market's distinct leads by lead id, raw email, cleaned email and normalized email.

    Reports differ in which key they deduplicate on. The gap between ``email`` and ``normal_email`` is only formatting.
    """
    leads = filter_to_periods(
        read_market_leads(spark, data, rules), "created_month", rules.periods
    )
    leads = leads.withColumn("converted", is_converted(rules))
    identity_keys = {
        "lead_id": F.col("lead_id").cast("string"),
        "email": F.col("email"),
        "clean_email": F.col("clean_email"),
        "normal_email": normalize_text_or_null("email"),
    }
    variants = [
        {"counted_by": F.lit(name), "identity": value}
        for name, value in identity_keys.items()
    ]
    keys = ["market", "period", "counted_by"]
    distinct_leads = (
        explode_variants(leads, ["market", "period", "converted"], variants)
        .groupBy(*keys, "identity")
        .agg(F.bool_or("converted").alias("converted"), F.count("*").alias("rows"))
    )
    return distinct_leads.groupBy(*keys).agg(
        F.count("identity").alias("leads"),
        F.count(F.when(F.col("converted"), F.col("identity"))).alias("conversions"),
        total("rows", where=F.col("identity").isNull()).alias("unidentified_rows"),
    )


def cost_definition_reconciliation(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare non-brand cost per geography and month under the deep-dive, scorecard and family report definitions.

    Scorecard cost equals deep-dive cost, plus the cost of other lead types, minus excluded spend (``suspect_usd``).
    """
    spend = filter_not_null(
        filter_by_brand(
            read_table(spark, data, "spend"), "theme", brand=False, rules=rules
        ),
        "spend_month",
    )
    family_products = (
        read_table(spark, data, "product_families")
        .select(F.col("spend_product").alias("product"))
        .distinct()
    )
    spend = join_dimension(
        spend, family_products.withColumn("has_family", F.lit(True)), "product", "left"
    )

    is_paid_source = is_paid("source_name", rules)
    is_all_leads = is_true(is_all_leads_slice(rules))
    is_excluded = is_excluded_spend(rules)
    definitions = {
        "deep_dive_usd": is_paid_source & is_all_leads,
        "scorecard_usd": is_paid_source & ~is_excluded,
        "family_usd": is_all_leads & F.col("has_family"),
        "other_type_usd": is_paid_source & ~is_all_leads,
        "suspect_usd": is_paid_source & is_excluded,
    }
    costs = {
        name: total("cost_usd", where=condition)
        for name, condition in definitions.items()
    }
    return spend.groupBy("spend_key", "spend_month").agg(*alias_columns(costs))
