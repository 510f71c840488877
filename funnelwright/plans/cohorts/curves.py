"""Cumulative conversion and survival curves by lead age."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.functions.dates import month_index
from funnelwright.functions.predicates import is_qualified
from funnelwright.operators.classify import with_conversion_lag
from funnelwright.operators.filters import filter_by_date, filter_not_null
from funnelwright.operators.metrics import with_conversion_rate
from funnelwright.operators.records import get_latest_rows
from funnelwright.plans.inputs import read_market_leads
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table


def conversion_triangle(
    spark: SparkSession,
    data: DatasetLike,
    *,
    as_of: date | None = None,
    max_age: int = 12,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count new and cumulative conversions by market, creation month and age in months.

    This allows cohorts to be compared at the same age. A person's conversion is counted once per cohort, on their
    earliest conversion date. Ages that a cohort has not reached yet are omitted.
    """
    as_of = as_of or rules.as_of
    leads = filter_not_null(read_market_leads(spark, data, rules), "clean_email")
    leads = filter_by_date(leads, "created_month", end=as_of)
    cohort_keys = ["market", "created_month"]
    distinct_leads = (
        with_conversion_lag(leads, rules)
        .groupBy(*cohort_keys, "clean_email")
        .agg(F.min(F.date_add("created_date", "lag_days")).alias("converted_on"))
    )
    leads_with_age = distinct_leads.withColumn(
        "age", month_index("converted_on") - month_index("created_month")
    )
    conversions_by_age = F.array(
        *(F.count_if(F.col("age") == age) for age in range(max_age + 1))
    )
    cohorts = leads_with_age.groupBy(*cohort_keys).agg(
        F.count("*").alias("cohort_leads"), conversions_by_age.alias("by_age")
    )

    cohort_ages = cohorts.select(
        *cohort_keys,
        "cohort_leads",
        F.posexplode("by_age").alias("age_months", "new_conversions")
    )
    running_total = F.sum("new_conversions").over(
        Window.partitionBy(*cohort_keys).orderBy("age_months")
    )
    triangle = cohort_ages.filter(
        F.add_months("created_month", "age_months") <= as_of
    ).select(
        *cohort_keys,
        "age_months",
        "cohort_leads",
        "new_conversions",
        running_total.alias("total_conversions")
    )
    return with_conversion_rate(triangle, "total_conversions", "cohort_leads")


def conversion_survival_curve(
    spark: SparkSession,
    data: DatasetLike,
    *,
    as_of: date | None = None,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of each traffic group's leads still unconverted after n days.

    Unconverted leads are right-censored at their age on ``as_of``, so recent leads are treated as still open
    rather than lost.
    """
    as_of = as_of or rules.as_of
    leads = with_conversion_lag(read_table(spark, data, "leads"), rules)
    leads = leads.withColumn("age_days", F.datediff(F.lit(as_of), "created_date"))
    is_observed = is_qualified(rules) & (F.col("age_days") >= 0)
    latest_records = get_latest_rows(
        leads, ["traffic_group", "age_days", "lag_days"], where=is_observed
    )

    # Aggregate to one row per traffic group and day, so window partition size does not depend on the record count.
    daily_counts = latest_records.groupBy(
        "traffic_group", F.least("lag_days", "age_days").alias("lag_days")
    ).agg(
        F.count("*").alias("leaving"),
        F.count_if(F.col("lag_days") <= F.col("age_days")).alias("conversions"),
    )
    group_window = Window.partitionBy("traffic_group")
    risk_table = daily_counts.withColumn(
        "at_risk", F.sum("leaving").over(group_window.orderBy(F.desc("lag_days")))
    )
    survival_probability = F.product(1 - F.col("conversions") / F.col("at_risk")).over(
        group_window.orderBy("lag_days")
    )
    return risk_table.filter(F.col("conversions") > 0).select(
        "traffic_group",
        "lag_days",
        "at_risk",
        "conversions",
        survival_probability.alias("still_open"),
    )
