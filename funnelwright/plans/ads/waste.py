"""Detection of ad groups that incur cost without generating leads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.functions.columns import is_true
from funnelwright.functions.dates import month_index
from funnelwright.functions.numbers import total
from funnelwright.functions.predicates import is_excluded_spend
from funnelwright.functions.text import is_blank, normalize_text
from funnelwright.operators.ad_links import NAME_COLUMNS
from funnelwright.operators.filters import (
    filter_by_lead_type,
    filter_paid_spend,
    filter_not_null,
)
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table


def leadless_spend_runs(
    spark: SparkSession,
    data: DatasetLike,
    *,
    min_months: int = 3,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find candidates for pausing: runs of consecutive months in which an ad group had cost but no credited leads.

    ``cost_usd`` omits excluded spend, and ``cost_incomplete`` flags runs that had any. ``recovered`` flags runs
    after which the ad group generated leads again, so pausing it would have lost those leads.
    """
    spend = filter_by_lead_type(
        filter_paid_spend(read_table(spark, data, "spend"), rules), rules.all_leads_type
    )
    spend = filter_not_null(spend, "spend_month").filter(
        ~is_blank(NAME_COLUMNS[0]) & ~is_blank(NAME_COLUMNS[1])
    )
    spend = spend.withColumns(
        {
            "engine": F.col("source_name"),
            **{name: normalize_text(name) for name in NAME_COLUMNS},
        }
    )
    ad_group_keys = ["engine", *NAME_COLUMNS]
    is_excluded = is_excluded_spend(rules)
    monthly_spend = spend.groupBy(*ad_group_keys, "spend_month").agg(
        (total("cost_usd") > 0).alias("has_cost"),
        (total("credited_leads") > 0).alias("has_leads"),
        total("cost_usd", where=~is_excluded).alias("cost_usd"),
        F.bool_or(is_excluded).alias("is_suspect"),
    )

    ad_group_window = Window.partitionBy(ad_group_keys)
    monthly_spend = monthly_spend.withColumn(
        "last_lead",
        F.max(F.when(F.col("has_leads"), F.col("spend_month"))).over(ad_group_window),
    )
    # Gaps and islands: month index minus row number is constant within a run of consecutive months.
    run_id = month_index("spend_month") - F.row_number().over(
        ad_group_window.orderBy("spend_month")
    )
    runs = (
        monthly_spend.filter("has_cost AND NOT has_leads")
        .withColumn("run", run_id)
        .groupBy(*ad_group_keys, "run")
    )
    runs = runs.agg(
        F.min("spend_month").alias("first_month"),
        F.max("spend_month").alias("last_month"),
        F.count("*").cast("int").alias("run_months"),
        F.sum("cost_usd").cast("decimal(28,2)").alias("cost_usd"),
        F.bool_or("is_suspect").alias("cost_incomplete"),
        is_true(F.max("last_lead") > F.max("spend_month")).alias("recovered"),
    )
    return runs.filter(F.col("run_months") >= min_months).drop("run")
