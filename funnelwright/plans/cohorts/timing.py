"""Effects of date attribution (created vs. closed) and late-arriving data on monthly conversion counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.dates import truncate_to_month
from funnelwright.functions.numbers import percent
from funnelwright.functions.predicates import is_converted
from funnelwright.operators.filters import filter_not_null
from funnelwright.operators.funnel import count_distinct_people
from funnelwright.operators.reshape import explode_variants
from funnelwright.plans.inputs import read_market_leads
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike


def conversions_by_close_month(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count distinct converted people per market by creation month and by close month.

    The scorecard uses the creation month, but its readers often assume the close month. ``in_both`` is the overlap.
    """
    leads = read_market_leads(spark, data, rules).filter(is_converted(rules))
    leads = filter_not_null(leads, "clean_email")
    event_variants = [
        {"report_month": F.col("created_month"), "is_close": F.lit(False)},
        {"report_month": truncate_to_month("converted_date"), "is_close": F.lit(True)},
    ]
    events = filter_not_null(
        explode_variants(leads, ["market", "clean_email"], event_variants),
        "report_month",
    )
    person_flags = events.groupBy("market", "report_month", "clean_email").agg(
        F.bool_or(~F.col("is_close")).alias("created"),
        F.bool_or("is_close").alias("closed"),
    )
    return person_flags.groupBy("market", "report_month").agg(
        F.count_if("created").alias("by_created"),
        F.count_if("closed").alias("by_closed"),
        F.count_if(F.col("created") & F.col("closed")).alias("in_both"),
    )


def late_data_restatement(
    spark: SparkSession,
    data: DatasetLike,
    *,
    days_after: Sequence[int] = (0, 30, 60, 90),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each month's current counts with its counts as of each ``days_after`` cutoff past month end.

    A month can be considered final from the cutoff at which ``known_pct`` approaches 100.
    """
    leads = filter_not_null(read_market_leads(spark, data, rules), "created_month")
    leads = leads.withColumn(
        "days_late",
        F.datediff(F.to_date("loaded_at"), F.add_months("created_month", 1)),
    )
    cutoffs = dict(enumerate(sorted(set(days_after))))

    has_converted = is_converted(rules)
    conditions = {"final_leads": F.lit(True), "final_conversions": has_converted}
    for index, days in cutoffs.items():
        is_loaded = F.col("days_late") < days
        conditions |= {
            f"leads_{index}": is_loaded,
            f"conversions_{index}": is_loaded & has_converted,
        }

    def build_cutoff_columns(index: int) -> dict[str, Column]:
        return {
            "days_after": F.lit(cutoffs[index]),
            "known_leads": F.col(f"leads_{index}"),
            "known_conversions": F.col(f"conversions_{index}"),
            "final_leads": F.col("final_leads"),
            "final_conversions": F.col("final_conversions"),
            "known_pct": percent(f"conversions_{index}", "final_conversions"),
        }

    group_keys = ["market", "created_month"]
    return explode_variants(
        count_distinct_people(leads, group_keys, "clean_email", conditions),
        group_keys,
        map(build_cutoff_columns, cutoffs),
    )
