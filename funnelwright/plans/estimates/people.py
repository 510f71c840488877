"""Approximate distinct counts of people using HyperLogLog sketches, which, unlike counts, are mergeable."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.functions.dates import month_index
from funnelwright.functions.predicates import is_converted
from funnelwright.operators.classify import filter_to_periods
from funnelwright.operators.filters import filter_not_null
from funnelwright.plans.inputs import read_market_leads
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike
from funnelwright.sources.sinks import save_table
from funnelwright.sources.workspace import OutputPath, resolve_output_folder

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8 percent.
PRECISION = 14


def _read_market_people(
    spark: SparkSession, data: DatasetLike, rules: Rules
) -> DataFrame:
    """Read qualified leads with a market. ``person`` is a hash of the email, because sketches ignore empty strings."""
    leads = filter_not_null(
        read_market_leads(spark, data, rules), "clean_email", "created_month"
    )
    return leads.withColumn("person", F.xxhash64("clean_email"))


def approx_people_cube(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a cube of approximate distinct people by market, period and ``traffic_group`` for use in dashboards.

    ``rolled_up`` is the grouping ID bitmask: 4 for a total over markets, 2 over periods and 1 over channel groups.
    Totals merge the finest-grain sketches, so each person is counted once and no email address is shuffled.
    """
    leads = filter_to_periods(
        _read_market_people(spark, data, rules), "created_month", rules.periods
    )
    dimensions = ["market", "period", "traffic_group"]
    measures = {
        "approx_leads": F.col("person"),
        "approx_conversions": F.when(is_converted(rules), F.col("person")),
    }
    sketches = leads.groupBy(*dimensions).agg(
        *(
            F.hll_sketch_agg(expr, PRECISION).alias(name)
            for name, expr in measures.items()
        )
    )
    cube = sketches.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in measures
        ),
    )
    return cube.select("rolled_up", *dimensions, *measures)


def approx_ytd_people(
    spark: SparkSession,
    data: DatasetLike,
    *,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate monthly, year-to-date and trailing-twelve-month distinct leads per market.

    Saves one sketch per market and month as ``people_sketches`` under ``out``. The sketches contain no email
    addresses, and every window is computed from them alone.
    """
    grouped_leads = _read_market_people(spark, data, rules).groupBy(
        "market", "created_month"
    )
    sketches = grouped_leads.agg(F.hll_sketch_agg("person", PRECISION).alias("sketch"))
    return merge_sketches_by_span(
        save_table(sketches, f"{resolve_output_folder(spark, out)}/people_sketches")
    )


def merge_sketches_by_span(sketches: DataFrame) -> DataFrame:
    """Merge stored monthly sketches into monthly, year-to-date and trailing-twelve-month estimates."""
    ytd_window = Window.partitionBy("market", F.year("created_month")).orderBy(
        "created_month"
    )
    trailing_year_window = (
        Window.partitionBy("market")
        .orderBy(month_index("created_month"))
        .rangeBetween(-11, 0)
    )
    return sketches.select(
        "market",
        "created_month",
        F.hll_sketch_estimate("sketch").alias("approx_month"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(ytd_window)).alias(
            "approx_ytd"
        ),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(trailing_year_window)
        ).alias("approx_trailing_year"),
    )
