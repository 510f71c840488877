"""Quantiles of the time to conversion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.functions.predicates import is_converted, is_qualified
from funnelwright.operators.classify import with_conversion_lag
from funnelwright.operators.filters import filter_not_null
from funnelwright.operators.joins import with_market
from funnelwright.operators.records import get_latest_rows
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table


def approx_lag_quantiles(
    spark: SparkSession,
    data: DatasetLike,
    *,
    percentiles: Sequence[int] = (50, 75, 90),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute percentiles of days to conversion for converted records, per market and ``traffic_group``.

    A 90th percentile beyond the longest horizon means that cohort reports miss many conversions. Lags are whole
    days, so a histogram is as compact as a quantile sketch and gives exact results.
    """
    leads = with_conversion_lag(read_table(spark, data, "leads"), rules)
    is_conversion = is_qualified(rules) & is_converted(rules)
    converted_leads = filter_not_null(
        get_latest_rows(leads, ["country", "traffic_group", "lag_days"], is_conversion),
        "lag_days",
    )
    keys = ["market", "traffic_group"]
    histogram = (
        with_market(converted_leads, read_table(spark, data, "country_market"))
        .groupBy(*keys, "lag_days")
        .count()
    )

    group_window = Window.partitionBy(*keys)
    histogram = histogram.withColumns(
        {
            "so_far": F.sum("count").over(group_window.orderBy("lag_days")),
            "conversions": F.sum("count").over(group_window),
        }
    )
    quantiles = [
        F.min(
            F.when(F.col("so_far") * 100 >= F.col("conversions") * p, F.col("lag_days"))
        ).alias(f"lag_p{p}")
        for p in percentiles
    ]
    return histogram.groupBy(*keys, "conversions").agg(*quantiles)
