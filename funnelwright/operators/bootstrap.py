"""Poisson bootstrap confidence intervals for a change in a distinct count of people, computed analytically.

The bootstrap gives each person an independent Poisson(1) weight, which is the same in both periods. People in both
periods cancel out, and a sum of Poisson variables is Poisson, so a resampled change is the difference of two Poisson
variables whose means are the numbers of people gained and lost (Skellam, 1946). Its percentiles equal those of
infinitely many resamples. They need no seed or row replication, and their cost is independent of the number of people.
"""

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.functions.columns import alias_columns
from funnelwright.operators.reshape import explode_axes

# Number of quadrature points for the characteristic function, and the integration limit in multiples of its width.
_NUM_POINTS = 48
_NUM_WIDTHS = 10

# Up to MAX_CONFIDENCE, each percentile is within _REACH people of its normal approximation.
MAX_CONFIDENCE = 0.99999
_REACH = 6


def with_change_interval(comparison: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Add ``change_low``, ``change_high`` and ``verdict`` to the distinct rows from ``compare_distinct_people``.

    Each bound is the smallest integer change at which the bootstrap CDF reaches that bound's quantile level. The CDF
    is computed by inverting the characteristic function, at only a few candidates near the normal approximation.
    """
    if not 0 < confidence <= MAX_CONFIDENCE:
        raise ValueError(
            f"the confidence is a share such as 0.95, and at most {MAX_CONFIDENCE}"
        )
    mean = F.col("current_value") - F.col("prior_value")
    variance = (
        F.col("current_value") + F.col("prior_value") - 2 * F.col("shared_people")
    )
    quantiles = {
        "change_low": (1 - confidence) / 2,
        "change_high": (1 + confidence) / 2,
    }
    normal_bounds = (
        F.round(mean + NormalDist().inv_cdf(q) * F.sqrt(variance)).cast("long")
        for q in quantiles.values()
    )
    candidates = F.array_union(
        *(F.sequence(bound - _REACH, bound + _REACH) for bound in normal_bounds)
    )

    upper_limit = F.least(
        F.lit(math.pi), F.try_divide(F.lit(_NUM_WIDTHS), F.sqrt(variance))
    )
    angle = (F.col("_point") + 0.5) * upper_limit / _NUM_POINTS
    phase = (F.col("_change") + 0.5) * angle - mean * F.sin(angle)
    half_sine = F.sin(angle / 2)
    term = (
        upper_limit
        * F.exp(-2 * variance * half_sine * half_sine)
        * F.sin(phase)
        / half_sine
    )
    grid = explode_axes(comparison, _change=candidates, _point=range(_NUM_POINTS))
    cdf = grid.groupBy(*comparison.columns, "_change").agg(
        (0.5 + F.avg(term) / (2 * math.pi)).alias("_at_most")
    )

    change = F.col("_change").cast("double")
    bounds = {
        name: F.min(F.when(F.col("_at_most") >= q, change))
        for name, q in quantiles.items()
    }
    verdict = (
        F.when(F.col("change_low") > 0, "up")
        .when(F.col("change_high") < 0, "down")
        .otherwise("unclear")
    )
    return (
        cdf.groupBy(comparison.columns)
        .agg(*alias_columns(bounds))
        .withColumn("verdict", verdict)
    )
