"""Approximate heavy-hitter search terms per quarter."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.operators.heavy_hitters import find_heavy_hitters
from funnelwright.plans.search.terms import normalize_search_terms
from funnelwright.sources.dataset import DatasetLike, read_table


def approx_frequent_search_terms(
    spark: SparkSession,
    data: DatasetLike,
    *,
    min_share: float = 0.005,
    max_error: float = 0.001
) -> DataFrame:
    """Return the search terms with at least ``min_share`` of their quarter's clicks.

    There are no false negatives. Estimates undercount by at most ``max_error`` of the quarter's clicks, so terms
    within that margin below the threshold may appear as false positives.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("max_error must be positive and below half of min_share")
    terms = normalize_search_terms(
        read_table(spark, data, "search_terms").filter(F.col("ad_clicks") > 0)
    )
    heavy_hitters = find_heavy_hitters(
        terms,
        "quarter_start",
        "search_term",
        "ad_clicks",
        capacity=math.ceil(1 / max_error),
    )
    frequent_terms = heavy_hitters.filter(
        F.col("estimate") > F.col("total") * (min_share - max_error)
    )
    return frequent_terms.withColumnsRenamed(
        {"total": "quarter_clicks", "estimate": "approx_clicks"}
    )
