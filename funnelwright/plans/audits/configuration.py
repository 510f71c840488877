"""Validation of the manually maintained lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import first_match
from funnelwright.functions.numbers import coalesce_zero
from funnelwright.operators.filters import filter_not_null
from funnelwright.operators.joins import join_dimension
from funnelwright.operators.reshape import explode_variants, union_all
from funnelwright.sources.dataset import DatasetLike, read_table


def configuration_audit(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """List each country, spend key and product in the lookup tables with its fact row count and a ``finding``.

    Run this after editing the tables. A ``listed_twice`` entry counts its fact rows once per listing, a country with
    an ``unknown_market`` never appears in a scorecard, and an ``unused`` entry is obsolete or misspelled.
    """
    markets = read_table(spark, data, "markets")
    families = read_table(spark, data, "product_families")
    countries = join_dimension(
        read_table(spark, data, "country_market"), markets, "market", "left"
    )
    lookup_entries = union_all(
        _entries(
            countries.withColumn("is_orphan", F.col("owner").isNull()),
            ["is_orphan"],
            country=F.col("country"),
        ),
        _entries(markets, spend_key=F.col("spend_key")),
        _entries(
            families,
            product_code=F.col("product_code"),
            spend_product=F.col("spend_product"),
        ),
    )
    leads, spend = (
        read_table(spark, data, table_name, dated=False)
        for table_name in ("leads", "spend")
    )
    fact_entries = union_all(
        _entries(leads, country=F.col("country"), product_code=F.lower("product")),
        _entries(spend, spend_key=F.col("spend_key"), spend_product=F.col("product")),
    )

    keys = ["setting", "entry"]
    lookup_counts = lookup_entries.groupBy(*keys).agg(
        F.count("*").alias("listings"), F.bool_or("is_orphan").alias("is_orphan")
    )
    audit = lookup_counts.join(
        fact_entries.groupBy(*keys).agg(F.count("*").alias("fact_rows")), keys, "left"
    )
    findings = [
        (F.col("listings") > 1, "listed_twice"),
        (F.col("is_orphan"), "unknown_market"),
        (F.col("fact_rows").isNull(), "unused"),
    ]
    return audit.select(
        *keys,
        "listings",
        coalesce_zero("fact_rows").alias("fact_rows"),
        first_match(findings, "sound").alias("finding")
    )


def _entries(
    df: DataFrame, keep_cols: Sequence[str] = (), **settings: Column
) -> DataFrame:
    """Unpivot ``settings`` into ``setting`` and ``entry`` columns, dropping null entries."""
    variants = [
        {"setting": F.lit(name), "entry": value} for name, value in settings.items()
    ]
    return filter_not_null(explode_variants(df, keep_cols, variants), "entry")
