"""Helpers for reading deep-dive inputs filtered by country and writing outputs partitioned by country."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import first_match
from funnelwright.operators.filters import filter_by_geography
from funnelwright.plans.inputs import read_qualified_leads
from funnelwright.rules import Rules
from funnelwright.sources.dataset import DatasetLike, Dataset, as_dataset, read_table
from funnelwright.sources.sinks import ReportStore
from funnelwright.sources.workspace import run_concurrently, materialize

Countries = Sequence[str] | None

# The countries analyzed by default.
FOCUS_COUNTRIES = ("Italy", "Saudi Arabia")


def read_country_leads(
    spark: SparkSession, data: DatasetLike, countries: Countries, rules: Rules
) -> DataFrame:
    """Read qualified leads that have a country and add a lowercase ``country_key``. Matching is case-insensitive."""
    leads = read_qualified_leads(spark, data, rules)
    return filter_by_geography(
        leads, "country", countries, ignore_case=True
    ).withColumn("country_key", F.lower("country"))


def read_country_spend(
    spark: SparkSession, data: DatasetLike, countries: Countries
) -> DataFrame:
    """Read spend whose ``spend_key`` exactly matches one of ``countries``, or all spend if ``countries`` is None."""
    spend = read_table(spark, data, "spend")
    return (
        spend
        if countries is None
        else filter_by_geography(spend, "spend_key", countries)
    )


def create_country_extract(
    spark: SparkSession, data: DatasetLike, countries: Sequence[str], rules: Rules
) -> Dataset:
    """Return the dataset with only these countries' qualified leads and spend, materialized so jobs share one scan."""
    leads, spend = run_concurrently(
        spark,
        lambda: materialize(
            read_country_leads(spark, data, countries, rules).drop("country_key"),
            "country-leads",
        ),
        lambda: materialize(
            read_country_spend(spark, data, countries), "country-spend"
        ),
    )
    return as_dataset(data).with_table("leads", leads).with_table("spend", spend)


def with_country(df: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Replace ``country_key`` with a ``country`` column that uses the casing given in ``countries``."""
    if len({country.lower() for country in countries}) < len(set(countries)):
        raise ValueError("countries must differ in more than their case")
    country_name = first_match(
        (F.col("country_key") == country.lower(), country) for country in countries
    )
    return (
        df.drop("country")
        .withColumn("country_key", country_name)
        .withColumnRenamed("country_key", "country")
    )


def save_by_country(
    df: DataFrame, path: str, countries: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Overwrite the partitions for ``countries`` in the table at ``path`` and read them back."""
    store = ReportStore(df.sparkSession, path, ["country"])
    store.save(df, order_by, country=countries)
    return store.read(df.schema, country=countries)
