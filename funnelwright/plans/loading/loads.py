"""Full loads. The loaded leads and spend tables can replace the raw ones as inputs, with less parsing and I/O.

Source column names are mapped through the dataset's ``columns`` map. The export is then validated against the
table's declared schema, so a missing column fails the load before the stored table is modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.predicates import is_excluded_spend
from funnelwright.operators.ad_links import (
    ID_COLUMNS,
    NAME_COLUMNS,
    get_latest_names,
    with_ad_names,
)
from funnelwright.operators.classify import (
    with_brand_flag,
    with_conversion_lag,
    with_family,
    with_page_type,
    with_period,
    with_product,
    with_tier,
    with_url_path,
)
from funnelwright.operators.joins import with_market
from funnelwright.operators.totals import AD_MEASURES, sums
from funnelwright.plans.inputs import read_search_stats, read_theme_rules
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, as_dataset, read_table
from funnelwright.sources.files import Folder
from funnelwright.sources.sinks import save_table
from funnelwright.sources.workspace import OutputPath, resolve_output_folder


def _resolve_output_path(
    spark: SparkSession, data: DatasetLike, out: OutputPath, table: str
) -> str:
    path = f"{resolve_output_folder(spark, out)}/{table}.parquet"
    source_path = as_dataset(data).path(table)
    if (
        source_path is not None
        and Folder(spark, source_path).uri() == Folder(spark, path).uri()
    ):
        raise ValueError(f"loading {table} into {path} would overwrite its own source")
    return path


def load_leads(
    spark: SparkSession, data: DatasetLike, *, out: OutputPath = None
) -> DataFrame:
    """Load the CRM export with its dates parsed into ``leads.parquet`` under ``out``, by month of creation.

    Every row and column is stored, junk and undated rows too. Returns the identifying and parsed columns.
    """
    leads = read_table(spark, data, "leads")
    saved = save_table(
        leads,
        _resolve_output_path(spark, data, out, "leads"),
        partition_by="created_month",
    )
    passthrough_columns = [
        "lead_id",
        "loaded_at",
        "email",
        "clean_email",
        "country",
        "status",
    ]
    return saved.select(
        *passthrough_columns, "created_date", "created_month", "converted_date"
    )


def load_spend(
    spark: SparkSession,
    data: DatasetLike,
    *,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load spend into ``spend.parquet`` under ``out``, partitioned by month.

    The table has a single source column and an ``is_suspect`` flag. No rows are dropped, so the totals of cost and
    credited leads match the export.
    """
    spend = read_table(spark, data, "spend").withColumn(
        "is_suspect", is_excluded_spend(rules)
    )
    saved = save_table(
        spend,
        _resolve_output_path(spark, data, out, "spend"),
        partition_by="spend_month",
    )
    passthrough_columns = [
        "theme",
        "product",
        "lead_type",
        *NAME_COLUMNS,
        "credited_leads",
        "cost_usd",
    ]
    return saved.select(
        "spend_month", "spend_key", "source_name", *passthrough_columns, "is_suspect"
    )


def load_ad_stats(
    spark: SparkSession,
    data: DatasetLike,
    *,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate daily search statistics by month and join the latest campaign and ad group names.

    Writes ``ad_months.parquet`` under ``out``, partitioned by month. Ids without a name snapshot are dropped.
    """
    stats = read_search_stats(spark, data, rules)
    campaigns = get_latest_names(read_table(spark, data, "campaigns"), "campaign")
    ad_groups = get_latest_names(read_table(spark, data, "ad_groups"), "ad_group")

    # A bitmask with one bit per day of the month counts distinct days in the same aggregation as the sums.
    active_days = F.bit_count(F.bit_or(F.expr("shiftleft(1L, day(stat_date))"))).cast(
        "long"
    )
    monthly = stats.groupBy("stat_month", *ID_COLUMNS).agg(
        active_days.alias("active_days"), *sums(*AD_MEASURES)
    )
    named = with_ad_names(monthly, campaigns, ad_groups).select(
        "stat_month", *ID_COLUMNS, *NAME_COLUMNS, "active_days", *AD_MEASURES
    )
    return save_table(
        named,
        f"{resolve_output_folder(spark, out)}/ad_months.parquet",
        partition_by="stat_month",
    )


def lead_enrichment(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Enrich every lead row with the derived columns used in reports, for analysis in SQL or a BI tool."""
    theme_rules = read_theme_rules(spark, data)
    return (
        read_table(spark, data, "leads")
        .transform(with_tier, rules)
        .transform(with_period, "created_month", rules.periods)
        .transform(with_market, read_table(spark, data, "country_market"), "left")
        .transform(with_brand_flag, "first_theme", rules)
        .transform(with_product, theme_rules, rules.full_product_rules)
        .transform(with_family, theme_rules, rules.family_rules)
        .transform(with_url_path)
        .transform(with_page_type, rules.locales)
        .transform(with_conversion_lag, rules)
        .select(
            "lead_id",
            "loaded_at",
            "tier",
            "period",
            "market",
            "brand_flag",
            "theme_product",
            "family",
            "sub_family",
            "url_path",
            F.col("page_locale").isNotNull().alias("is_local"),
            "lag_days",
        )
    )
