"""Data-quality checks on the fact tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import is_true, alias_columns
from funnelwright.functions.numbers import safe_divide, total
from funnelwright.functions.predicates import conversion_lag_days, is_converted
from funnelwright.functions.text import is_blank, normalize_text
from funnelwright.operators.filters import filter_paid_spend, filter_not_null
from funnelwright.operators.joins import join_dimension, with_market, with_spend_market
from funnelwright.operators.reshape import explode_variants, union_all
from funnelwright.operators.totals import sums
from funnelwright.plans.inputs import read_qualified_leads
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.schemas import SCHEMAS


def input_quality_audit(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the failing rows per fact table and check. Run this to validate a new data load before using it."""
    leads, spend, stats, campaigns, ad_groups = (
        read_table(spark, data, table_name)
        for table_name in ("leads", "spend", "ad_stats", "campaigns", "ad_groups")
    )
    row_count_aggs = [F.count("*").alias("rows"), F.lit(1).alias("distinct_rows")]

    # Lead rows with the same lead_id and loaded_at are duplicates, so the other columns need not be compared.
    lead_checks = {
        "no_created_date": F.col("created_date").isNull(),
        "no_email": is_blank("email"),
        "converted_without_lag": is_converted(rules)
        & conversion_lag_days(rules).isNull(),
    }
    lead_counts = leads.groupBy(
        "lead_id", "loaded_at", *alias_columns(lead_checks)
    ).agg(*row_count_aggs)

    spend_checks = {
        "no_month": F.col("spend_month").isNull(),
        "no_source": F.coalesce("source_name", F.lit("")) == "",
        "negative_cost": F.col("cost_usd") < 0,
    }
    spend_counts = spend.groupBy(
        *SCHEMAS["spend"].names, *alias_columns(spend_checks)
    ).agg(*row_count_aggs)

    stat_counts = stats.groupBy(*SCHEMAS["ad_stats"].names).agg(*row_count_aggs)
    stat_counts = stat_counts.groupBy("campaign_id", "ad_group_id").agg(
        *sums("rows", "distinct_rows")
    )
    id_checks = {}
    for entity, snapshots in (("campaign", campaigns), ("ad_group", ad_groups)):
        known_ids = snapshots.select(
            f"{entity}_id", F.lit(True).alias(f"has_{entity}")
        ).distinct()
        stat_counts = join_dimension(stat_counts, known_ids, f"{entity}_id", "left")
        id_checks[f"unknown_{entity}"] = F.col(f"has_{entity}").isNull()

    return union_all(
        _summarize_checks(
            "leads", lead_counts, {name: F.col(name) for name in lead_checks}
        ),
        _summarize_checks(
            "spend", spend_counts, {name: F.col(name) for name in spend_checks}
        ),
        _summarize_checks("ad_stats", stat_counts, id_checks),
    )


def _summarize_checks(
    table_name: str, row_counts: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Return one summary row per check from pre-aggregated ``rows`` and ``distinct_rows`` counts."""
    failure_counts = {"repeated_row": total("rows") - total("distinct_rows")}
    failure_counts |= {
        name: total("rows", where=is_failure) for name, is_failure in checks.items()
    }
    summary = row_counts.agg(
        F.lit(table_name).alias("table_name"),
        total("rows").alias("rows"),
        *alias_columns(failure_counts),
    )
    variants = [
        {
            "check_name": F.lit(name),
            "total_rows": F.col("rows"),
            "failed_rows": F.col(name),
        }
        for name in failure_counts
    ]
    return explode_variants(summary, ["table_name"], variants)


def duplicate_spend_audit(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Measure duplicate spend rows and their cost per product and month.

    The deduplication key is every column except ``credited_leads``. Months in which ``surplus_share`` spikes
    should be added to the spend exclusions.
    """
    spend = filter_not_null(read_table(spark, data, "spend"), "spend_month").filter(
        F.col("cost_usd") != 0
    )
    dedup_keys = [name for name in SCHEMAS["spend"].names if name != "credited_leads"]
    spend_counts = spend.groupBy(*dedup_keys, "spend_month").agg(
        F.count("*").alias("copies")
    )
    audit = spend_counts.groupBy("product", "spend_month").agg(
        F.sum("copies").alias("spend_rows"),
        F.sum(F.col("copies") - 1).alias("surplus_rows"),
        F.sum(F.col("cost_usd") * F.col("copies"))
        .cast("decimal(28,2)")
        .alias("booked_usd"),
        F.sum("cost_usd").alias("deduplicated_usd"),
    )
    return audit.withColumn("surplus_share", safe_divide("surplus_rows", "spend_rows"))


def unmapped_geography(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List geographies that have qualified leads or paid spend but are missing from the market tables.

    Countries in ``rules.excluded_countries`` are omitted. ``likely_market`` is set when the geography differs from
    a configured one only in case or leading and trailing whitespace.
    """
    markets = read_table(spark, data, "markets")
    country_market = read_table(spark, data, "country_market")

    def drop_excluded_countries(df: DataFrame, geo_col: str) -> DataFrame:
        is_excluded = is_true(F.col(geo_col).isin(*rules.excluded_countries))
        return df.filter(~is_excluded).withColumnRenamed(geo_col, "place")

    def with_suggested_market(
        unmapped: DataFrame, origin: str, lookup: DataFrame, geo_col: str
    ) -> DataFrame:
        normalized_lookup = lookup.groupBy(
            normalize_text(geo_col).alias("spelling")
        ).agg(F.min("market").alias("likely_market"))
        labelled = unmapped.withColumns(
            {"origin": F.lit(origin), "spelling": normalize_text("place")}
        )
        return join_dimension(labelled, normalized_lookup, "spelling", "left")

    leads = with_market(
        read_qualified_leads(spark, data, rules, dated=False),
        country_market,
        "left_anti",
    )
    email_counts = (
        drop_excluded_countries(leads, "country")
        .groupBy("place", "clean_email")
        .agg(F.count("*").alias("row_count"))
    )
    unmapped_leads = email_counts.groupBy("place").agg(
        *sums("row_count"), F.count("clean_email").alias("leads")
    )

    spend = with_spend_market(
        filter_paid_spend(read_table(spark, data, "spend", dated=False), rules),
        markets,
        "left_anti",
    )
    unmapped_spend = (
        drop_excluded_countries(spend, "spend_key")
        .groupBy("place")
        .agg(F.count("*").alias("row_count"), *sums("cost_usd"))
    )

    return union_all(
        with_suggested_market(unmapped_leads, "leads", country_market, "country"),
        with_suggested_market(unmapped_spend, "spend", markets, "spend_key"),
    ).select("origin", "place", "row_count", "leads", "cost_usd", "likely_market")
