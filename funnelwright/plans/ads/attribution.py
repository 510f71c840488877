"""Attribution of Google ad statistics to the geographies and products that spend is booked under."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.functions.columns import first_match
from funnelwright.operators.ad_links import (
    ID_COLUMNS,
    NAME_COLUMNS,
    build_ad_links,
    aggregate_monthly_ad_stats,
    get_historical_names,
    attribute_ads,
    build_name_bridge,
    with_ad_names,
)
from funnelwright.operators.filters import (
    filter_by_source,
    filter_by_geography,
    filter_by_date,
    filter_by_product,
)
from funnelwright.operators.joins import join_dimension
from funnelwright.operators.metrics import with_ad_rates, with_share
from funnelwright.operators.totals import sums, sums_or_zero
from funnelwright.plans.inputs import read_search_stats
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.sinks import save_table
from funnelwright.sources.workspace import OutputPath, resolve_output_folder

TARGETS = ("spend_key", "product")


def _read_google_spend(
    spark: SparkSession, data: DatasetLike, rules: Rules
) -> DataFrame:
    return filter_by_source(
        read_table(spark, data, "spend", dated=False), "source_name", [rules.google]
    )


def ad_performance_monthly(
    spark: SparkSession,
    data: DatasetLike,
    *,
    countries: Sequence[str] | None = None,
    products: Sequence[str] | None = None,
    since: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report monthly Google search ad performance per spend key and product.

    Statistics are joined to a spend key and product on any current or historical campaign and ad group name;
    unmatched rows are dropped. Spend and cost per click are in whole rupees, the platform's billing currency.
    """
    spend = _read_google_spend(spark, data, rules)
    if countries is not None:
        spend = filter_by_geography(spend, "spend_key", countries)
    if products is not None:
        spend = filter_by_product(spend, products)
    stats = read_search_stats(spark, data, rules)
    stats = filter_by_date(stats, "stat_date", start=since or rules.first_month)
    snapshots = read_table(spark, data, "campaigns"), read_table(
        spark, data, "ad_groups"
    )
    return with_ad_rates(attribute_ads(stats, *snapshots, spend, TARGETS)).drop(
        "cost_micros"
    )


def ad_spend_bridge(
    spark: SparkSession,
    data: DatasetLike,
    *,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the bridge table that maps campaign and ad group ids to spend geographies and products.

    It lets downstream jobs join on ids instead of matching names. ``is_ambiguous`` flags id pairs that map to
    multiple targets. Writes ``campaign_names``, ``ad_group_names`` and ``ad_spend_bridge`` under ``out``.
    """
    stats = read_table(spark, data, "ad_stats")
    spend = _read_google_spend(spark, data, rules)
    snapshots = {
        "campaign": read_table(spark, data, "campaigns"),
        "ad_group": read_table(spark, data, "ad_groups"),
    }
    output_folder = resolve_output_folder(spark, out)
    name_tables = [
        save_table(get_historical_names(df, entity), f"{output_folder}/{entity}_names")
        for entity, df in snapshots.items()
    ]
    links = build_ad_links(stats, *name_tables, build_name_bridge(spend, TARGETS))
    bridge = links.withColumn(
        "is_ambiguous", F.count("*").over(Window.partitionBy(*ID_COLUMNS)) > 1
    )
    return save_table(bridge, f"{output_folder}/ad_spend_bridge")


def ad_attribution_coverage(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down monthly search cost by attribution outcome to measure the coverage of ``ad_performance_monthly``.

    ``outcome`` is ``attributed`` for exactly one matching spend key and product, ``ambiguous`` for several (the
    cost is counted more than once), and ``unlinked`` for none. Ids with no snapshot are ``unknown_campaign`` or
    ``unknown_ad_group``.
    """
    stats = aggregate_monthly_ad_stats(read_search_stats(spark, data, rules))
    campaigns = get_historical_names(
        read_table(spark, data, "campaigns"), "campaign"
    ).withColumn("has_campaign", F.lit(True))
    ad_groups = get_historical_names(
        read_table(spark, data, "ad_groups"), "ad_group"
    ).withColumn("has_ad_group", F.lit(True))
    bridge = build_name_bridge(_read_google_spend(spark, data, rules), TARGETS)

    # Comparing the min and max target detects multiple targets without collecting them.
    target = F.struct(*TARGETS)
    target_bounds = bridge.groupBy(*NAME_COLUMNS).agg(
        F.min(target).alias("lowest"), F.max(target).alias("highest")
    )
    ids_with_names = with_ad_names(
        stats.select(*ID_COLUMNS).distinct(), campaigns, ad_groups, "left"
    )
    outcome = first_match(
        [
            (F.count("has_campaign") == 0, "unknown_campaign"),
            (F.count("has_ad_group") == 0, "unknown_ad_group"),
            (F.min("lowest").isNull(), "unlinked"),
            (F.min("lowest") != F.max("highest"), "ambiguous"),
        ],
        otherwise="attributed",
    )
    outcomes = (
        join_dimension(ids_with_names, target_bounds, NAME_COLUMNS, "left")
        .groupBy(*ID_COLUMNS)
        .agg(outcome.alias("outcome"))
    )

    monthly_stats = stats.join(outcomes, list(ID_COLUMNS))
    ad_group_totals = monthly_stats.groupBy("stat_month", "outcome", "ad_group_id").agg(
        *sums("ad_clicks", "cost_micros")
    )
    coverage = ad_group_totals.groupBy("stat_month", "outcome").agg(
        F.count("*").alias("ad_group_count"), *sums_or_zero("ad_clicks", "cost_micros")
    )
    return with_share(coverage, "cost_micros", ["stat_month"], "cost_share")
