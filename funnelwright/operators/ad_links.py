"""Link ad platform statistics, which are keyed by id, to spend, which is keyed only by name.

Names are joined between distinct id pairs and distinct name pairs, never between fact rows, so duplicate
snapshots, duplicate spend rows and renames cannot cause a join fan-out that inflates totals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.functions.text import normalize_text
from funnelwright.operators.filters import filter_not_null
from funnelwright.operators.joins import join_dimension
from funnelwright.operators.totals import aggregate_ad_stats
from funnelwright.sources.workspace import materialize

ID_COLUMNS = ("campaign_id", "ad_group_id")
NAME_COLUMNS = ("campaign_name", "ad_group_name")


def get_historical_names(snapshots: DataFrame, entity: str) -> DataFrame:
    """Return every normalised name, including null, that each ``campaign`` or ``ad_group`` has had."""
    return snapshots.select(
        f"{entity}_id", normalize_text(f"{entity}_name").alias(f"{entity}_name")
    ).distinct()


def get_latest_names(snapshots: DataFrame, entity: str) -> DataFrame:
    """Return the normalised name from the latest snapshot of each ``campaign`` or ``ad_group``."""
    latest_name = F.max_by(f"{entity}_name", "snapshot_date")
    return snapshots.groupBy(f"{entity}_id").agg(
        normalize_text(latest_name).alias(f"{entity}_name")
    )


def with_ad_names(
    ad_stats: DataFrame,
    campaign_names: DataFrame,
    ad_group_names: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join both name tables on their ids. By default, rows with an unmatched id are dropped."""
    return join_dimension(
        join_dimension(ad_stats, campaign_names, "campaign_id", how),
        ad_group_names,
        "ad_group_id",
        how,
    )


def build_name_bridge(spend: DataFrame, target_cols: Sequence[str]) -> DataFrame:
    """Build a bridge table of the distinct normalised name pairs for each non-null ``target_cols`` combination."""
    # The coalesce marks the names as non-nullable. Otherwise a join would normalise them again for its null check.
    normalized_names = (
        F.coalesce(normalize_text(name), F.lit("")).alias(name) for name in NAME_COLUMNS
    )
    return (
        filter_not_null(spend, *NAME_COLUMNS, *target_cols)
        .select(*normalized_names, *target_cols)
        .distinct()
    )


def build_ad_links(
    ad_stats: DataFrame,
    campaign_names: DataFrame,
    ad_group_names: DataFrame,
    bridge: DataFrame,
) -> DataFrame:
    """Return one row per id pair and bridge target, with the number of ``name_pairs`` that link them."""
    target_cols = [name for name in bridge.columns if name not in NAME_COLUMNS]
    named_ids = with_ad_names(
        ad_stats.select(*ID_COLUMNS).distinct(), campaign_names, ad_group_names
    )
    return (
        join_dimension(named_ids, bridge, NAME_COLUMNS)
        .groupBy(*ID_COLUMNS, *target_cols)
        .agg(F.count("*").alias("name_pairs"))
    )


def aggregate_monthly_ad_stats(ad_stats: DataFrame) -> DataFrame:
    """Aggregate by id pair and ``stat_month``, and materialize the result so the ids and totals share one scan."""
    return materialize(
        aggregate_ad_stats(ad_stats, [*ID_COLUMNS, "stat_month"]), "ad-months"
    )


def attribute_ads(
    ad_stats: DataFrame,
    campaigns: DataFrame,
    ad_groups: DataFrame,
    spend: DataFrame,
    target_cols: Sequence[str],
) -> DataFrame:
    """Aggregate ad statistics by ``stat_month`` and spend ``target_cols``. A row counts once per linked target."""
    name_tables = get_historical_names(campaigns, "campaign"), get_historical_names(
        ad_groups, "ad_group"
    )
    monthly_stats = aggregate_monthly_ad_stats(ad_stats)
    links = build_ad_links(
        monthly_stats, *name_tables, build_name_bridge(spend, target_cols)
    )
    return aggregate_ad_stats(
        monthly_stats.join(links, list(ID_COLUMNS)), [*target_cols, "stat_month"]
    )
