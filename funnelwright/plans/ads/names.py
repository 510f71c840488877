"""Name history and lineage of campaigns and ad groups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.functions.text import normalize_text_or_null, normalize_text
from funnelwright.operators.components import find_linked_groups
from funnelwright.operators.filters import filter_not_null
from funnelwright.operators.totals import sums
from funnelwright.sources.dataset import DatasetLike, read_table


def ad_name_history(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Build an SCD Type 2 history from name snapshots, with one row per id and name version.

    Useful for debugging an ad group that stops matching spend. Names are normalized before comparison, and reverting
    to an earlier name starts a new version. ``valid_until`` is exclusive, and null for the current name.
    """

    def read_name_snapshots(table_name: str, entity: str) -> DataFrame:
        return filter_not_null(
            read_table(spark, data, table_name), f"{entity}_name"
        ).select(
            F.lit(entity).alias("entity"),
            F.col(f"{entity}_id").alias("entity_id"),
            normalize_text(f"{entity}_name").alias("entity_name"),
            "snapshot_date",
        )

    # After deduplication an id has at most one row per day, which bounds the window partition size.
    daily_names = (
        read_name_snapshots("campaigns", "campaign")
        .union(read_name_snapshots("ad_groups", "ad_group"))
        .distinct()
    )
    entity_window = Window.partitionBy("entity", "entity_id")
    date_window = entity_window.orderBy("snapshot_date")
    flagged = daily_names.withColumn(
        "is_new",
        ~F.lag("entity_name").over(date_window).eqNullSafe(F.col("entity_name")),
    )
    versioned = flagged.withColumn(
        "version_no", F.count_if("is_new").over(date_window).cast("int")
    )
    keys = ["entity", "entity_id", "version_no", "entity_name"]
    versions = versioned.groupBy(*keys).agg(
        F.min("snapshot_date").alias("valid_from"), F.count("*").alias("snapshots")
    )
    valid_until = F.lead("valid_from").over(entity_window.orderBy("version_no"))
    return versions.select(
        *keys, "valid_from", valid_until.alias("valid_until"), "snapshots"
    )


def campaign_lineage(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Group campaign ids that ever shared a name into lineages, so a recreated campaign keeps its cost history."""
    names = read_table(spark, data, "campaigns").select(
        "campaign_id", normalize_text_or_null("campaign_name").alias("name")
    )
    campaign_costs = (
        read_table(spark, data, "ad_stats")
        .groupBy("campaign_id")
        .agg(*sums("cost_micros"))
    )
    return find_linked_groups(
        names, "campaign_id", "name", campaign_costs
    ).withColumnsRenamed(
        {
            "group": "lineage_id",
            "group_members": "lineage_campaigns",
            "group_links": "lineage_names",
            "group_cost_micros": "lineage_cost_micros",
        }
    )
