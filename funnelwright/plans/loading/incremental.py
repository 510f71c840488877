"""Incremental loads that apply new CRM deliveries to stored tables, rewriting only the affected month partitions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import alias_columns
from funnelwright.functions.numbers import to_wide_integer
from funnelwright.months import shift_month
from funnelwright.operators.filters import qualified_leads, filter_not_null
from funnelwright.operators.funnel import aggregate_funnel
from funnelwright.operators.joins import (
    join_dimension,
    split_by_bloom_filter,
    with_market,
)
from funnelwright.operators.records import get_current_records
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.arrivals import FileBatch, FileLedger, compute_checksum
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.versioned_table import UNDATED_PARTITION, VersionedTable
from funnelwright.sources.workspace import (
    OutputPath,
    materialize,
    resolve_output_folder,
    releasing,
)

# A lead with more deliveries than this in one batch is treated as a skewed key and pre-aggregated before the shuffle.
DELIVERY_SKEW_THRESHOLD = 1000

# Sentinel for a null date, outside the range of 32-bit day numbers.
_NULL_DAY_SENTINEL = 1 << 32


def _timestamp_literal(value: date) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def current_leads_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of current CRM records under a job's output folder."""
    return VersionedTable(spark, f"{folder}/current_leads", "created_date")


def _find_irregular_ids(deliveries: DataFrame) -> DataFrame:
    """Return the lead ids whose deliveries have conflicting creation dates or exceed the skew threshold."""
    created_day = F.coalesce(F.unix_date("created_date"), F.lit(_NULL_DAY_SENTINEL))
    is_irregular = (F.min(created_day) != F.max(created_day)) | (
        F.count("*") > DELIVERY_SKEW_THRESHOLD
    )
    return (
        deliveries.groupBy("lead_id")
        .agg(is_irregular.alias("irregular"))
        .filter("irregular")
        .select("lead_id")
    )


def _deduplicate_by_day(deliveries: DataFrame) -> DataFrame:
    """Deduplicate regular deliveries. A single shuffle co-locates each lead's rows and clusters the output by month."""
    return get_current_records(
        deliveries.repartitionByRange("created_date", "lead_id"),
        agreeing=["created_date"],
    )


def _stage_deliveries(
    table: VersionedTable, deliveries: DataFrame
) -> tuple[DataFrame, Column, set[str]]:
    """Materialize the deliveries and return them with a predicate on their id range and their target partitions."""
    # A record whose loaded_at is always null has no latest delivery to take its date from.
    target_partition = F.when(
        F.col("loaded_at").isNotNull(), table.partition
    ).otherwise(UNDATED_PARTITION)
    metrics = {
        "lowest": F.min("lead_id"),
        "highest": F.max("lead_id"),
        "months": F.collect_set(target_partition),
    }
    batch = materialize(
        deliveries.observe(observation := Observation(), *alias_columns(metrics)),
        "deliveries",
    )
    return (
        batch,
        F.col("lead_id").between(observation.get["lowest"], observation.get["highest"]),
        set(observation.get["months"]),
    )


def _find_existing_records(
    table: VersionedTable, batch: DataFrame, in_id_range: Column
) -> tuple[DataFrame, set[str]]:
    """Return the batch's ids that already exist in the table, and the partitions that contain them."""
    matches = join_dimension(
        table.read().filter(in_id_range),
        batch.select("lead_id"),
        "lead_id",
        "left_semi",
    )
    matches = matches.observe(
        observation := Observation(), F.collect_set(table.partition).alias("months")
    )
    return materialize(matches.select("lead_id"), "known"), set(
        observation.get["months"]
    )


@releasing
def upsert_leads(table: VersionedTable, deliveries: DataFrame) -> None:
    """Upsert deliveries into the table of current records. The operation is idempotent and order-independent.

    The deliveries are read once, and existing or irregular records are identified from ids and dates alone. Those
    are merged by id and then repartitioned by month. The remaining deliveries are shuffled once, and unchanged records
    in the affected partitions are copied without a shuffle. Existing records are looked up only in the partitions
    that contain a matching id.
    """
    if not table.exists():
        batch = materialize(deliveries, "deliveries")
        irregular, inserts = split_by_bloom_filter(
            batch, _find_irregular_ids(batch), "lead_id"
        )
        table.replace(
            get_current_records(irregular), carried=_deduplicate_by_day(inserts)
        )
        return
    batch, in_id_range, target_months = _stage_deliveries(table, deliveries)
    existing_ids, existing_months = _find_existing_records(table, batch, in_id_range)
    updates, inserts = split_by_bloom_filter(
        batch, existing_ids.unionByName(_find_irregular_ids(batch)), "lead_id"
    )
    matched, unchanged = split_by_bloom_filter(
        table.read(existing_months), existing_ids, "lead_id"
    )
    if "first_loaded_at" not in updates.columns:
        updates = updates.withColumn("first_loaded_at", F.col("loaded_at"))
    merged = get_current_records(updates.unionByName(matched))
    # An update can move a record to another month, so its previous partition is rewritten as well.
    passthrough = (
        _deduplicate_by_day(inserts)
        .unionByName(unchanged)
        .unionByName(table.read(target_months - existing_months))
    )
    table.replace(merged, target_months | existing_months, carried=passthrough)


def lead_upsert(
    spark: SparkSession,
    data: DatasetLike,
    *,
    loaded_from: date | None = None,
    loaded_before: date | None = None,
    out: OutputPath = None,
) -> DataFrame:
    """Maintain ``current_leads`` under ``out``: one row per CRM record, taken from its latest delivery.

    Upserts all deliveries, or only those loaded from ``loaded_from`` (inclusive) to ``loaded_before`` (exclusive).
    Batches may be applied in any order and more than once: an older delivery never overwrites a newer one.
    """
    deliveries = read_table(spark, data, "leads")
    if loaded_from is not None:
        deliveries = deliveries.filter(
            F.col("loaded_at") >= _timestamp_literal(loaded_from)
        )
    if loaded_before is not None:
        deliveries = deliveries.filter(
            F.col("loaded_at") < _timestamp_literal(loaded_before)
        )
    table = current_leads_table(spark, resolve_output_folder(spark, out))
    upsert_leads(table, deliveries)
    return table.read().select(
        "lead_id",
        "loaded_at",
        "first_loaded_at",
        "email",
        "status",
        "junk",
        "converted_date",
    )


def monthly_funnel_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the incrementally refreshed funnel table under a job's output folder."""
    return VersionedTable(spark, f"{folder}/monthly_funnel", "created_month")


def refresh_funnel(
    table: VersionedTable,
    batch: FileBatch,
    country_market: DataFrame,
    cutoff: date,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Recompute the months that new files add rows to or, for a complete batch, the months whose deliveries changed.

    Deliveries can arrive out of order, so ``loaded_at`` cannot serve as a watermark. Instead, each month's row count
    and checksum are committed atomically with its aggregates, so a failure cannot leave them out of sync. A month is
    recomputed from all its rows because distinct counts are not additive.
    """

    def prepare_leads(leads: DataFrame) -> DataFrame:
        return with_market(
            filter_not_null(qualified_leads(leads, rules), "created_month"),
            country_market,
        )

    checksum = F.sum(
        to_wide_integer(
            F.xxhash64("lead_id", "loaded_at", "market", "clean_email", "status")
        )
    )
    late_row_count = F.count_if(F.col("loaded_at") >= _timestamp_literal(cutoff))
    batch_stats = (
        prepare_leads(batch.rows)
        .groupBy(table.partition)
        .agg(F.count("*"), checksum, late_row_count)
        .collect()
    )
    previous_state = table.progress() or {}
    new_state = {} if batch.is_complete else dict(previous_state)
    for month, *stats in batch_stats:
        new_state[month] = [
            previous + int(delta)
            for previous, delta in zip(new_state.get(month, [0, 0, 0]), stats)
        ]

    changed_months = {
        month
        for month in new_state | previous_state
        if new_state.get(month) != previous_state.get(month)
    }
    if changed_months or not table.exists():
        leads = prepare_leads(batch.whole).filter(table.partition.isin(*changed_months))
        counts = aggregate_funnel(
            leads, ["market", "created_month"], "clean_email", rules
        )
        is_refreshed = table.partition.isin(
            [month for month, (*_, late_count) in new_state.items() if late_count]
        )
        table.replace(
            counts.withColumn("refreshed", is_refreshed),
            changed_months,
            progress=new_state,
        )


def incremental_funnel_refresh(
    spark: SparkSession,
    data: DatasetLike,
    *,
    first_load_before: date | None = None,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally refresh ``monthly_funnel`` under ``out``: qualified leads and conversions per market and month.

    A new table is initialized from the deliveries loaded before ``first_load_before``, which defaults to the end of
    the report month. ``refreshed`` flags the months restated by later deliveries.

    Only new files are scanned to find those months; if there are none, no leads are read. When leads are partitioned
    by month, as ``load_leads`` writes them, the recomputation reads only the affected partitions.
    """
    folder = resolve_output_folder(spark, out)
    country_market = read_table(spark, data, "country_market")
    table = monthly_funnel_table(spark, folder)
    cutoff = first_load_before or shift_month(rules.report_month, 1)
    if not table.exists():
        initial_leads = read_table(spark, data, "leads").filter(
            F.col("loaded_at") < _timestamp_literal(cutoff)
        )
        refresh_funnel(
            table,
            FileBatch(initial_leads, initial_leads, True),
            country_market,
            cutoff,
            rules,
        )
    ledger = FileLedger(spark, f"{table.path}/applied_files")
    with ledger.applying(
        data, "leads", rules, cutoff, compute_checksum(country_market)
    ) as batch:
        if batch:
            refresh_funnel(table, batch, country_market, cutoff, rules)
    return table.read()
