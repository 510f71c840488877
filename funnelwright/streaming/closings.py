"""Cohort closings: emit each horizon's conversions once it has elapsed, and emit late data as corrections."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from funnelwright.functions.predicates import conversion_lag_days
from funnelwright.operators.filters import qualified_leads, filter_not_null
from funnelwright.operators.reshape import explode_axes
from funnelwright.operators.totals import sums
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike
from funnelwright.sources.schemas import FUNNEL_COLUMNS
from funnelwright.sources.workspace import OutputPath
from funnelwright.streaming.batch_log import BatchLog
from funnelwright.streaming.job import StreamJob

# Nearly all new leads belong to the current month, so each cohort is sharded to reduce skew.
NUM_SHARDS = 8

_CLOSING_KEYS = ["sales_region", "created_month", "horizon_days"]
_HEARTBEAT = -1
_DAY_MS = 86_400_000


class CohortClosings(StreamJob):
    """Journals each cohort (sales region and creation month) once a full horizon has elapsed since its last day.

    Event time comes from the deliveries: a horizon closes once a qualified lead arrives on or after its ``closes_on``
    date. An event-time timeout then emits it, even if the cohort itself has no new data. The state store holds
    per-person deduplication state, plus a few counters and one timeout per cohort shard. That state is specific to
    one list of horizons, so changing the list requires a new ``out``.
    """

    name = "cohort_closings"
    table = "leads"
    columns = (*FUNNEL_COLUMNS, "clean_email", "sales_region", "loaded_at")
    settings = {
        # Use RocksDB because the per-person deduplication state outgrows executor memory.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(
        self, spark: SparkSession, out: OutputPath = None, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, out, rules)
        self._horizons = sorted(set(rules.horizons))
        self._journal = self.maintained(BatchLog(spark, f"{self.folder}/journal"))

    def transform(self, df: DataFrame) -> DataFrame:
        """Explode deliveries into facts (0 for a lead, n for a conversion within the nth horizon) and count them.

        Spark drops rows older than the watermark that drives timeouts. The arrival time is therefore put on a separate
        heartbeat row, which advances the watermark and is then discarded. Facts have a null event time, so they are
        never dropped as late.
        """
        leads_df = filter_not_null(
            qualified_leads(df, self.rules), "created_month", "clean_email"
        )
        horizon_facts = (
            F.when(F.col("lag_days") <= days, fact)
            for fact, days in enumerate(self._horizons, start=1)
        )
        fact_array = F.array_compact(
            F.array(F.lit(_HEARTBEAT), F.lit(0), *horizon_facts)
        )
        exploded_df = explode_axes(
            leads_df.withColumn("lag_days", conversion_lag_days(self.rules)),
            fact=fact_array,
        )
        timestamped_df = exploded_df.withColumn(
            "clock",
            F.when(F.col("fact") == _HEARTBEAT, _utc_midnight(F.to_date("loaded_at"))),
        )
        dedup_keys = ["sales_region", "created_month", "clean_email", "fact"]
        facts_df = (
            timestamped_df.select(*dedup_keys, "clock")
            .withWatermark("clock", "0 seconds")
            .where(F.col("clock").isNull())
        )

        state_keys = {
            "month_end": F.unix_millis(_utc_midnight(F.add_months("created_month", 1))),
            "shard": F.pmod(F.xxhash64("clean_email"), F.lit(NUM_SHARDS)),
        }
        new_facts_df = (
            facts_df.dropDuplicates(dedup_keys)
            .withColumns(state_keys)
            .select("sales_region", *state_keys, "fact", "clock")
        )
        return new_facts_df.groupBy("sales_region", *state_keys).applyInPandasWithState(
            _make_state_handler(self._horizons),
            "sales_region string, month_end long, horizon_days int, leads long, conversions long",
            "counts array<long>, closed int",
            self.output_mode,
            GroupStateTimeout.EventTimeTimeout,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        created_month = F.add_months(
            F.date_from_unix_date((F.col("month_end") / _DAY_MS).cast("int")), -1
        )
        entries_df = (
            batch_df.withColumn("created_month", created_month)
            .groupBy(_CLOSING_KEYS)
            .agg(*sums("leads", "conversions"))
        )
        if self._journal.progress() == batch_id:
            # State only advances when the batch is evaluated, so run it even if it was journaled before a restart.
            batch_df.write.save(format="noop", mode="append")
        self._journal.log(entries_df, batch_id)

    def journal(self) -> DataFrame:
        """Return the rows emitted by each ``batch_id``.

        The first ``entry`` for a cohort and horizon is ``closed``; each later one is an additive ``correction``.
        """
        is_first = (
            F.row_number().over(Window.partitionBy(_CLOSING_KEYS).orderBy("batch_id"))
            == 1
        )
        return self._journal.read().withColumn(
            "entry", F.when(is_first, "closed").otherwise("correction")
        )

    def result(self) -> DataFrame:
        closes_on = F.date_add(
            F.add_months("created_month", 1), F.col("horizon_days")
        ).alias("closes_on")
        return (
            self._journal.read()
            .groupBy(*_CLOSING_KEYS, closes_on)
            .agg(*sums("leads", "conversions"))
        )


def _utc_midnight(date_col: Column) -> Column:
    """Return midnight UTC for a date, so that closings do not depend on the session time zone."""
    return F.timestamp_millis(F.unix_date(date_col).cast("long") * _DAY_MS)


def _make_state_handler(horizons: Sequence[int]) -> Callable:
    """Build the state update function, which is called when a cohort shard has new facts or times out."""

    def update_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        region, month_end, _ = key
        deltas = np.zeros(len(horizons) + 1, np.int64)
        for pdf in pdf_iter:
            deltas += np.bincount(pdf["fact"].to_numpy(np.int64), minlength=len(deltas))
        prev_counts, prev_num_closed = state.get if state.exists else (0, 0)
        counts = deltas + prev_counts
        deadlines = [int(month_end) + days * _DAY_MS for days in horizons]
        num_closed = sum(
            deadline <= state.getCurrentWatermarkMs() for deadline in deadlines
        )

        state.update((counts.tolist(), num_closed))
        if num_closed < len(horizons):
            # Subtract 1 ms because a timeout only fires once the watermark is strictly past it.
            state.setTimeoutTimestamp(deadlines[num_closed] - 1)
        entries = [
            (region, month_end, days, output_counts[0], output_counts[fact])
            for fact, days in enumerate(horizons[:num_closed], start=1)
            if (output_counts := deltas if fact <= prev_num_closed else counts)[
                [0, fact]
            ].any()
        ]
        if entries:
            yield pd.DataFrame(
                entries,
                columns=[
                    "sales_region",
                    "month_end",
                    "horizon_days",
                    "leads",
                    "conversions",
                ],
            )

    return update_state


def stream_cohort_closings(
    spark: SparkSession,
    data: DatasetLike,
    *,
    feed: str | None = None,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stream the conversions for each elapsed horizon, per sales region and creation month.

    Each horizon is emitted once to the ``journal`` under ``out``, when deliveries reach its ``closes_on`` date. Late
    data is appended as corrections, so no rows are dropped and existing entries are never rewritten. Returns the
    closed horizons with all corrections so far applied.
    """
    return CohortClosings(spark, out, rules).catch_up(data, feed)
