"""Streaming aggregations of spend and ad statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.numbers import percent, safe_divide, micros_to_rupees, total
from funnelwright.functions.predicates import is_excluded_spend
from funnelwright.operators.ad_links import NAME_COLUMNS
from funnelwright.operators.filters import (
    filter_non_brand_lead_spend,
    filter_by_networks,
    filter_not_null,
)
from funnelwright.operators.joins import with_spend_market
from funnelwright.operators.reshape import explode_axes
from funnelwright.operators.totals import AD_MEASURES, sums_or_zero
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.schemas import SCHEMAS
from funnelwright.sources.versioned_table import VersionedTable
from funnelwright.sources.workspace import OutputPath
from funnelwright.streaming.job import StreamJob


class MarketSpend(StreamJob):
    """Aggregates non-brand cost, credited leads and cost per lead by market, month and engine.

    There are few groups, so the aggregates are kept in streaming state and written in full after each batch.
    """

    name = "market_spend"
    table = "spend"
    columns = tuple(name for name in SCHEMAS["spend"].names if name not in NAME_COLUMNS)
    output_mode = "complete"
    # Spark keeps one state store per shuffle partition, far too many for a small state on a large cluster.
    state_partitions = 4
    settings = {"spark.sql.shuffle.partitions": state_partitions}

    def __init__(
        self,
        spark: SparkSession,
        markets: DataFrame,
        out: OutputPath = None,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, out, rules)
        self._markets = markets
        self._totals = self.maintained(VersionedTable(spark, f"{self.folder}/totals"))

    def transform(self, df: DataFrame) -> DataFrame:
        spend_df = with_spend_market(
            filter_not_null(filter_non_brand_lead_spend(df, self.rules), "spend_month"),
            self._markets,
        )
        is_suspect = is_excluded_spend(self.rules)
        totals_df = spend_df.groupBy(
            "market", "spend_month", F.col("source_name").alias("engine")
        ).agg(
            total("credited_leads").alias("credited_leads"),
            total("cost_usd", where=~is_suspect).alias("cost_usd"),
            F.count_if(is_suspect).alias("suspect_rows"),
        )
        return totals_df.withColumn(
            "cpl_usd",
            F.when(
                F.col("suspect_rows") == 0, safe_divide("cost_usd", "credited_leads")
            ),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.replace(batch_df)

    def result(self) -> DataFrame:
        return self._totals.read()


class AdRollingRates(StreamJob):
    """Aggregates search totals and rates per campaign over multi-week sliding windows that start every Monday.

    State for every campaign and week would grow without bound, so each batch is merged into the affected monthly
    partitions instead. The batch ID is committed with the totals, so a replayed batch is not counted twice.
    """

    name = "ad_rolling_rates"
    table = "ad_stats"
    columns = ("stat_date", "campaign_id", "network", *AD_MEASURES)

    def __init__(
        self,
        spark: SparkSession,
        out: OutputPath = None,
        rules: Rules = DEFAULT_RULES,
        weeks: int = 4,
    ) -> None:
        super().__init__(spark, out, rules)
        self._weeks = weeks
        self._windows = self.maintained(
            VersionedTable(spark, f"{self.folder}/windows", "window_start")
        )

    def transform(self, df: DataFrame) -> DataFrame:
        # Compute windows from dates rather than timestamps so that they are independent of the time zone.
        next_monday = F.next_day("stat_date", "Monday")
        window_starts = F.array(
            *(F.date_sub(next_monday, 7 * week) for week in range(1, self._weeks + 1))
        )
        stats_df = explode_axes(
            filter_by_networks(df, self.rules.search_networks),
            window_start=window_starts,
        )
        return stats_df.select("campaign_id", "window_start", *AD_MEASURES)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._windows.progress() != batch_id:
            self._windows.merge(
                _aggregate_window_rates(batch_df),
                lambda existing_df, new_df: _aggregate_window_rates(
                    existing_df.unionByName(new_df)
                ),
                progress=batch_id,
            )

    def result(self) -> DataFrame:
        return self._windows.read()


def _aggregate_window_rates(stats_df: DataFrame) -> DataFrame:
    rates = {
        "cpc_inr": safe_divide(micros_to_rupees("cost_micros"), "ad_clicks"),
        "ctr_pct": percent("ad_clicks", "impressions"),
    }
    return (
        stats_df.groupBy("campaign_id", "window_start")
        .agg(*sums_or_zero(*AD_MEASURES))
        .withColumns(rates)
    )


def stream_market_spend(
    spark: SparkSession,
    data: DatasetLike,
    *,
    feed: str | None = None,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stream running non-brand totals per market, month and engine for mid-month budget pacing.

    Late rows count toward the month they were booked for. Suspect cost is excluded, and cost per lead is null for
    any group with suspect rows.
    """
    return MarketSpend(spark, read_table(spark, data, "markets"), out, rules).catch_up(
        data, feed
    )


def stream_ad_rolling_rates(
    spark: SparkSession,
    data: DatasetLike,
    *,
    feed: str | None = None,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate incoming daily statistics into 28-day totals and rates per campaign, one window per Monday.

    Windows that are still open are included, and a late row updates the four windows it belongs to.
    """
    return AdRollingRates(spark, out, rules).catch_up(data, feed)
