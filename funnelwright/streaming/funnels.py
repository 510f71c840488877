"""Streaming exact distinct counts of people per monthly cohort."""

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import is_true, alias_columns
from funnelwright.functions.numbers import coalesce_zero, safe_divide
from funnelwright.functions.predicates import is_converted, is_qualified
from funnelwright.operators.classify import with_conversion_lag
from funnelwright.operators.filters import qualified_leads, valid_leads, filter_not_null
from funnelwright.operators.funnel import horizon_column
from funnelwright.operators.joins import join_dimension, with_market
from funnelwright.operators.totals import sums
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.schemas import FUNNEL_COLUMNS
from funnelwright.sources.versioned_table import VersionedTable
from funnelwright.sources.workspace import OutputPath, cached
from funnelwright.streaming.batch_log import BatchLog
from funnelwright.streaming.job import StreamJob


class PeopleCounts(StreamJob):
    """Maintains per-person state for each cohort and the counts derived from it.

    Exact distinct counts require every person ever seen, so state is kept in a log partitioned by creation month
    rather than in Spark's state store. Each batch looks up its people, logs those whose state changed, and applies the
    deltas to the counts. State is merged monotonically with ``min`` and ``or``, so batch order does not affect it.
    """

    table = "leads"
    cohort: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, out: OutputPath = None, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, out, rules)
        self._counts = self.maintained(VersionedTable(spark, f"{self.folder}/counts"))
        self._people = self.maintained(
            BatchLog(spark, f"{self.folder}/people", "created_month")
        )

    @abstractmethod
    def knowledge(self, condition: Column) -> Mapping[str, Column]:
        """Return aggregates over a person's transformed rows that match ``condition``, keyed by input column name."""

    @abstractmethod
    def shares(self, person_state: Column) -> Mapping[str, Column]:
        """Return the contribution of a person with this state to each of their cohort's counts."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._counts.progress() == batch_id:
            return
        person_keys = [*self.cohort, "clean_email"]
        with cached(
            batch_df.groupBy(person_keys).agg(
                *alias_columns(self.knowledge(F.lit(True)))
            )
        ) as incoming_df:
            months = self._people.partitions_in(incoming_df)
            logged_df = (
                self._people.before(batch_id, months)
                if batch_id
                else incoming_df.limit(0)
            )
            with cached(
                self._changes(logged_df, incoming_df, person_keys)
            ) as changes_df:
                self._people.log(changes_df.select(*person_keys, "now.*"), batch_id)
                self._counts.replace(self._moved_counts(changes_df), progress=batch_id)

    def _changes(
        self, logged_df: DataFrame, incoming_df: DataFrame, person_keys: list[str]
    ) -> DataFrame:
        """Return the people whose ``now`` state differs from their ``before`` state, which is null for new people."""
        join_key = F.xxhash64(*person_keys).alias("key")
        is_logged = F.col("is_logged")
        matched_df = join_dimension(
            logged_df.select("*", join_key),
            incoming_df.select(join_key),
            "key",
            "left_semi",
        ).drop("key")
        combined_df = matched_df.withColumn("is_logged", F.lit(True)).unionByName(
            incoming_df.withColumn("is_logged", F.lit(False))
        )
        states_df = combined_df.groupBy(person_keys).agg(
            F.when(
                F.bool_or(is_logged),
                F.struct(*alias_columns(self.knowledge(is_logged))),
            ).alias("before"),
            F.struct(*alias_columns(self.knowledge(F.lit(True)))).alias("now"),
        )
        return states_df.filter(~F.col("now").eqNullSafe(F.col("before")))

    def _moved_counts(self, changes_df: DataFrame) -> DataFrame:
        current = self.shares(F.col("now"))
        previous = self.shares(F.col("before"))
        deltas = {
            name: coalesce_zero(current[name].cast("long"))
            - coalesce_zero(previous[name].cast("long"))
            for name in current
        }
        partial_counts_df = changes_df.select(*self.cohort, *alias_columns(deltas))
        if self._counts.exists():
            partial_counts_df = partial_counts_df.unionByName(self._counts.read())
        return partial_counts_df.groupBy(*self.cohort).agg(*sums(*deltas))

    def result(self) -> DataFrame:
        return self._counts.read()


class MarketFunnel(PeopleCounts):
    """Counts the scorecard's valid and qualified leads and conversions per market and month."""

    name = "market_funnel"
    columns = (*FUNNEL_COLUMNS, "clean_email", "country")
    cohort = ("market", "created_month")

    _FLAGS = (
        "valid_leads",
        "valid_conversions",
        "qualified_leads",
        "qualified_conversions",
    )

    def __init__(
        self,
        spark: SparkSession,
        country_market: DataFrame,
        out: OutputPath = None,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, out, rules)
        self._country_market = country_market

    def transform(self, df: DataFrame) -> DataFrame:
        leads_df = with_market(
            filter_not_null(valid_leads(df, self.rules), "created_month"),
            self._country_market,
        )
        qualified = is_qualified(self.rules)
        converted = is_converted(self.rules)
        flags = dict(
            zip(self._FLAGS, (F.lit(True), converted, qualified, qualified & converted))
        )
        return leads_df.select(*self.cohort, "clean_email", *alias_columns(flags))

    def knowledge(self, condition: Column) -> Mapping[str, Column]:
        return {
            flag: F.bool_or(condition & is_true(F.col(flag))) for flag in self._FLAGS
        }

    def shares(self, person_state: Column) -> Mapping[str, Column]:
        return {
            flag: person_state[flag] & F.col("clean_email").isNotNull()
            for flag in self._FLAGS
        }


class ConversionHorizons(PeopleCounts):
    """Computes conversions within each horizon, and the mean lag, per sales region and creation month."""

    name = "conversion_horizons"
    columns = (*FUNNEL_COLUMNS, "clean_email", "sales_region")
    cohort = ("sales_region", "created_month")

    def transform(self, df: DataFrame) -> DataFrame:
        leads_df = filter_not_null(
            qualified_leads(df, self.rules), "created_month", "clean_email"
        )
        return with_conversion_lag(leads_df, self.rules).select(
            *self.cohort, "clean_email", "lag_days"
        )

    def knowledge(self, condition: Column) -> Mapping[str, Column]:
        return {"lag_days": F.min(F.when(condition, F.col("lag_days")))}

    def shares(self, person_state: Column) -> Mapping[str, Column]:
        lag = person_state["lag_days"]
        horizon_flags = {
            horizon_column(days): lag <= days for days in self.rules.horizons
        }
        return {
            "leads": person_state.isNotNull(),
            **horizon_flags,
            "lags": lag.isNotNull(),
            "lag_days": lag,
        }

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .withColumn("mean_lag_days", safe_divide("lag_days", "lags"))
            .drop("lag_days", "lags")
        )


def stream_market_funnel(
    spark: SparkSession,
    data: DatasetLike,
    *,
    feed: str | None = None,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stream the scorecard's valid and qualified counts per market and creation month.

    Counts are exact and always match the result of ``market_funnel`` on the rows received so far.
    """
    return MarketFunnel(
        spark, read_table(spark, data, "country_market"), out, rules
    ).catch_up(data, feed)


def stream_conversion_horizons(
    spark: SparkSession,
    data: DatasetLike,
    *,
    feed: str | None = None,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stream conversions within each horizon, and the mean lag, per sales region and creation month.

    Each person's minimum lag within a cohort is used, so a later delivery can move them into a shorter
    horizon.
    """
    return ConversionHorizons(spark, out, rules).catch_up(data, feed)
