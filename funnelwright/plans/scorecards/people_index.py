"""The people behind the scorecard, stored as monthly bitmaps from which any span is counted exactly."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import alias_columns
from funnelwright.functions.numbers import total
from funnelwright.operators.bitmaps import (
    PersonDictionary,
    build_bitmaps,
    count_members,
    union_bitmaps,
)
from funnelwright.operators.filters import valid_leads, filter_not_null
from funnelwright.operators.joins import with_market, with_spend_market
from funnelwright.operators.reshape import (
    explode_variants,
    build_grid,
    join_to_market_spine,
    explode_axes,
    full_outer_join,
)
from funnelwright.plans.scorecards.metrics import (
    LEAD_METRICS,
    METRICS,
    lead_metric_conditions,
    aggregate_spend_metrics,
)
from funnelwright.plans.scorecards.spans import explode_spans, get_standard_spans
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.arrivals import FileLedger, compute_checksum
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.versioned_table import VersionedTable
from funnelwright.sources.workspace import (
    OutputPath,
    materialize,
    resolve_output_folder,
    releasing,
)

ALL_MARKETS = "All markets"

# The dictionary's files are merged once this many refreshes have added to it.
COMPACTION_MIN_FOLDERS = 8

_INDEX_KEYS = ("created_month", "market", "metric")


class PeopleIndex:
    """For each month of creation, market and lead metric, the set of people that the scorecard counts."""

    def __init__(
        self, spark: SparkSession, out: OutputPath = None, rules: Rules = DEFAULT_RULES
    ) -> None:
        folder = f"{resolve_output_folder(spark, out)}/people_index"
        self._spark = spark
        self._rules = rules
        self._ledger = FileLedger(spark, f"{folder}/applied_files")
        self.dictionary = PersonDictionary(spark, f"{folder}/dictionary")
        self.sets = VersionedTable(spark, f"{folder}/bitmaps", "created_month")

    @releasing
    def refresh(self, data: DatasetLike) -> None:
        """Add the people in the files that the leads have gained, rewriting only the months that they fall in.

        Setting a bit twice changes nothing, so neither does a repeated delivery or a rerun after a stop. If files were
        rewritten or the rules or markets have changed, the bitmaps are made anew; people keep their places.
        """
        country_market = read_table(self._spark, data, "country_market")
        with self._ledger.applying(
            data, "leads", self._rules, compute_checksum(country_market)
        ) as arrival:
            if arrival is None:
                return
            sets = self._sets_of(with_market(arrival.rows, country_market))
            if arrival.is_complete:
                self.sets.replace(sets, self.sets.folders())
            else:
                self.sets.merge(
                    sets,
                    lambda stored, added: union_bitmaps(
                        stored.unionByName(added), _INDEX_KEYS
                    ),
                )
        self.dictionary.table.maintain(least_folders=COMPACTION_MIN_FOLDERS)
        self.sets.vacuum()

    def counts(self, spans: Mapping[str, Sequence[date]]) -> DataFrame:
        """The lead metrics per ``span_name``, for each ``market`` that has any and for ``ALL_MARKETS`` together."""
        months = {str(day.replace(day=1)) for days in spans.values() for day in days}
        keys = ["span_name", "market", "metric"]
        per_market = union_bitmaps(
            explode_spans(self.sets.read(months), "created_month", spans), keys
        )
        people = count_members(_with_all_markets_rows(per_market), keys)
        metrics = {
            metric: total("people", where=F.col("metric") == metric)
            for metric in LEAD_METRICS
        }
        return people.groupBy("span_name", "market").agg(*alias_columns(metrics))

    def _sets_of(self, leads: DataFrame) -> DataFrame:
        tests = lead_metric_conditions(self._rules)
        cohort = ["market", "created_month"]
        counted = filter_not_null(
            valid_leads(leads, self._rules), "created_month", "clean_email"
        )
        flags = counted.groupBy(F.col("clean_email").alias("person"), *cohort).agg(
            *(F.bool_or(test).alias(metric) for metric, test in tests.items())
        )
        flags = materialize(flags, "members")
        places = self.dictionary.places(
            flags.groupBy("person").agg(F.min(F.struct(*cohort)).alias("cohort"))
        )
        memberships = (
            {"metric": F.lit(metric), "is_member": F.col(metric)} for metric in tests
        )
        placed = explode_variants(
            flags.join(places, "person"), [*cohort, "page", "bit"], memberships
        )
        return build_bitmaps(placed.filter("is_member"), _INDEX_KEYS)


def _with_all_markets_rows(rows: DataFrame) -> DataFrame:
    return explode_axes(rows, market=F.array("market", F.lit(ALL_MARKETS)))


def indexed_span_totals(
    spark: SparkSession,
    data: DatasetLike,
    *,
    spans: Mapping[str, Sequence[date]] | None = None,
    refresh: bool = True,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The scorecard's seven metrics over any sets of months, with people counted exactly from stored bitmaps.

    Each market has the row of ``market_span_totals``, and ``All markets`` counts a person once however many markets
    they appear in. ``people_index`` under ``out`` is first brought up to date from the new files of the leads. With
    ``refresh`` off, or without new files, no lead is read.
    """
    spans = get_standard_spans(rules) if spans is None else spans
    if not spans:
        raise ValueError("name at least one span")
    index = PeopleIndex(spark, out, rules)
    if refresh:
        index.refresh(data)
    keys = ["span_name", "market"]
    markets = read_table(spark, data, "markets")
    spend = _with_all_markets_rows(
        with_spend_market(read_table(spark, data, "spend"), markets)
    )
    figures = full_outer_join(
        keys,
        index.counts(spans),
        aggregate_spend_metrics(
            explode_spans(spend, "spend_month", spans), keys, rules
        ),
    )
    spine = markets.select("market").union(build_grid(spark, market=[ALL_MARKETS]))
    return join_to_market_spine(spine, figures, span_name=list(spans)).select(
        *keys, *METRICS
    )
