"""Monthly funnel reports, partitioned so that each can be rerun independently."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelwright.functions.columns import any_of
from funnelwright.functions.predicates import is_qualified, is_valid
from funnelwright.operators.filters import filter_by_date
from funnelwright.operators.funnel import aggregate_funnel
from funnelwright.operators.joins import with_market
from funnelwright.operators.reshape import explode_variants
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.sinks import PartitionSelector, ReportStore
from funnelwright.sources.workspace import OutputPath, resolve_output_folder

# Maps each funnel report to the predicate that selects its leads.
REPORT_FILTERS = {"qualified": is_qualified, "valid": is_valid}

_REPORT_SCHEMA = (
    "report string, report_month date, market string, leads bigint, conversions bigint"
)


class FunnelReports:
    """Leads and conversions per market, stored in ``funnel_reports`` under ``out`` and partitioned by report and month."""

    def __init__(
        self,
        spark: SparkSession,
        country_market: DataFrame,
        out: OutputPath = None,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        self._spark = spark
        self._country_market = country_market
        self._store = ReportStore(
            spark,
            f"{resolve_output_folder(spark, out)}/funnel_reports",
            ["report", "report_month"],
        )
        self._rules = rules

    def save(
        self,
        leads: DataFrame,
        reports: Sequence[str],
        months: Sequence[date] | None = None,
    ) -> None:
        """Compute and overwrite the reports for the given months, or for all months by default.

        A month with no leads is cleared so that it does not retain stale results.
        """
        partitions = _target_partitions(reports, months)
        leads = with_market(
            filter_by_date(leads, "created_month", months=months), self._country_market
        )
        leads = leads.withColumnRenamed("created_month", "report_month")
        conditions = {name: REPORT_FILTERS[name](self._rules) for name in reports}
        variants = [
            {"report": F.lit(name), "is_covered": condition}
            for name, condition in conditions.items()
        ]
        matching_leads = leads.filter(any_of(conditions.values()))
        report_leads = explode_variants(
            matching_leads,
            ["report_month", "market", "clean_email", "status"],
            variants,
        ).filter("is_covered")
        counts = aggregate_funnel(
            report_leads,
            ["report", "report_month", "market"],
            "clean_email",
            self._rules,
        )
        self._store.save(counts, ["market"], **partitions)

    def withdraw(self, reports: Sequence[str], months: Sequence[date]) -> None:
        """Clear only the partitions for the given reports and months."""
        self._store.save(
            self._spark.createDataFrame([], _REPORT_SCHEMA),
            **_target_partitions(reports, list(months)),
        )

    def read(self) -> DataFrame:
        return self._store.read(StructType.fromDDL(_REPORT_SCHEMA))


def _target_partitions(
    reports: Sequence[str], months: Sequence[date] | None
) -> dict[str, PartitionSelector]:
    if not reports or not set(reports) <= set(REPORT_FILTERS):
        raise ValueError(f"reports must be among: {', '.join(REPORT_FILTERS)}")
    month_selector = (
        (lambda _: True)
        if months is None
        else [month.replace(day=1) for month in months]
    )
    return {"report": reports, "report_month": month_selector}


def funnel_reports(
    spark: SparkSession,
    data: DatasetLike,
    *,
    reports: Sequence[str] = tuple(REPORT_FILTERS),
    months: Sequence[date] | None = None,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Save or rerun the qualified and valid funnel reports for some or all months, and return all stored reports."""
    store = FunnelReports(spark, read_table(spark, data, "country_market"), out, rules)
    store.save(read_table(spark, data, "leads"), reports, months)
    return store.read()
