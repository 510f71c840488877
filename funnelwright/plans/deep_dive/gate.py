"""Validation checks that a country report must pass before it is published.

1. Leads pass all four quality checks.
2. Every spelling of a brand theme is classified as brand.
3. Paid metrics exclude non-search campaigns.
4. Leads are counted as distinct people, not records.
5. The second channel taxonomy is present.
6. Double-booked cost is withheld.
7. Pages under any locale are classified as local.

Each requirement affects specific report values. Rather than inspecting how a draft was built, the gate recomputes those
values from the source tables and reconciles them cell by cell, which also catches stale drafts and unlisted errors.
"""

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.functions.labels import NO_VALUE
from funnelwright.functions.numbers import whole
from funnelwright.functions.predicates import is_paid_search, is_excluded_spend
from funnelwright.operators.classify import (
    filter_to_periods,
    with_brand_flag,
    with_page_type,
)
from funnelwright.operators.funnel import count_distinct_people
from funnelwright.operators.reshape import (
    explode_variants,
    build_grid,
    explode_axes,
    union_all,
)
from funnelwright.plans.deep_dive.efficiency import PRODUCT, efficiency_table
from funnelwright.plans.deep_dive.reports import (
    SECTION_KEYS,
    build_deep_dive_tables,
    define_section,
)
from funnelwright.plans.deep_dive.scope import (
    FOCUS_COUNTRIES,
    create_country_extract,
    read_country_leads,
    read_country_spend,
    with_country,
)
from funnelwright.plans.deep_dive.spend import themed_spend
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike
from funnelwright.sources.editions import Publication
from funnelwright.sources.schemas import SchemaError
from funnelwright.sources.sinks import ReportStore
from funnelwright.sources.workspace import (
    OutputPath,
    materialize,
    resolve_output_folder,
    releasing,
)

log = logging.getLogger(__name__)

VALIDATED_SECTIONS = ("paid", "traffic_group", "locality", "spend")
CELL_COLUMNS = (*SECTION_KEYS, "value")


class ValidationResult(NamedTuple):
    """All draft and expected cells with their ``fault``, if any, and the (country, draft) pairs that failed."""

    cells: DataFrame
    refused: set[tuple[str, str]]


def compute_expected_cells(
    spark: SparkSession, data: DatasetLike, countries: Sequence[str], rules: Rules
) -> DataFrame:
    """Compute the expected ``CELL_COLUMNS``. ``value`` is a distinct person count or whole dollars, null if withheld."""
    leads = with_country(read_country_leads(spark, data, countries, rules), countries)
    leads = with_brand_flag(
        filter_to_periods(leads, "created_month", rules.periods), "first_theme", rules
    )
    sections = [
        define_section(
            "paid",
            is_paid_search(rules),
            period="period",
            channel="first_source",
            brand_flag="brand_flag",
        ),
        define_section(
            "traffic_group", F.lit(True), period="period", channel="traffic_group"
        ),
        define_section(
            "locality",
            F.col("first_source").isin(*rules.organic_sources),
            period="period",
            item="page_type",
        ),
    ]
    section_leads = explode_variants(
        with_page_type(leads, rules.locales), ["country", "email"], sections
    ).filter("applies")
    lead_counts = count_distinct_people(
        section_leads, SECTION_KEYS, "email", {"value": F.lit(True)}
    )

    spend = themed_spend(read_country_spend(spark, data, countries), rules)
    spend = spend.withColumns(
        {"suspect": is_excluded_spend(rules), "section": F.lit("spend")}
    )
    section_spend = spend.withColumnsRenamed(
        {"spend_key": "country", "engine": "channel", "product": "item"}
    )
    reportable_spend = F.when(~F.bool_or("suspect"), whole(F.sum("cost_usd")))
    return lead_counts.unionByName(
        section_spend.groupBy(*SECTION_KEYS).agg(reportable_spend.alias("value"))
    )


def extract_draft_cells(deep_dive: DataFrame, efficiency: DataFrame) -> DataFrame:
    """Extract the cells to validate from a deep-dive report and its efficiency tables."""
    lead_counts = deep_dive.filter(
        F.col("section").isin(*VALIDATED_SECTIONS[:-1])
    ).withColumnRenamed("leads", "value")
    costs = efficiency.filter(F.col("grain") == PRODUCT).withColumnsRenamed(
        {"engine": "channel", "product": "item"}
    )
    spend_columns = {
        "section": F.lit("spend"),
        "value": F.when(F.col("spend_text") != NO_VALUE, F.col("spend_usd")),
    }
    return lead_counts.select(*CELL_COLUMNS).union(
        costs.withColumns(spend_columns).select(*CELL_COLUMNS)
    )


class DraftValidator:
    """Validates draft country reports, writing ``wrong_cells`` and ``published_cells`` under ``out``.

    A draft is any DataFrame with ``CELL_COLUMNS``, keyed like the output of ``compute_expected_cells``. Rows for
    countries not in ``countries`` are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: DatasetLike,
        countries: Sequence[str],
        out: OutputPath,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        folder = resolve_output_folder(spark, out)
        self._spark = spark
        self._countries = list(dict.fromkeys(countries))
        self._required = compute_expected_cells(spark, data, countries, rules)
        self.wrong_cells = ReportStore(
            spark, f"{folder}/wrong_cells", ["country", "draft"]
        )
        self.published = Publication(spark, f"{folder}/published_cells", "country")

    def review(self, drafts: Mapping[str, DataFrame]) -> ValidationResult:
        """Reconcile drafts with the source tables in one scan of each, and save invalid cells with both values.

        An invalid cell is ``missing``, ``different`` or ``surplus``; duplicates count as ``surplus``. The comparison
        is null-safe.
        """
        if not drafts:
            raise ValueError("submit at least one draft")
        is_invalid = F.col("fault").isNotNull()
        failed_submissions = F.collect_set(
            F.when(is_invalid, F.array("country", "draft"))
        )
        reconciled = self._judged(drafts).observe(
            observation := Observation(), F.to_json(failed_submissions).alias("refused")
        )
        cells = materialize(reconciled, "review")
        self.wrong_cells.save(
            cells.filter(is_invalid),
            SECTION_KEYS,
            country=self._countries,
            draft=list(drafts),
        )
        return ValidationResult(
            cells, set(map(tuple, json.loads(observation.get["refused"])))
        )

    def submit(self, drafts: Mapping[str, DataFrame]) -> DataFrame:
        """Validate drafts, publish the last valid draft for each country, and return cell counts per section."""
        validation = self.review(drafts)
        accepted_drafts = {}
        for country in self._countries:
            for name in drafts:
                if (country, name) in validation.refused:
                    log.warning(
                        "draft %s of %s has wrong cells and is held back", name, country
                    )
                else:
                    accepted_drafts[country] = name
        if accepted_drafts:
            valid_cells = validation.cells.filter(
                _is_in_submissions(accepted_drafts.items())
            ).withColumnRenamed("required", "value")
            with self.published.publishing(accepted_drafts) as edition:
                edition.write(
                    "cells", valid_cells.select("draft", *CELL_COLUMNS), SECTION_KEYS
                )

        dimensions = {
            "country": F.lit(self._countries).cast("array<string>"),
            "draft": list(drafts),
            "section": VALIDATED_SECTIONS,
        }
        counts = union_all(
            validation.cells, build_grid(self._spark, **dimensions)
        ).groupBy(*dimensions)
        counts = counts.agg(
            F.count("is_drafted").alias("draft_cells"),
            F.count("fault").alias("wrong_cells"),
        )
        return counts.withColumn("published", ~_is_in_submissions(validation.refused))

    def _judged(self, drafts: Mapping[str, DataFrame]) -> DataFrame:
        def prepare_join_side(
            cells: DataFrame, value_column: str, data_type: str
        ) -> DataFrame:
            join_key = F.struct(
                *(F.col(key).cast("string").alias(key) for key in SECTION_KEYS)
            ).alias("cell")
            return cells.select(
                "draft",
                join_key,
                F.col("value").cast(data_type).alias(value_column),
                F.lit(True).alias(f"is_{value_column}"),
            )

        for name, draft in drafts.items():
            if missing_columns := [
                column for column in CELL_COLUMNS if column not in draft.columns
            ]:
                raise SchemaError(
                    f"draft {name} lacks the columns {', '.join(missing_columns)}"
                )
        labeled_drafts = (
            draft.withColumn("draft", F.lit(name)) for name, draft in drafts.items()
        )
        actual = union_all(
            *(
                prepare_join_side(draft, "drafted", "decimal(28,6)")
                for draft in labeled_drafts
            )
        )
        expected = prepare_join_side(
            explode_axes(self._required, draft=list(drafts)), "required", "long"
        )
        joined = actual.filter(F.col("cell.country").isin(self._countries)).join(
            expected, ["draft", "cell"], "full"
        )

        is_mismatch = ~F.col("drafted").eqNullSafe(F.col("required"))
        is_duplicate = (
            F.row_number().over(
                Window.partitionBy("draft", "cell").orderBy(is_mismatch, "drafted")
            )
            > 1
        )
        fault = F.when(F.col("is_drafted").isNull(), "missing").when(
            F.col("is_required").isNull() | is_duplicate, "surplus"
        )
        fault = fault.when(is_mismatch, "different").alias("fault")
        return joined.select(
            "draft", "cell.*", "is_drafted", "drafted", "required", fault
        )


def _is_in_submissions(submissions: Iterable[tuple[str, str]]) -> Column:
    return F.array("country", "draft").isin(
        [F.lit(list(submission)) for submission in submissions]
    )


@releasing
def report_publish_gate(
    spark: SparkSession,
    data: DatasetLike,
    *,
    drafts: Mapping[str, str] | None = None,
    countries: Sequence[str] = FOCUS_COUNTRIES,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Validate draft country reports against the source tables, and publish only those with no invalid cells.

    ``drafts`` maps draft names to Parquet tables with the columns country, section, period, channel, brand_flag, item
    and value. If omitted, a ``deep_dive`` draft is built and submitted. Invalid cells are saved as ``wrong_cells``
    under ``out``, with their draft and expected values. A rejected draft leaves the country's ``published_cells``
    unchanged.
    """
    if drafts is None:
        data = create_country_extract(spark, data, countries, rules)
        report = build_deep_dive_tables(spark, data, countries, rules).report
        draft_cells = {
            "deep_dive": extract_draft_cells(
                report, efficiency_table(spark, data, countries, rules)
            )
        }
    else:
        draft_cells = {name: spark.read.parquet(path) for name, path in drafts.items()}
    return DraftValidator(spark, data, countries, out, rules).submit(draft_cells)
