"""End-to-end country analysis: build all parts, validate them and publish them as one report."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.labels import NO_VALUE
from funnelwright.functions.numbers import total
from funnelwright.operators.reshape import build_grid, union_all
from funnelwright.plans.audits.vocabulary import find_brand_variants
from funnelwright.plans.deep_dive.efficiency import (
    INCOMPLETE_NOTE,
    PRODUCT,
    TOTAL,
    WITHHELD_NOTE,
    efficiency_table,
)
from funnelwright.plans.deep_dive.gate import DraftValidator, extract_draft_cells
from funnelwright.plans.deep_dive.pages import COUNTRY_LOCALES
from funnelwright.plans.deep_dive.printing import Chapter, render_document_lines
from funnelwright.plans.deep_dive.reports import (
    FOCUS_PRODUCTS,
    build_deep_dive_tables,
    build_trend_tables,
)
from funnelwright.plans.deep_dive.scope import (
    create_country_extract,
    read_country_leads,
    read_country_spend,
    with_country,
)
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.editions import Edition, Publication
from funnelwright.sources.workspace import (
    OutputPath,
    run_concurrently,
    resolve_output_folder,
    releasing,
)

log = logging.getLogger(__name__)

INPUT_TABLES = ("leads", "spend", "ad_stats", "campaigns", "ad_groups", "theme_rules")

CHANNELS = "channel_profile"
THEMES = "top_paid_themes"
BRAND_VARIANTS = "brand_variant_audit"
DEEP_DIVE = "country_deep_dive_report"
EFFICIENCY = "country_efficiency_report"
TRENDS = "country_trend_report"
PAGES = "country_locale_pages"
CONTENTS, DOCUMENT = "contents", "report"

# Sort columns for each report part. Parts are named after the jobs that produce their rows.
PART_SORT_KEYS = {
    CHANNELS: ["channel_rank"],
    THEMES: ["theme_rank"],
    BRAND_VARIANTS: ["theme"],
    DEEP_DIVE: ["section", "channel", "brand_flag", "item", "period"],
    EFFICIENCY: ["engine", "brand_flag", "grain", "product", "period"],
    TRENDS: ["section", "item", "report_month"],
    PAGES: ["page_rank"],
}

# Maximum number of unlisted brand spellings to log, in descending order of lead count.
MAX_VARIANTS_IN_WARNING = 20

_CONTROL_TOTALS = {
    "leads": "leads_sum",
    "conversions": "conversions_sum",
    "spend_usd": "spend_sum",
}


class AnalysisValidationError(ValueError):
    """Raised when an analysis does not match the expected values computed from the rules."""


def get_country_analyses(spark: SparkSession, folder: str) -> Publication:
    """Return the analyses published under ``folder``: the parts in ``PART_SORT_KEYS``, ``CONTENTS`` and ``DOCUMENT``."""
    return Publication(spark, f"{folder}/country_analysis", "country")


@releasing
def country_analysis_run(
    spark: SparkSession,
    data: DatasetLike,
    *,
    own_locales: Mapping[str, str] = COUNTRY_LOCALES,
    product: str = FOCUS_PRODUCTS[0],
    spend_products: Sequence[str] = FOCUS_PRODUCTS,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full country analysis: three diagnostics, both deep-dive passes, and the efficiency and page tables.

    ``own_locales`` maps each country to analyze to its locale. All parts, their table of contents and a text report
    are staged under ``country_analysis`` in ``out`` and validated with the same checks as ``report_publish_gate``.
    They then atomically replace these countries' previous analyses; a failed run leaves those unchanged.
    Each fact table is scanned once. Returns the table of contents, with control totals, from the published parts.
    """
    if not own_locales:
        raise ValueError("name at least one country")
    for table in INPUT_TABLES:
        read_table(spark, data, table)
    countries = list(own_locales)
    folder = resolve_output_folder(spark, out)
    data, analyses = create_country_extract(
        spark, data, countries, rules
    ), get_country_analyses(spark, folder)

    with analyses.publishing(countries) as edition:
        deep_dive = build_deep_dive_tables(spark, data, countries, rules)
        variants = _build_brand_variants(spark, data, countries, rules)
        _write(
            spark,
            edition,
            {
                CHANNELS: deep_dive.channels,
                THEMES: deep_dive.themes,
                BRAND_VARIANTS: variants,
            },
        )
        _warn_of_unlisted_brands(edition.read(BRAND_VARIANTS))

        trends, pages = build_trend_tables(
            spark, data, countries, product, spend_products, own_locales, rules
        )
        efficiency = efficiency_table(spark, data, countries, rules)
        _write(
            spark,
            edition,
            {
                DEEP_DIVE: deep_dive.report,
                EFFICIENCY: efficiency,
                TRENDS: trends,
                PAGES: pages,
            },
        )

        lines = render_document_lines(
            spark,
            countries,
            _build_chapters(rules),
            edition.read,
            [WITHHELD_NOTE, INCOMPLETE_NOTE],
        )
        draft = extract_draft_cells(edition.read(DEEP_DIVE), edition.read(EFFICIENCY))
        validation, *_ = run_concurrently(
            spark,
            lambda: DraftValidator(spark, data, countries, folder, rules).review(
                {"analysis": draft}
            ),
            lambda: edition.write(DOCUMENT, lines, ["chapter", "place"], text="line"),
            lambda: edition.write(
                CONTENTS,
                _build_contents(
                    {part: edition.read(part) for part in PART_SORT_KEYS}, countries
                ),
                [],
            ),
        )
        if validation.refused:
            failed_countries = ", ".join(
                sorted(country for country, _ in validation.refused)
            )
            raise AnalysisValidationError(
                f"nothing is published: {failed_countries} failed the checklist; see {folder}/wrong_cells"
            )
    log.info("the readable reports are in %s/%s", edition.path, DOCUMENT)
    return _build_contents(
        {part: analyses.read(part, countries) for part in PART_SORT_KEYS}, countries
    )


def _write(
    spark: SparkSession, edition: Edition, parts: Mapping[str, DataFrame]
) -> None:
    write_tasks = (
        partial(edition.write, part, df, PART_SORT_KEYS[part], _rules(df))
        for part, df in parts.items()
    )
    run_concurrently(spark, *write_tasks)


def _rules(df: DataFrame) -> dict[str, Column]:
    """Return the row-level data quality checks that apply to a part, based on its columns."""
    checks = {
        f"{name} are among the leads": F.col(name).between(0, F.col(leads_column))
        for name in df.columns
        if name.startswith("conversions")
        and (leads_column := name.replace("conversions", "leads")) in df.columns
    }
    if "cost_withheld" in df.columns:
        is_cost_shown = (F.col("grain") == PRODUCT) & (F.col("spend_text") != NO_VALUE)
        checks["withheld cost is a footnoted dash"] = ~(
            F.col("cost_withheld") & (is_cost_shown | F.col("footnote").isNull())
        )
    return checks


def _build_brand_variants(
    spark: SparkSession, data: DatasetLike, countries: Sequence[str], rules: Rules
) -> DataFrame:
    leads = with_country(read_country_leads(spark, data, countries, rules), countries)
    spend = read_country_spend(spark, data, countries).withColumnRenamed(
        "spend_key", "country"
    )
    return find_brand_variants(leads, spend, ["country"], rules=rules)


def _warn_of_unlisted_brands(variants: DataFrame) -> None:
    if top_variants := variants.orderBy(F.desc("leads"), "country", "theme").take(
        MAX_VARIANTS_IN_WARNING
    ):
        names = ", ".join(f"{row.theme!r} in {row.country}" for row in top_variants)
        log.warning(
            "unlisted brand spellings count as non-brand, such as %s; %s has them all",
            names,
            BRAND_VARIANTS,
        )


def _build_contents(
    parts: Mapping[str, DataFrame], countries: Sequence[str]
) -> DataFrame:
    def select_control_columns(part: str, df: DataFrame) -> DataFrame:
        measures = (name for name in _CONTROL_TOTALS if name in df.columns)
        return df.select(
            "country",
            F.lit(part).alias("part_name"),
            F.lit(True).alias("is_row"),
            *measures,
        )

    key_grid = build_grid(
        parts[DEEP_DIVE].sparkSession, country=countries, part_name=list(parts)
    )
    grouped = union_all(
        key_grid, *(select_control_columns(*item) for item in parts.items())
    ).groupBy("country", "part_name")
    totals = (total(measure).alias(name) for measure, name in _CONTROL_TOTALS.items())
    return grouped.agg(F.count("is_row").alias("row_count"), *totals)


def _build_chapters(rules: Rules) -> list[Chapter]:
    """Define the report chapters. USD spend comes only from the efficiency tables, as both passes hold it unadjusted."""
    funnel_measures = ["leads", "conversions"]
    paid_keys = ["channel", "brand_flag"]
    segment_keys = ["engine", "brand_flag"]
    cost_measures = ["credited_leads", "spend_text", "cpl_text"]
    conversion_measures = ["crm_leads", "conversions", "conversion_pct"]
    ad_measures = ["impressions", "ad_clicks", "spend_inr", "cpc_inr", "ctr_pct"]
    period_measures = [
        f"{measure}_{period.suffix}"
        for measure in funnel_measures
        for period in rules.periods
    ]

    def build_efficiency_chapter(
        title: str, grain: str, labels: Sequence[str], measures: Sequence[str]
    ) -> Chapter:
        return Chapter(
            title,
            EFFICIENCY,
            [*labels, "period"],
            measures,
            f"grain = '{grain}'",
            marked="spend_text",
        )

    def build_deep_dive_chapter(title: str, section: str, *labels: str) -> Chapter:
        return Chapter(
            title,
            DEEP_DIVE,
            [*labels, "period"],
            funnel_measures,
            f"section = '{section}'",
        )

    def build_trend_chapter(
        title: str, section: str, measures: Sequence[str]
    ) -> Chapter:
        return Chapter(
            title, TRENDS, ["item", "report_month"], measures, f"section = '{section}'"
        )

    return [
        build_efficiency_chapter(
            "Paid search", TOTAL, segment_keys, [*cost_measures, *conversion_measures]
        ),
        build_efficiency_chapter(
            "Cost by product", PRODUCT, [*segment_keys, "product"], cost_measures
        ),
        build_deep_dive_chapter("Paid funnel", "paid", *paid_keys),
        build_deep_dive_chapter(
            "Paid funnel by product", "paid_product", *paid_keys, "item"
        ),
        build_deep_dive_chapter("Channels by first source", "first_source", "channel"),
        build_deep_dive_chapter(
            "Channels by traffic group", "traffic_group", "channel"
        ),
        build_deep_dive_chapter("Local and global organic pages", "locality", "item"),
        build_trend_chapter("Ad performance by month", "ads", ad_measures),
        build_trend_chapter("Non-brand funnel by month", "funnel", funnel_measures),
        build_trend_chapter("Credited leads by month", "product_spend", ["leads"]),
        Chapter(
            "Top organic pages",
            PAGES,
            ["page_rank", "url_path", "page_type"],
            period_measures,
        ),
        Chapter(
            "Channel spellings", CHANNELS, ["channel_rank", "first_source"], ["leads"]
        ),
        Chapter(
            "Largest paid themes",
            THEMES,
            ["theme_rank", "engine", "theme"],
            funnel_measures,
        ),
        Chapter(
            "Unlisted brand spellings",
            BRAND_VARIANTS,
            ["theme", "listed_as"],
            ["leads", "spend_rows"],
        ),
    ]
