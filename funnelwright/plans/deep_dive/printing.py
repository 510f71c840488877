"""Render a country's analysis as Markdown. Lines are built in Spark, so no table is collected to the driver."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField

from funnelwright.functions.labels import NO_VALUE
from funnelwright.operators.reshape import build_grid, union_all

FOOTNOTE_MARKS = "†‡§"


class Chapter(NamedTuple):
    """A document section that renders the ``part`` table, filtered by ``where`` and sorted by ``labels``.

    ``marked`` names the column whose cells get the marker for the row's ``footnote``.
    """

    title: str
    part: str
    labels: Sequence[str]
    figures: Sequence[str]
    where: str = "true"
    marked: str | None = None


def render_document_lines(
    spark: SparkSession,
    countries: Sequence[str],
    chapters: Sequence[Chapter],
    read_part: Callable[[str], DataFrame],
    footnotes: Sequence[str],
) -> DataFrame:
    """Return each ``country``'s document as one row per ``line``, with ``chapter`` and ``place`` as sort keys."""
    footnote_marks = dict(zip(footnotes, FOOTNOTE_MARKS))
    part_dfs = {
        part: read_part(part) for part in {chapter.part for chapter in chapters}
    }
    static_lines = [
        F.concat(F.lit("# Search marketing in "), "country"),
        *(F.lit(_render_heading(chapter)) for chapter in chapters),
        *(F.lit(f"\n{mark} {note}") for note, mark in footnote_marks.items()),
    ]
    outline_df = build_grid(spark, country=countries).select(
        "country", F.posexplode(F.array(*static_lines)).alias("chapter", "line")
    )
    table_dfs = (
        _render_table_rows(part_dfs[chapter.part], chapter, footnote_marks).withColumn(
            "chapter", F.lit(chapter_number)
        )
        for chapter_number, chapter in enumerate(chapters, start=1)
    )
    return union_all(outline_df, *table_dfs)


def _render_heading(chapter: Chapter) -> str:
    headers = [
        name.removesuffix("_text").replace("_", " ")
        for name in (*chapter.labels, *chapter.figures)
    ]
    delimiter_row = "| --- " * len(chapter.labels) + "| ---: " * len(chapter.figures)
    return f"\n## {chapter.title}\n\n| {' | '.join(headers)} |\n{delimiter_row}|"


def _render_table_rows(
    df: DataFrame, chapter: Chapter, footnote_marks: Mapping[str, str]
) -> DataFrame:
    null_placeholders = dict.fromkeys(chapter.labels, "(none)") | dict.fromkeys(
        chapter.figures, NO_VALUE
    )
    cells = {
        name: F.coalesce(_format_cell(df.schema[name]), F.lit(placeholder))
        for name, placeholder in null_placeholders.items()
    }
    if chapter.marked:
        mark_exprs = (
            F.when(F.col("footnote") == note, mark)
            for note, mark in footnote_marks.items()
        )
        cells[chapter.marked] = F.concat_ws(" ", cells[chapter.marked], *mark_exprs)
    line = F.concat(F.lit("| "), F.concat_ws(" | ", *cells.values()), F.lit(" |"))
    row_number = F.row_number().over(
        Window.partitionBy("country").orderBy(*chapter.labels)
    )
    return df.filter(chapter.where).select(
        "country", row_number.alias("place"), line.alias("line")
    )


def _format_cell(field: StructField) -> Column:
    """Format numbers with thousands separators, and escape text so data cannot break the table or inject markup."""
    if isinstance(field.dataType, (IntegralType, FractionalType)):
        return F.format_number(
            field.name, 0 if isinstance(field.dataType, IntegralType) else 2
        )
    single_line_text = F.regexp_replace(F.col(field.name).cast("string"), r"\R", " ")
    return F.regexp_replace(single_line_text, r"[\\|<\[*`]", r"\\$0")
