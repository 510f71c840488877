"""Parse CSV and JSON exports record by record, so that a malformed record does not affect any other.

Spark's CSV reader supports multiline fields only by reading each file in a single task, and an unmatched quote then
corrupts the following records. This module reads files as lines, in any number of splits, and then merges the lines of
each valid multiline record. As long as multiline records are rare, no other lines are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.functions.columns import is_true, alias_columns
from funnelwright.operators.joins import join_dimension
from funnelwright.operators.reshape import explode_axes
from funnelwright.sources.workspace import materialize

FORMATS = ("csv", "json")

# RFC 4180 grammar: the content of a quoted field, and a complete quoted or unquoted field.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'

# The first line of a multiline record ends inside a quoted field, and the last line starts inside one.
_OPEN_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_CLOSE_QUOTE_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z'

_SPLIT_KEYS = ["source_file", "split"]
_LINE_KEYS = ["source_file", "line_number"]
_SPAN_KEYS = ["source_file", "first", "last"]


def list_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively as ``source_file``, ``file_bytes`` and ``changed_at``, without opening them."""
    metadata_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True
    ).select("_metadata.*")
    return metadata_df.selectExpr(
        "file_path AS source_file",
        "file_size AS file_bytes",
        "unix_micros(file_modification_time) AS changed_at",
    )


def read_numbered_lines(
    spark: SparkSession,
    folder: str,
    files: DataFrame,
    file_format: str,
    names: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Read the ``text`` and 1-based ``line_number`` of each line in ``files``, a subset of ``list_export_files``.

    CSV lines are materialized with a ``may_be_landmark`` flag, so filtering on it skips pages with no flagged lines.
    The second DataFrame holds each file's line count in ``lines``, a by-product of the numbering.
    """
    min_modified_at = F.timestamp_micros(
        F.lit(files.agg(F.min("changed_at")).first()[0]).cast("long")
    )
    # Filtering on modification time prunes older files without opening them.
    recent_lines = spark.read.text(
        folder, lineSep="\n", recursiveFileLookup=True
    ).filter(F.col("_metadata.file_modification_time") >= min_modified_at)
    split_exprs = [
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS split",
    ]
    indexed_lines = recent_lines.selectExpr(
        *split_exprs, "monotonically_increasing_id() AS serial", "value AS text"
    )
    selected_lines = join_dimension(
        indexed_lines, files.select("source_file"), "source_file", "left_semi"
    )
    flags = (
        {"may_be_landmark": _is_boundary_candidate(F.col("text"), names)}
        if file_format == "csv"
        else {}
    )
    lines = materialize(selected_lines.withColumns(flags), "lines")

    splits = lines.groupBy(_SPLIT_KEYS).agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    offset = F.sum("size").over(
        Window.partitionBy("source_file").orderBy("split")
    ) - F.col("last")
    splits = materialize(
        splits.select(*_SPLIT_KEYS, "size", offset.alias("offset")), "splits"
    )
    joined_df = join_dimension(lines, splits.drop("size"), _SPLIT_KEYS)
    numbered_lines = joined_df.select(
        "source_file",
        (F.col("serial") + F.col("offset")).alias("line_number"),
        "text",
        *flags,
    )
    return numbered_lines, splits.groupBy("source_file").agg(
        F.sum("size").alias("lines")
    )


def records(lines: DataFrame, file_format: str, names: Sequence[str]) -> DataFrame:
    """Parse numbered lines into entries, each with its starting ``line_number``, ``line_count`` and raw ``text``.

    Every line belongs to exactly one entry. ``is_record`` is false for blank lines and headers. ``fields`` holds the
    named fields as strings, and is null if the record is malformed or is not valid UTF-8.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"an export is one of {', '.join(FORMATS)}, not {file_format!r}"
        )
    entries = (
        _parse_csv_entries(lines, names)
        if file_format == "csv"
        else _parse_json_entries(lines, names)
    )
    is_record = F.col("text").rlike(r"\S") & ~F.col("is_header")
    fields = F.when(F.is_valid_utf8("text"), F.col("fields"))
    return entries.select(
        *_LINE_KEYS,
        "line_count",
        "text",
        is_record.alias("is_record"),
        fields.alias("fields"),
    )


def _parse_json_entries(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse one JSON object per line, with missing keys as null. Wrapping it in an array detects trailing content."""
    parsed = F.try_parse_json(F.concat(F.lit("["), "text", F.lit("]")))
    objects = F.try_variant_get(parsed, "$", "array<map<string,string>>")
    is_valid = (F.size("objects") == 1) & F.get("objects", 0).isNotNull()
    fields = F.struct(
        *alias_columns({name: F.get("objects", 0)[name] for name in names})
    )
    return lines.withColumn("objects", objects).withColumns(
        {
            "line_count": F.lit(1).cast("long"),
            "is_header": F.lit(False),
            "fields": F.when(is_valid, fields),
        }
    )


def _parse_csv_entries(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse CSV using each file's header order, or that of ``names`` if absent. Only unquoted empty fields are null."""
    width, cells = F.col("width"), F.col("cells")
    boundary_lines = materialize(
        _find_boundary_lines(lines.filter("may_be_landmark")), "landmarks"
    )
    headers = materialize(_parse_headers(boundary_lines, names), "headers")
    merged_df = _merge_multiline_records(
        lines.drop("may_be_landmark"), boundary_lines, len(names)
    )
    tokenized_df = join_dimension(
        merged_df, headers, "source_file", "left"
    ).withColumns(
        {
            "is_header": width.isNotNull() & (F.col("line_number") == 1),
            "cells": _split_fields(F.col("text")),
        }
    )
    is_valid = (F.size(cells) == F.coalesce(width, F.lit(len(names)))) & ~is_true(
        F.col("lacks_column")
    )
    positions = {
        name: F.coalesce(F.get("places", index), F.lit(index))
        for index, name in enumerate(names)
    }
    fields = {
        name: _unquote(F.get(cells, position)) for name, position in positions.items()
    }
    return tokenized_df.withColumn(
        "fields", F.when(is_valid, F.struct(*alias_columns(fields)))
    )


def _has_odd_quotes(text: Column) -> Column:
    return F.regexp_count(text, F.lit('"')) % 2 == 1


def _is_boundary_candidate(text: Column, names: Sequence[str]) -> Column:
    """Check whether a line has an odd number of quotes or, like every header, contains most of the column names."""
    name_match_count = sum(F.lower(text).contains(name).cast("int") for name in names)
    return (2 * name_match_count > len(names)) | _has_odd_quotes(text)


def _find_boundary_lines(lines: DataFrame) -> DataFrame:
    """Find candidate headers (line 1) and multiline record boundaries (lines with an odd quote count) in one pass.

    Line 1 has its normalized fields in ``titles``. ``first`` and ``last`` mark lines that could start or end a record.
    """
    text = F.col("text")
    line_number = F.col("line_number")
    has_odd_quotes = _has_odd_quotes(text)
    header_names = F.transform(
        _split_fields(text), lambda cell: F.lower(F.trim(_unquote(cell)))
    )
    bounds = {
        "first": F.when(text.rlike(_OPEN_QUOTE_PATTERN), line_number),
        "last": F.when(text.rlike(_CLOSE_QUOTE_PATTERN), line_number),
    }
    boundary_columns = {
        "titles": F.when(line_number == 1, header_names),
        "is_odd": has_odd_quotes,
        **bounds,
    }
    return lines.filter((line_number == 1) | has_odd_quotes).select(
        *_LINE_KEYS, *alias_columns(boundary_columns)
    )


def _parse_headers(landmarks: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each header's column count (``width``), positions of ``names`` (``places``) and ``lacks_column`` flag."""
    expected_names = F.lit(list(names))
    header_names = F.col("titles")
    layout = {
        "width": F.size(header_names),
        "places": F.transform(
            expected_names,
            lambda name: (F.array_position(header_names, name) - 1).cast("int"),
        ),
        "lacks_column": F.size(F.array_except(expected_names, header_names)) > 0,
    }
    headers = landmarks.filter(
        2 * F.size(F.array_intersect(header_names, expected_names)) > len(names)
    )
    return headers.select("source_file", *alias_columns(layout))


def _merge_multiline_records(
    lines: DataFrame, landmarks: DataFrame, width: int
) -> DataFrame:
    """Concatenate the lines of each record that has line breaks in its fields."""
    text = F.col("text")
    line_number = F.col("line_number")
    unmerged_df = lines.withColumn("line_count", F.lit(1).cast("long"))
    if landmarks.filter(F.col("first").isNotNull()).isEmpty():
        return unmerged_df
    exploded_spans = materialize(
        explode_axes(
            _find_quoted_spans(landmarks), line_number=F.sequence("first", "last")
        ),
        "spans",
    )
    span_lines = materialize(
        join_dimension(lines, exploded_spans, _LINE_KEYS), "spanned-lines"
    )
    record_lines = materialize(
        span_lines.join(
            _filter_record_spans(span_lines, width), _SPAN_KEYS, "left_semi"
        ),
        "record-lines",
    )
    merged_text = F.array_join(
        F.array_sort(F.collect_list(F.struct(line_number, text)))["text"], "\n"
    )
    grouped_lines = record_lines.groupBy(
        "source_file", F.col("first").alias("line_number")
    )
    single_line_df = join_dimension(
        unmerged_df, record_lines.select(_LINE_KEYS), _LINE_KEYS, "left_anti"
    )
    return single_line_df.unionByName(
        grouped_lines.agg(merged_text.alias("text"), F.count("*").alias("line_count"))
    )


def _find_quoted_spans(landmarks: DataFrame) -> DataFrame:
    """Pair consecutive lines with an odd quote count that could be a record's ``first`` and ``last`` lines."""
    span_end = F.lead("last").over(
        Window.partitionBy("source_file").orderBy("line_number")
    )
    return (
        landmarks.filter("is_odd")
        .select("source_file", "first", span_end.alias("last"))
        .dropna()
    )


def _filter_record_spans(span_lines: DataFrame, width: int) -> DataFrame:
    """Keep spans that form one record, validating per line to avoid collecting the text between two stray quotes.

    Every line must parse as CSV fields. A span that has too few fields and encloses a complete record is treated as two
    malformed records. A line can both end one span and start the next; in such a chain, every other span is kept.
    """
    text = F.col("text")
    line_number = F.col("line_number")
    starts_in_quotes = line_number > F.col("first")
    ends_in_quotes = line_number < F.col("last")
    field_count = F.array_size(
        _split_fields(
            F.concat_ws(
                "", F.when(starts_in_quotes, '"'), text, F.when(ends_in_quotes, '"')
            )
        )
    )
    encloses_record = F.bool_or(
        is_true(
            starts_in_quotes
            & ends_in_quotes
            & (F.array_size(_split_fields(text)) >= width)
        )
    )
    is_record = (F.count(field_count) == F.count("*")) & (
        ~encloses_record | (F.sum(field_count - 1) + 1 >= width)
    )
    valid_spans = (
        span_lines.groupBy(_SPAN_KEYS)
        .agg(is_record.alias("is_record"))
        .filter("is_record")
    )

    file_window = Window.partitionBy("source_file").orderBy("first")
    position = F.row_number().over(file_window)
    overlaps_previous = is_true(F.lag("last").over(file_window) == F.col("first"))
    chained_spans = valid_spans.withColumns(
        {"place": position, "start": F.when(~overlaps_previous, position)}
    )
    return chained_spans.withColumn("start", F.max("start").over(file_window)).filter(
        "(place - start) % 2 = 0"
    )


def _split_fields(record: Column) -> Column:
    """Split a CSV record into raw fields, keeping their quotes. Return null if the quoting is invalid."""
    terminated = F.concat(F.regexp_replace(record, r"\r\z", ""), F.lit(","))
    return F.when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN},)++\z"),
        F.regexp_extract_all(terminated, F.lit(rf"\G({_FIELD_PATTERN}),")),
    )


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unescaped).when(cell != "", cell)
