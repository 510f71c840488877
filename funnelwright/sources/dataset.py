"""Locate input tables and read them as schema-validated, typed DataFrames."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from os import PathLike, fspath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.dates import (
    parse_crm_date,
    parse_month_prefix,
    truncate_to_month,
)
from funnelwright.sources.schemas import SCHEMAS, conform_to_schema

# Columns added by the load jobs. A table that already has them is not parsed again, and filters on
# its month column benefit from partition pruning.
PARSED_COLUMNS = {
    "leads": {
        "created_date": "date",
        "created_month": "date",
        "converted_date": "date",
    },
    "spend": {"source_name": "string", "spend_month": "date"},
}


@dataclass(frozen=True)
class Dataset:
    """The location of a company's marketing tables.

    A table is read from ``<folder>/<table>.<file_format>`` unless ``tables`` maps it to a catalog name or a
    DataFrame. Per table, ``columns`` maps source column names to declared names, and ``computed`` gives a
    SQL expression for each declared column that is missing from the source or needs converting.
    """

    folder: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, str | DataFrame] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    computed: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def path(self, table: str) -> str | None:
        """Return the table's file or directory path, or None if it is not read from ``folder``."""
        if table in self.tables or self.folder is None:
            return None
        return f"{self.folder}/{table}.{self.file_format}"

    def with_table(self, table: str, df: DataFrame) -> "Dataset":
        """Return a copy with one table replaced by ``df``, which must already have the declared columns."""
        return replace(
            self,
            tables={**self.tables, table: df},
            columns={**self.columns, table: {}},
            computed={**self.computed, table: {}},
        )

    def files(self, spark: SparkSession, table: str) -> dict[str, str] | None:
        """Map each non-empty data file to its size and modification time, or return None if the table has no path."""
        if self.path(table) is None:
            return None
        fingerprint = F.concat_ws(
            " ",
            "_metadata.file_size",
            F.unix_micros("_metadata.file_modification_time"),
        )
        return dict(
            self.source(spark, table)
            .select("_metadata.file_path", fingerprint)
            .distinct()
            .collect()
        )

    def open(
        self, spark: SparkSession, table: str, file_paths: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``file_paths``, and conform it to its declared schema."""
        df = self.source(spark, table)
        if file_paths is not None:
            df = df.filter(F.col("_metadata.file_path").isin(*file_paths))
        return self.conformed(df, table)

    def conformed(self, df: DataFrame, table: str) -> DataFrame:
        """Convert raw rows from ``source`` to the table's declared column names and types."""
        if table in self.columns:
            df = df.withColumnsRenamed(dict(self.columns[table]))
        if table in self.computed:
            df = df.withColumns(
                {name: F.expr(sql) for name, sql in self.computed[table].items()}
            )
        return conform_to_schema(
            df, table, from_text=self.file_format == "csv" and table not in self.tables
        )

    def source(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the raw table, without renaming or casting columns."""
        if table in self.tables:
            name_or_df = self.tables[table]
            return (
                spark.table(name_or_df) if isinstance(name_or_df, str) else name_or_df
            )
        if self.folder is None:
            raise ValueError(
                f"the dataset has neither a folder nor an entry for table {table}"
            )
        options = (
            {"header": "true", **self.options}
            if self.file_format == "csv"
            else self.options
        )
        return (
            spark.read.format(self.file_format)
            .options(**options)
            .load(self.path(table))
        )


DatasetLike = Dataset | str | PathLike


def as_dataset(data: DatasetLike) -> Dataset:
    """Coerce ``data`` to a Dataset, treating a path as a directory of Parquet tables."""
    return data if isinstance(data, Dataset) else Dataset(fspath(data))


def read_table(
    spark: SparkSession, data: DatasetLike, table: str, dated: bool = True
) -> DataFrame:
    """Read an input table, validate it against its declared schema and apply ``with_derived_columns``."""
    return with_derived_columns(as_dataset(data).open(spark, table), table, dated)


def with_derived_columns(
    df: DataFrame, table: str, dated: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the declared and ``keep`` columns of a conformed batch or streaming table, and add derived columns.

    Leads get ``created_date``, ``created_month`` and ``converted_date``; spend gets ``source_name`` and
    ``spend_month``; daily statistics get ``stat_month``. Unparseable values become null. Pass ``dated=False``
    to skip date parsing when the dates are not needed.
    """
    base_columns = [*SCHEMAS[table].names, *keep]
    parsed_types = PARSED_COLUMNS.get(table, {})
    if parsed_types and parsed_types.items() <= dict(df.dtypes).items():
        return df.select(*base_columns, *parsed_types)
    if len(df.columns) > len(base_columns):
        df = df.select(*base_columns)
    if table == "spend":
        df = df.withColumn(
            "source_name", F.coalesce("source_medium", "source_medium_alt")
        )
    return _with_dates(df, table) if dated else df


def _with_dates(df: DataFrame, table: str) -> DataFrame:
    if table == "leads":
        leads_df = _with_computed_once(
            df, "created_date", parse_crm_date("created_raw")
        )
        return leads_df.withColumns(
            {
                "created_month": truncate_to_month("created_date"),
                "converted_date": parse_crm_date("converted_raw"),
            }
        )
    if table == "spend":
        return _with_computed_once(df, "spend_month", parse_month_prefix("date_raw"))
    if table in ("ad_stats", "keyword_stats"):
        return df.withColumn("stat_month", truncate_to_month("stat_date"))
    return df


def _with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Spark inlines a plain column's expression into every filter that references it, so filtering on three
    periods would parse each date seven times. A single-element explode is not inlined, and filters on the
    other columns are still pushed down to the scan.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
