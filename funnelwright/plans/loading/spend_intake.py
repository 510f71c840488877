"""Spend ingestion from text exports: load valid records, quarantine invalid ones and reconcile the counts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import any_of, is_true
from funnelwright.functions.numbers import total
from funnelwright.operators.reshape import (
    full_outer_join,
    union_all,
    fill_nulls_with_zero,
)
from funnelwright.sources.dataset import DatasetLike, as_dataset, with_derived_columns
from funnelwright.sources.schemas import SCHEMAS
from funnelwright.sources.text_records import (
    FORMATS,
    list_export_files,
    read_numbered_lines,
    records,
)
from funnelwright.sources.versioned_table import VersionedTable
from funnelwright.sources.workspace import (
    OutputPath,
    run_concurrently,
    materialize,
    resolve_output_folder,
    releasing,
)
from funnelwright.streaming.batch_log import BatchLog

log = logging.getLogger(__name__)

LOADED = "loaded"
BROKEN_RECORD = "broken_record"
BAD_AMOUNT = "bad_amount"

_SPEND_SCHEMA = SCHEMAS["spend"]
_AMOUNT_COLUMNS = ("credited_leads", "cost_usd")
_LINEAGE_COLUMNS = ("file_format", "source_file", "line_number")


class ReconciliationError(RuntimeError):
    """Raised when the number of records written for an export does not match the number read."""


class SpendIngestion:
    """Manages the ``loaded``, ``quarantine`` and ``receipts`` tables under ``spend_intake`` in a job's output folder.

    A batch's file list is committed before any of its records are written, and writes to each table are idempotent
    per batch. After a failure, the next run therefore completes the same batch first, even if new files have arrived.
    Concurrent loads are not supported.
    """

    def __init__(self, spark: SparkSession, out: OutputPath = None) -> None:
        folder = f"{resolve_output_folder(spark, out)}/spend_intake"
        self._spark = spark
        self._claims = VersionedTable(spark, f"{folder}/claimed_files")
        self.loaded = BatchLog(spark, f"{folder}/loaded", "spend_month")
        self.quarantine = BatchLog(spark, f"{folder}/quarantine")
        self.receipts = BatchLog(spark, f"{folder}/receipts")

    @releasing
    def load(self, exports: str, file_format: str) -> None:
        """Ingest the new files in a folder and its subfolders. Files are identified by path."""
        if file_format not in FORMATS:
            raise ValueError(
                f"an export is one of {', '.join(FORMATS)}, not {file_format!r}"
            )
        self._complete_batch()
        new_files = materialize(self._new_files(exports), "files")
        if not (self._claims.exists() and new_files.isEmpty()):
            batch = {
                "id": (self.receipts.progress() or 0) + 1,
                "exports": exports,
                "format": file_format,
            }
            self._claims.append(
                new_files.withColumn("batch_id", F.lit(batch["id"])), progress=batch
            )
            self._complete_batch()

    def outcomes(self) -> DataFrame:
        """Return each record's ``file_format`` and ``outcome``, plus the spend columns for loaded records."""
        invalid = self.quarantine.read().select(
            "file_format", F.col("reason").alias("outcome")
        )
        valid = self.loaded.read().select(
            "file_format", F.lit(LOADED).alias("outcome"), *_SPEND_SCHEMA.names
        )
        return union_all(valid, invalid)

    def _new_files(self, exports: str) -> DataFrame:
        files = list_export_files(self._spark, exports)
        if not self._claims.exists():
            return files
        claimed_files = self._claims.read().select(
            "source_file", F.col("file_bytes").alias("loaded_bytes")
        )
        joined = materialize(files.join(claimed_files, "source_file", "left"), "files")
        if changed_file := joined.filter(
            F.col("file_bytes") != F.col("loaded_bytes")
        ).first():
            raise ValueError(
                f"{changed_file.source_file} has changed since it was loaded; send corrections as a new file"
            )
        return joined.filter(F.col("loaded_bytes").isNull()).select(files.columns)

    def _complete_batch(self) -> None:
        batch = self._claims.progress()
        if batch is None or batch["id"] == self.receipts.progress():
            return
        in_batch = F.col("batch_id") == batch["id"]
        files = self._claims.read().filter(in_batch)
        lines, line_counts = read_numbered_lines(
            self._spark, batch["exports"], files, batch["format"], _SPEND_SCHEMA.names
        )
        entries = _judged(records(lines, batch["format"], _SPEND_SCHEMA.names))
        entries = materialize(
            entries.withColumn("file_format", F.lit(batch["format"])), "records"
        )
        # Most entries are valid single-line records. Quarantine and reconciliation need only the rest.
        is_irregular = ~F.col("outcome").eqNullSafe(LOADED) | (F.col("line_count") > 1)
        irregular_entries = materialize(
            entries.filter(is_irregular).drop(*_SPEND_SCHEMA.names), "unusual-records"
        )

        valid = entries.filter(F.col("outcome") == LOADED).select(
            *_SPEND_SCHEMA.names, *_LINEAGE_COLUMNS
        )
        invalid = irregular_entries.filter(F.col("outcome") != LOADED).selectExpr(
            *_LINEAGE_COLUMNS, "outcome AS reason", "raw_text"
        )
        run_concurrently(
            self._spark,
            lambda: self.loaded.log(
                with_derived_columns(valid, "spend", keep=_LINEAGE_COLUMNS), batch["id"]
            ),
            lambda: self.quarantine.log(invalid, batch["id"]),
        )
        written = {
            "loaded": self.loaded.read().filter(in_batch),
            "quarantined": self.quarantine.read().filter(in_batch),
        }
        self.receipts.log(
            _reconcile_files(line_counts, irregular_entries, written, batch["format"]),
            batch["id"],
        )


def _judged(entries: DataFrame) -> DataFrame:
    """Validate entries, adding ``outcome`` (null for non-records), typed fields and ``raw_text`` for invalid records."""
    fields = F.col("fields")
    typed_fields = {
        field.name: fields[field.name].try_cast(field.dataType)
        for field in _SPEND_SCHEMA
    }
    has_bad_amount = any_of(
        is_true((fields[name] != "") & typed_fields[name].isNull())
        for name in _AMOUNT_COLUMNS
    )
    outcome = (
        F.when(fields.isNull(), BROKEN_RECORD)
        .when(has_bad_amount, BAD_AMOUNT)
        .otherwise(LOADED)
    )
    validated = entries.withColumns(
        {"outcome": F.when(F.col("is_record"), outcome), **typed_fields}
    )
    raw_text = F.when(F.col("outcome") != LOADED, F.make_valid_utf8("text"))
    return validated.withColumn("raw_text", raw_text).drop("fields", "text")


def _reconcile_files(
    line_counts: DataFrame,
    irregular_entries: DataFrame,
    written: dict[str, DataFrame],
    file_format: str,
) -> DataFrame:
    """Return the record counts read and written per file. Raise if any line or record is unaccounted for.

    Each line counts as one record unless ``irregular_entries`` shows it is blank, a header or a continuation line.
    """
    other_line_counts = irregular_entries.groupBy("source_file").agg(
        (total("line_count") - F.count_if("is_record")).alias("other_lines")
    )
    written_counts = (
        df.groupBy("source_file").agg(F.count("*").alias(name))
        for name, df in written.items()
    )
    file_counts = full_outer_join(
        ["source_file"], line_counts, other_line_counts, *written_counts
    )
    file_counts = fill_nulls_with_zero(file_counts, ["lines", "other_lines", *written])
    records_read = (F.col("lines") - F.col("other_lines")).alias("records")
    receipts = file_counts.select(
        "source_file", F.lit(file_format).alias("file_format"), records_read, *written
    )
    receipts = materialize(receipts, "receipts")
    if mismatch := receipts.filter("records <> loaded + quarantined").first():
        raise ReconciliationError(
            f"the records of an export do not add up: {mismatch.asDict()}"
        )
    return receipts


def spend_export_intake(
    spark: SparkSession,
    data: DatasetLike,
    *,
    file_format: str = "csv",
    out: OutputPath = None,
) -> DataFrame:
    """Load the CSV or JSON spend exports in the ``data`` folder and quarantine invalid records.

    Each record is validated on its text alone. It is a ``broken_record`` if it is truncated or otherwise malformed, and
    a ``bad_amount`` if its cost or credited leads cannot be cast to the column's numeric type. Unparseable dates and
    nulls are allowed. Output goes to ``spend_intake`` under ``out``: valid records are partitioned by month with their
    text preserved, and invalid ones are stored with their reason, file, line number and raw text. Previously loaded
    files are skipped. Returns a receipt with the record counts of every file ingested so far.
    """
    if (exports := as_dataset(data).folder) is None:
        raise ValueError("name the folder that holds the exports")
    ingestion = SpendIngestion(spark, out)
    ingestion.load(exports, file_format)
    receipts = ingestion.receipts.read()
    if quarantined_count := receipts.agg(F.sum("quarantined")).first()[0]:
        log.warning(
            "%d damaged records are in %s", quarantined_count, ingestion.quarantine.path
        )
    return receipts
