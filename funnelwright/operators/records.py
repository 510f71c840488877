"""Deduplicate repeated and corrected versions of CRM records to their current state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_rows(
    leads: DataFrame, columns: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Return ``lead_id`` and the given columns from each record's latest version, if that version satisfies ``where``.

    The latest version is selected before filtering, so a record later marked as junk does not fall back to
    an older version. Only the predicate's result is shuffled, not the columns it reads.
    """
    condition = F.lit(True) if where is None else where
    payload = F.when(condition, F.struct(*columns))
    grouped = leads.select("lead_id", "loaded_at", payload.alias("_row")).groupBy(
        "lead_id"
    )
    latest = grouped.agg(F.max_by("_row", "loaded_at").alias("_row"))
    return latest.filter(F.col("_row").isNotNull()).select("lead_id", "_row.*")


def get_current_records(versions: DataFrame, agreeing: Sequence[str] = ()) -> DataFrame:
    """Return all columns of each record's latest version, plus its earliest load time as ``first_loaded_at``.

    The operation is idempotent and order-independent, so its result can be fed back in with further versions.
    ``agreeing`` lists columns that are constant across a record's versions. Input already partitioned by those
    columns and ``lead_id`` is not shuffled again.
    """
    has_first_loaded_at = "first_loaded_at" in versions.columns
    first_seen = (
        F.least("first_loaded_at", "loaded_at")
        if has_first_loaded_at
        else F.col("loaded_at")
    )
    payload_cols = [
        name for name in versions.columns if name not in ("lead_id", "first_loaded_at")
    ]
    latest = versions.groupBy(*agreeing, "lead_id").agg(
        F.max_by(F.struct(*payload_cols), "loaded_at").alias("_row"),
        F.min(first_seen).alias("first_loaded_at"),
    )
    return latest.select("lead_id", "_row.*", "first_loaded_at")
