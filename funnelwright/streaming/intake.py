"""Streaming ingestion of CRM deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import is_true
from funnelwright.functions.predicates import is_qualified
from funnelwright.functions.text import is_blank
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike
from funnelwright.sources.schemas import SCHEMAS
from funnelwright.sources.workspace import OutputPath
from funnelwright.streaming.batch_log import BatchLog
from funnelwright.streaming.job import StreamJob

ACCEPTED, QUARANTINE = "accepted", "quarantine"

_DELIVERY_KEYS = ["lead_id", "loaded_at"]


class LeadIngestion(StreamJob):
    """Deduplicates deliveries and stores their raw columns, accepting valid rows and quarantining the rest.

    Duplicates can arrive at any time, so streaming deduplication state would grow without bound. Each batch
    is instead anti-joined against the stored deliveries within its own ``loaded_at`` range, which lets
    Spark skip the rest using Parquet statistics.
    """

    name = "lead_intake"
    table = "leads"
    columns = SCHEMAS["leads"].names

    def __init__(
        self, spark: SparkSession, out: OutputPath = None, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, out, rules)
        self._deliveries = self.maintained(
            BatchLog(spark, f"{self.folder}/deliveries", F.col("destination"))
        )

    def transform(self, df: DataFrame) -> DataFrame:
        quarantine_reason = F.when(
            F.col("created_date").isNull(), "no_created_date"
        ).when(is_blank("email"), "no_email")
        status_columns = {
            "is_qualified": is_true(is_qualified(self.rules)),
            "outcome": F.coalesce(quarantine_reason, F.lit(ACCEPTED)),
            "destination": F.when(quarantine_reason.isNull(), ACCEPTED).otherwise(
                QUARANTINE
            ),
        }
        return df.withColumns(status_columns).select(
            *self.columns, "created_date", *status_columns
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.dropDuplicates(_DELIVERY_KEYS)
        if batch_id > 0:
            loaded_at_bounds = batch_df.agg(
                F.min("loaded_at").cast("string"), F.max("loaded_at").cast("string")
            ).first()
            in_range = F.col("loaded_at").between(
                *(F.lit(bound).cast("timestamp_ntz") for bound in loaded_at_bounds)
            )
            existing_df = self._deliveries.before(batch_id).filter(in_range)
            new_df = new_df.join(
                existing_df.select(*_DELIVERY_KEYS), _DELIVERY_KEYS, "left_anti"
            )
        self._deliveries.log(new_df.select(batch_df.columns), batch_id, rebalance=False)

    def accepted(self) -> DataFrame:
        return self._deliveries.read([ACCEPTED])

    def quarantined(self) -> DataFrame:
        """Return the quarantined deliveries, with the reason in ``outcome``."""
        return self._deliveries.read([QUARANTINE])

    def result(self) -> DataFrame:
        return self._deliveries.read().select(
            *_DELIVERY_KEYS, "outcome", "created_date", "is_qualified"
        )


def stream_lead_intake(
    spark: SparkSession,
    data: DatasetLike,
    *,
    feed: str | None = None,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest CRM deliveries, storing each exactly once as accepted or quarantined.

    Returns every delivery with its ``outcome``: ``accepted``, ``no_created_date`` or ``no_email``.
    """
    return LeadIngestion(spark, out, rules).catch_up(data, feed)
