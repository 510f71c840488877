"""Incremental sessionization of enquiries that may arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import is_true
from funnelwright.functions.dates import format_month, truncate_to_month
from funnelwright.functions.numbers import coalesce_zero
from funnelwright.functions.predicates import is_converted
from funnelwright.operators.filters import qualified_leads, filter_not_null
from funnelwright.operators.joins import join_dimension
from funnelwright.operators.reshape import union_all
from funnelwright.operators.sessions import sessionize_enquiries, extend_sessions
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike
from funnelwright.sources.schemas import FUNNEL_COLUMNS
from funnelwright.sources.versioned_table import VersionedTable
from funnelwright.sources.workspace import OutputPath, cached
from funnelwright.streaming.batch_log import BatchLog
from funnelwright.streaming.job import StreamJob

GAP_DAYS = 30

# Sessions are partitioned by start month, so a lookup by date only reads nearby months. The few sessions longer than
# this go into separate partitions, keyed by end month.
SHORT_SESSION_DAYS = 60
_LONG_SESSION_PREFIX = "until-"

# Ranges of consecutive record ids are assigned round-robin to a fixed number of buckets. Ids increase over time, so a
# batch touches few buckets, and a late conversion adds only its own bucket.
IDS_PER_RUN = 1 << 20
RECORD_BUCKETS = 1024

_SESSION_KEYS = ["clean_email", "first_date"]

# The date range of a session's largest stored part, whose records are already counted.
_COUNTED_RANGE_COLUMNS = ["counted_from", "counted_until"]


class EnquirySessions(StreamJob):
    """Maintains one row per person and session, removing sessions superseded by later rows.

    Spark's session windows need a watermark, which would drop a late row that bridges two old sessions. Instead, each
    batch is merged with the stored sessions near its dates. A merged session reuses the record count of its largest
    part and adds the records missing from that part, so a shared email address's unbounded session is never recounted.
    """

    name = "enquiry_sessions"
    table = "leads"
    columns = (*FUNNEL_COLUMNS, "clean_email", "lead_id")

    def __init__(
        self,
        spark: SparkSession,
        out: OutputPath = None,
        rules: Rules = DEFAULT_RULES,
        gap_days: int = GAP_DAYS,
    ) -> None:
        super().__init__(spark, out, rules)
        self._gap_days = gap_days
        is_short = F.datediff("last_date", "first_date") <= SHORT_SESSION_DAYS
        partition_key = F.when(is_short, format_month("first_date")).otherwise(
            F.concat(F.lit(_LONG_SESSION_PREFIX), format_month("last_date"))
        )
        bucket = F.pmod(F.floor(F.col("lead_id") / IDS_PER_RUN), F.lit(RECORD_BUCKETS))
        self._sessions = self.maintained(
            VersionedTable(spark, f"{self.folder}/sessions", partition_key)
        )
        self._enquiries = self.maintained(
            BatchLog(spark, f"{self.folder}/enquiries", "created_date")
        )
        self._records = self.maintained(
            BatchLog(spark, f"{self.folder}/records", bucket)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        leads_df = filter_not_null(
            qualified_leads(df, self.rules), "created_date"
        ).filter(F.col("clean_email") != "")
        return leads_df.select(
            "clean_email",
            "lead_id",
            "created_date",
            is_converted(self.rules).alias("converted"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._sessions.progress() == batch_id:
            return
        with cached(batch_df.distinct()) as incoming_df:
            self._enquiries.log(incoming_df, batch_id)
            self._records.log(incoming_df, batch_id)
            if self._sessions.exists():
                self._merge(incoming_df, batch_id)
            else:
                self._sessions.replace(
                    sessionize_enquiries(incoming_df, self._gap_days), progress=batch_id
                )

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _merge(self, incoming_df: DataFrame, batch_id: int) -> None:
        earliest_start = F.date_sub("created_date", self._gap_days + SHORT_SESSION_DAYS)
        nearby_months = _get_spanned_months(
            incoming_df, earliest_start, F.date_add("created_date", self._gap_days)
        )
        long_session_partitions = {
            name
            for name in self._sessions.folders()
            if nearby_months and name >= _LONG_SESSION_PREFIX + min(nearby_months)
        }
        emails_df = incoming_df.select("clean_email").distinct()
        candidates_df = join_dimension(
            self._sessions.read(nearby_months | long_session_partitions),
            emails_df,
            "clean_email",
            "left_semi",
        )
        with cached(
            extend_sessions(candidates_df, incoming_df, self._gap_days)
        ) as merged_df:
            superseded_df = merged_df.select("clean_email", F.inline("parts"))
            affected_partitions = self._sessions.partitions_in(
                superseded_df.unionByName(merged_df, allowMissingColumns=True)
            )
            unchanged_df = join_dimension(
                self._sessions.read(affected_partitions),
                superseded_df.select(_SESSION_KEYS),
                _SESSION_KEYS,
                "left_anti",
            )
            with cached(
                _get_added_records(merged_df, incoming_df, self._enquiries, batch_id)
            ) as added_df:
                added_to_existing_df = added_df.filter(
                    F.col("counted_from").isNotNull()
                )
                history_df = self._records.before(
                    batch_id, self._records.partitions_in(added_to_existing_df)
                )
                sessions_df = _with_record_counts(merged_df, added_df, history_df)
                self._sessions.replace(
                    sessions_df,
                    affected_partitions,
                    progress=batch_id,
                    carried=unchanged_df,
                )


def _get_spanned_months(
    df: DataFrame, start_date: Column, end_date: Column
) -> set[str]:
    """Return the months overlapped by any row's date range. Distinct months are few, so collecting them is safe."""
    months = F.explode(
        F.sequence(
            truncate_to_month(start_date),
            truncate_to_month(end_date),
            F.expr("INTERVAL 1 MONTH"),
        )
    ).alias("month")
    return {
        month
        for (month,) in df.select(months)
        .distinct()
        .select(F.col("month").cast("string"))
        .collect()
    }


def _range_join(
    enquiries_df: DataFrame,
    ranges_df: DataFrame,
    join_keys: list[str],
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each enquiry to the rows of ``ranges_df`` that match on ``join_keys`` and cover its ``created_date``."""
    return join_dimension(enquiries_df, ranges_df, join_keys).filter(
        F.col("created_date").between(F.col(start_col), F.col(end_col))
    )


def _get_added_records(
    merged_df: DataFrame, incoming_df: DataFrame, enquiry_log: BatchLog, batch_id: int
) -> DataFrame:
    """Return each session's distinct records from new enquiries and smaller parts, with its largest part's dates."""
    smaller_parts_df = merged_df.select(F.inline(F.slice("parts", 2, F.size("parts"))))
    history_df = enquiry_log.before(
        batch_id,
        _get_spanned_months(smaller_parts_df, F.col("first_date"), F.col("last_date")),
    )
    enquiries_df = union_all(
        incoming_df.withColumn("is_new", F.lit(True)),
        history_df.withColumn("is_new", F.lit(False)),
    )

    largest_part = F.get("parts", 0)
    sessions_df = merged_df.withColumns(
        {
            "counted_from": largest_part["first_date"],
            "counted_until": largest_part["last_date"],
        }
    )
    sessions_df = sessions_df.select(
        *_SESSION_KEYS, "last_date", *_COUNTED_RANGE_COLUMNS
    )
    matched_df = _range_join(
        enquiries_df, sessions_df, ["clean_email"], "first_date", "last_date"
    )
    is_counted = ~F.col("is_new") & F.col("created_date").between(
        *map(F.col, _COUNTED_RANGE_COLUMNS)
    )
    return (
        matched_df.filter(~is_counted)
        .select(*_SESSION_KEYS, "lead_id", *_COUNTED_RANGE_COLUMNS)
        .distinct()
    )


def _with_record_counts(
    merged_df: DataFrame, added_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return the merged sessions with record counts: the largest part's count plus added records, minus the overlap.

    ``history_df`` must include the logged enquiries of every record that is added to a stored part.
    """
    duplicates_df = (
        _range_join(
            history_df, added_df, ["clean_email", "lead_id"], *_COUNTED_RANGE_COLUMNS
        )
        .select(*_SESSION_KEYS, "lead_id")
        .distinct()
    )
    partial_counts_df = union_all(
        merged_df.select(
            *_SESSION_KEYS,
            "last_date",
            F.get("parts", 0)["records"].alias("records"),
            "has_conversion",
        ),
        added_df.select(*_SESSION_KEYS, F.lit(1).alias("records")),
        duplicates_df.select(*_SESSION_KEYS, F.lit(-1).alias("records")),
    )
    return partial_counts_df.groupBy(_SESSION_KEYS).agg(
        F.max("last_date").alias("last_date"),
        coalesce_zero(F.sum("records")).alias("records"),
        is_true(F.bool_or("has_conversion")).alias("has_conversion"),
    )


def stream_enquiry_sessions(
    spark: SparkSession,
    data: DatasetLike,
    *,
    gap_days: int = GAP_DAYS,
    feed: str | None = None,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per person and enquiry session. An inactivity gap of more than ``gap_days`` starts a new session.

    Someone evaluating a product fills in many forms. Counting sessions instead of records counts that evaluation
    once.
    """
    return EnquirySessions(spark, out, rules, gap_days).catch_up(data, feed)
