"""Tests that each cohort horizon closes exactly once when its timer expires and that late data emits corrections."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from funnelwright import Rules
from funnelwright.streaming.closings import CohortClosings
from tests.support.results import rows
from tests.support.tables import lead, write_rows

JAN = date(2025, 1, 1)
RULES = Rules(horizons=(30, 60))


class FailOnceSink(CohortClosings):
    """Stops after storing the first announcement, before the checkpoint knows of it."""

    def store(self, batch_df, batch_id):
        super().store(batch_df, batch_id)
        if not self.journal().isEmpty():
            raise OSError("stopped before the checkpoint")


def test_timers_close_each_horizon_once_and_late_rows_emit_corrections(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        }
    )
    input_dir, seen_entries = tmp_path / "feed", []

    def run_stream(*leads, stream_cls=CohortClosings):
        """Write any given leads to the input directory, restart the stream and return the new journal entries."""
        if leads:
            write_rows(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet", "leads", leads
            )
        stream_cls(spark, tmp_path, RULES).start(str(input_dir)).awaitTermination()
        journal_df = CohortClosings(spark, tmp_path, RULES).journal()
        entries = rows(
            journal_df,
            "batch_id",
            "sales_region",
            "horizon_days",
            "entry",
            "leads",
            "conversions",
        )
        new_entries, seen_entries[:] = entries[len(seen_entries) :], entries
        return [entry[1:] for entry in new_entries]

    assert (
        run_stream(lead("ann", JAN, lag=5), lead("bo", JAN), lead("cy", "2025-03-02"))
        == []
    )
    with pytest.raises(StreamingQueryException, match="stopped before the checkpoint"):
        run_stream(lead("di", "2025-03-03"), stream_cls=FailOnceSink)
    assert run_stream() == [("Europe", 30, "closed", 2, 1)]

    backdated_fields = {"loaded_at": datetime(2025, 1, 2)}
    late_leads = [
        lead("ann", JAN, 1),
        lead("bo", JAN, 45),
        lead("ed", JAN, 30),
        lead("fay", JAN, sales_region=None),
    ]
    new_entries = run_stream(*(row | backdated_fields for row in late_leads))
    assert new_entries == [
        (None, 30, "closed", 1, 0),
        ("Europe", 30, "correction", 1, 1),
    ]
    assert run_stream(*late_leads, lead("gus", "2025-04-02")) == [
        (None, 60, "closed", 1, 0),
        ("Europe", 60, "closed", 3, 3),
    ]
    totals_df = (
        CohortClosings(spark, tmp_path, RULES)
        .result()
        .filter("sales_region = 'Europe'")
    )
    assert rows(totals_df, "closes_on", "leads", "conversions") == [
        (date(2025, 3, 3), 3, 2),
        (date(2025, 4, 2), 3, 3),
    ]
