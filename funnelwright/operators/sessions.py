"""Sessionize each person's enquiries by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.functions.columns import is_true
from funnelwright.functions.numbers import total
from funnelwright.operators.reshape import union_all


def sessionize_enquiries(enquiries: DataFrame, gap_days: int) -> DataFrame:
    """Return one row per person and session, where a gap of more than ``gap_days`` starts a new session.

    ``enquiries`` has ``clean_email``, ``lead_id``, ``created_date`` and ``converted``, and may contain duplicates. The
    result has each session's ``first_date``, ``last_date``, distinct ``records`` count and ``has_conversion``.

    Enquiries are pre-aggregated by day before the per-person window, so a shared email address does not cause skew.
    A record whose date was corrected carries its previous date, and is counted again only if that date falls
    outside the session.
    """
    # The set stays small: a record almost always has one date, and distinct dates bound it however often it is loaded.
    version = F.struct("created_date", is_true(F.col("converted")).alias("converted"))
    records = enquiries.groupBy("clean_email", "lead_id").agg(
        F.sort_array(F.collect_set(version)).alias("seen")
    )
    versions = records.select(
        "clean_email", "seen", F.posexplode("seen").alias("place", "sighting")
    ).select(
        "clean_email",
        "sighting.*",
        F.get("seen", F.col("place") - 1)["created_date"].alias("previous_date"),
    )
    daily_counts = versions.groupBy("clean_email", "created_date", "previous_date").agg(
        F.count("*").alias("records"), F.bool_or("converted").alias("converted")
    )

    person_window = Window.partitionBy("clean_email").orderBy("created_date")
    is_same_session = is_true(
        F.datediff("created_date", F.lag("created_date").over(person_window))
        <= gap_days
    )
    with_session_starts = daily_counts.withColumn(
        "opened_on", F.when(~is_same_session, F.col("created_date"))
    )
    sessionized = with_session_starts.withColumn(
        "first_date", F.max("opened_on").over(person_window)
    )
    return sessionized.groupBy("clean_email", "first_date").agg(
        F.max("created_date").alias("last_date"),
        total(
            "records", where=~is_true(F.col("previous_date") >= F.col("first_date"))
        ).alias("records"),
        F.bool_or("converted").alias("has_conversion"),
    )


def extend_sessions(
    sessions: DataFrame, enquiries: DataFrame, gap_days: int
) -> DataFrame:
    """Return the sessions that new enquiries create, extend or merge, without record counts.

    ``parts`` lists the existing ``sessions`` merged into each one, sorted by record count descending.
    """
    daily_enquiries = enquiries.groupBy(
        "clean_email", F.col("created_date").alias("first_date")
    ).agg(
        F.max("created_date").alias("last_date"),
        F.bool_or(is_true(F.col("converted"))).alias("has_conversion"),
    )
    person_window = Window.partitionBy("clean_email").orderBy("first_date")
    previous_end_date = F.max("last_date").over(
        person_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = is_true(F.datediff("first_date", previous_end_date) <= gap_days)
    intervals = union_all(sessions, daily_enquiries).withColumn(
        "opened_on", F.when(~is_same_session, F.col("first_date"))
    )

    is_new = F.col("records").isNull()
    existing_session = F.when(~is_new, F.struct("records", "first_date", "last_date"))
    merged = intervals.withColumn(
        "opened_on", F.max("opened_on").over(person_window)
    ).groupBy("clean_email", "opened_on")
    merged = merged.agg(
        F.max("last_date").alias("last_date"),
        F.bool_or("has_conversion").alias("has_conversion"),
        F.sort_array(F.collect_list(existing_session), asc=False).alias("parts"),
        F.bool_or(is_new).alias("is_touched"),
    )
    return (
        merged.filter("is_touched")
        .drop("is_touched")
        .withColumnRenamed("opened_on", "first_date")
    )
