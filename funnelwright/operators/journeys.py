"""Customer journeys across channels, from a person's first lead record to their first converted one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.functions.columns import is_true

_ORDER_COLUMNS = ("created_date", "lead_id")


def count_journey_transitions(records: DataFrame) -> DataFrame:
    """Count the channel-to-channel transitions in each person's journey.

    ``records`` has ``person``, ``created_date``, a unique ``lead_id``, ``channel`` and ``converted``. A
    journey ends at the first converted record, or at the last record if none converted. In the result,
    ``steps`` is the number of transitions by ``person`` from ``previous`` to ``channel``. ``starts`` flags the
    journey's first record, ``ends`` the row that includes its last, and ``converts`` a journey that converts.

    A shared email address can be a hot key with too many records to sort in one task. Records are therefore
    range-partitioned into evenly sized segments (the ``stretch`` column). Transitions are counted per segment,
    and only those counts are shuffled by person and merged. Most people fit in a single segment.
    """
    segmented = records.repartitionByRange("person", *_ORDER_COLUMNS).withColumn(
        "stretch", F.spark_partition_id()
    )
    return _merge_segments(_count_segment_transitions(segmented))


def _count_segment_transitions(records: DataFrame) -> DataFrame:
    segment_window = Window.partitionBy("person", "stretch").orderBy(*_ORDER_COLUMNS)
    preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    annotated = records.withColumns(
        {
            "previous": F.lag("channel").over(segment_window),
            "opens": F.lag("lead_id").over(segment_window).isNull(),
            "closes": F.lead("lead_id").over(segment_window).isNull()
            | is_true(F.col("converted")),
            "is_over": is_true(F.bool_or("converted").over(preceding_window)),
        }
    )
    return (
        annotated.filter(~F.col("is_over"))
        .groupBy("person", "stretch", "opens", "previous", "channel")
        .agg(
            F.count("*").alias("steps"),
            F.bool_or("closes").alias("closes"),
            is_true(F.bool_or("converted")).alias("converted"),
        )
    )


def _merge_segments(transitions: DataFrame) -> DataFrame:
    person_window = Window.partitionBy("person")
    preceding_window = person_window.orderBy("stretch").rangeBetween(
        Window.unboundedPreceding, -1
    )
    segment = F.col("stretch")
    is_segment_start = F.col("opens")
    is_segment_end = F.col("closes")
    annotated = transitions.withColumns(
        {
            "handed_over": F.max(
                F.when(is_segment_end, F.struct("stretch", "channel"))
            ).over(preceding_window),
            "converting_stretch": F.min(F.when(F.col("converted"), segment)).over(
                person_window
            ),
            "last_stretch": F.max(segment).over(person_window),
        }
    )
    final_segment = F.coalesce("converting_stretch", "last_stretch")
    return annotated.filter(segment <= final_segment).select(
        "person",
        F.when(is_segment_start, F.col("handed_over.channel"))
        .otherwise(F.col("previous"))
        .alias("previous"),
        "channel",
        "steps",
        (is_segment_start & F.col("handed_over").isNull()).alias("starts"),
        (is_segment_end & (segment == final_segment)).alias("ends"),
        F.col("converting_stretch").isNotNull().alias("converts"),
    )
