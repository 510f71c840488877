"""Multi-touch attribution of conversions to channels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.functions.columns import all_of
from funnelwright.functions.numbers import total
from funnelwright.functions.predicates import is_converted, is_qualified
from funnelwright.operators.journeys import count_journey_transitions
from funnelwright.operators.markov import compute_removal_effects
from funnelwright.operators.records import get_latest_rows
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table


def _build_journey_transitions(
    spark: SparkSession,
    data: DatasetLike,
    channel_col: str,
    rules: Rules,
    needs_channel: bool = False,
) -> DataFrame:
    """Count journey transitions per email, using the latest row of each qualified record with a creation date."""
    leads = read_table(spark, data, "leads").withColumns(
        {
            "person": F.col("email"),
            "channel": F.col(channel_col),
            "converted": is_converted(rules),
        }
    )
    required_cols = ["created_date", "channel"] if needs_channel else ["created_date"]
    is_eligible = all_of(
        [
            is_qualified(rules),
            F.col("email") != "",
            *(F.col(name).isNotNull() for name in required_cols),
        ]
    )
    return count_journey_transitions(
        get_latest_rows(
            leads, ["person", "created_date", "channel", "converted"], where=is_eligible
        )
    )


def first_last_touch_attribution(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Attribute each converted person to channels using first-touch, last-touch and linear models.

    A journey is a person's records up to their first converted one. Each model assigns one credit per journey.
    """
    transitions = _build_journey_transitions(spark, data, "first_source", rules).filter(
        "converts"
    )
    credited = transitions.withColumn(
        "credit", F.col("steps") / F.sum("steps").over(Window.partitionBy("person"))
    )
    return credited.groupBy("channel").agg(
        F.sum("steps").alias("touches"),
        F.count_if("starts").alias("first_touch"),
        F.count_if("ends").alias("last_touch"),
        F.sum("credit").alias("even_credit"),
    )


def markov_channel_attribution(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute removal effects: the conversion probability overall and with each ``traffic_group`` removed.

    Journeys are modeled as a first-order Markov chain, in which a journey that reaches a removed channel never
    converts. Unlike first- and last-touch attribution, this also credits channels that mostly occur mid-journey.
    """
    person_transitions = _build_journey_transitions(
        spark, data, "traffic_group", rules, needs_channel=True
    )
    is_first_visit = (
        F.row_number().over(Window.partitionBy("person", "channel").orderBy("previous"))
        == 1
    )
    transitions = person_transitions.withColumn("first_visit", is_first_visit).groupBy(
        "previous", "channel"
    )
    transitions = transitions.agg(
        total("steps").alias("steps"),
        F.count_if(F.col("ends") & F.col("converts")).alias("successes"),
        F.count_if("first_visit").alias("journeys"),
    )
    return compute_removal_effects(transitions).withColumnRenamed(
        "channel", "traffic_group"
    )
