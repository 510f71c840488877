"""Bucket leads by person so that per-person histories can be aggregated without a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import is_true
from funnelwright.functions.predicates import is_converted, is_qualified
from funnelwright.operators.filters import filter_not_null
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.bucketed import BucketedStore
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.workspace import OutputPath, resolve_output_folder

PERSON_KEY = "clean_email"


def leads_by_person_store(spark: SparkSession, folder: str) -> BucketedStore:
    """Return the store of all raw lead rows, bucketed by person, under a job's output folder."""
    return BucketedStore(spark, f"{folder}/leads_by_person")


def build_person_histories(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate raw lead rows to one row per person and ``lead_id``, then to one row per person."""
    records = filter_not_null(leads, PERSON_KEY).groupBy(PERSON_KEY, "lead_id")
    records = records.agg(
        F.count("*").alias("deliveries"),
        F.bool_or(is_true(is_qualified(rules))).alias("is_qualified"),
        F.bool_or(is_true(is_converted(rules))).alias("is_converted"),
        F.min("created_date").alias("first_enquiry"),
        F.max("created_date").alias("last_enquiry"),
        F.min(F.when(is_converted(rules), F.col("converted_date"))).alias(
            "first_conversion"
        ),
    )
    return records.groupBy(PERSON_KEY).agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("records"),
        F.count_if("is_qualified").alias("qualified_records"),
        F.count_if("is_converted").alias("converted_records"),
        F.min("first_enquiry").alias("first_enquiry"),
        F.max("last_enquiry").alias("last_enquiry"),
        F.min("first_conversion").alias("first_conversion"),
    )


def person_histories(
    spark: SparkSession,
    data: DatasetLike,
    *,
    reload: bool = True,
    buckets: int | None = None,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return total, qualified and converted record counts, enquiry dates and first conversion per ``clean_email``.

    The full leads table is first loaded into the bucketed ``leads_by_person`` store under ``out``. This is the only
    time the leads are shuffled: with ``reload=False``, this and any other per-person job reuse the existing buckets,
    and a filter on one email is pruned to one bucket. Skewed keys, such as a reseller's shared email, are spread
    across all buckets.
    """
    store = leads_by_person_store(spark, resolve_output_folder(spark, out))
    if reload:
        store.load(read_table(spark, data, "leads"), PERSON_KEY, "lead_id", buckets)
    return store.per_key(lambda leads: build_person_histories(leads, rules))
