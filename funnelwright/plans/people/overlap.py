"""Overlaps that make distinct counts non-additive: returning people, multiple products and multiple emails."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.functions.dates import month_index
from funnelwright.functions.numbers import safe_divide
from funnelwright.functions.text import is_blank, normalize_text
from funnelwright.operators.classify import filter_to_periods
from funnelwright.operators.components import find_linked_groups
from funnelwright.operators.filters import filter_not_null
from funnelwright.operators.joins import (
    join_dimension,
    with_family_by_code,
    with_market,
)
from funnelwright.operators.reshape import explode_axes
from funnelwright.plans.inputs import read_qualified_leads
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table


def new_and_returning_people(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count people per market and month who are new, returning within the year, or returning from an earlier year.

    A person's history spans all countries. Same-year returns explain why monthly distinct counts sum to more than
    the annual count.
    """
    leads = filter_not_null(
        read_qualified_leads(spark, data, rules), "clean_email", "created_month"
    )
    leads = with_market(leads, read_table(spark, data, "country_market"), "left")
    # Deduplicate to one row per email, market and month, which bounds window skew from shared emails.
    person_months = leads.select("clean_email", "market", "created_month").distinct()
    person_window = Window.partitionBy("clean_email").orderBy(
        month_index("created_month")
    )
    last_seen_year = F.max(F.year("created_month")).over(
        person_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    person_months = person_months.withColumn(
        "years_away", F.year("created_month") - last_seen_year
    )
    return (
        filter_not_null(person_months, "market")
        .groupBy("market", "created_month")
        .agg(
            F.count("*").alias("leads"),
            F.count_if(F.col("years_away").isNull()).alias("new_people"),
            F.count_if(F.col("years_away") == 0).alias("returning_same_year"),
            F.count_if(F.col("years_away") > 0).alias("returning_earlier"),
        )
    )


def product_overlap(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the people shared by each product pair per period, to measure double counting and cross-sell potential.

    People are pre-aggregated by product set, and pairs are generated from the distinct sets only. Set size is
    bounded by the product catalogue, so the number of pairs does not depend on the number of people.
    """
    families = read_table(spark, data, "product_families")
    leads = filter_not_null(read_qualified_leads(spark, data, rules), "clean_email")
    leads = with_family_by_code(
        filter_to_periods(leads, "created_month", rules.periods), families
    )
    person_products = leads.groupBy("period", "clean_email").agg(
        F.sort_array(F.collect_set("product_code")).alias("codes")
    )
    baskets = person_products.groupBy("period", "codes").agg(
        F.count("*").alias("people")
    )

    # Keep self-pairs, which give each product's total number of people.
    product_a = F.col("product_a")
    product_b = F.col("product_b")
    pairs = explode_axes(
        baskets, product_a=F.col("codes"), product_b=F.col("codes")
    ).filter(product_a <= product_b)
    pairs = pairs.groupBy("period", "product_a", "product_b").agg(
        F.sum("people").alias("shared_people")
    )
    product_total = F.max(F.when(product_a == product_b, F.col("shared_people")))
    for suffix in "ab":
        product_col = f"product_{suffix}"
        pairs = pairs.withColumn(
            f"people_{suffix}",
            product_total.over(Window.partitionBy("period", product_col)),
        )
        pairs = join_dimension(
            pairs,
            families.select("product_code", "family").toDF(
                product_col, f"family_{suffix}"
            ),
            product_col,
        )
    return pairs.filter(product_a < product_b).select(
        "period",
        "product_a",
        "product_b",
        "people_a",
        "people_b",
        "shared_people",
        safe_divide(
            "shared_people",
            F.col("people_a") + F.col("people_b") - F.col("shared_people"),
        ).alias("jaccard"),
        (F.col("family_a") == F.col("family_b")).alias("same_family"),
    )


def person_identity_clusters(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Resolve identities by clustering emails that normalize to the same value or share a CRM record.

    Join leads to the result on normalized ``email`` to count by ``person_address`` instead of by raw email.
    """
    leads = read_table(spark, data, "leads", dated=False).filter(~is_blank("email"))
    edges = leads.select(normalize_text("email").alias("address"), "lead_id")
    return find_linked_groups(edges, "address", "lead_id").withColumnsRenamed(
        {
            "group": "person_address",
            "group_members": "person_addresses",
            "group_links": "person_records",
        }
    )
