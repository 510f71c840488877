"""Analysis of the search terms that triggered Google ads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.dates import truncate_to_month
from funnelwright.functions.numbers import safe_divide, micros_to_rupees, total
from funnelwright.functions.predicates import is_brand
from funnelwright.functions.text import is_blank, normalize_text, phrases, words
from funnelwright.operators.classify import filter_to_periods
from funnelwright.operators.joins import with_mapped_product
from funnelwright.operators.reshape import explode_variants
from funnelwright.operators.totals import sums, sums_or_zero
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.workspace import materialize


def normalize_search_terms(search_terms: DataFrame) -> DataFrame:
    """Drop rows with a blank search term and normalize the remaining terms."""
    return search_terms.filter(~is_blank("search_term")).withColumn(
        "search_term", normalize_text("search_term")
    )


def search_term_patterns(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Aggregate cost and sign-ups for every unigram and bigram in the search terms.

    Phrases with high cost and no sign-ups are candidates for negative keywords.
    """
    measures = ["ad_clicks", "cost_micros", "form_fills"]
    terms = read_table(spark, data, "search_terms").withColumn(
        "words", words("search_term")
    )
    ngrams = terms.select(
        F.explode(phrases("words")).alias("phrase"), "ad_group_id", *measures
    )
    per_ad_group = ngrams.groupBy("phrase", "ad_group_id").agg(
        F.count("*").alias("term_rows"), *sums(*measures)
    )
    patterns = per_ad_group.groupBy("phrase").agg(
        F.when(F.col("phrase").contains(" "), 2).otherwise(1).alias("word_count"),
        *sums("term_rows"),
        F.count("ad_group_id").alias("ad_group_count"),
        *sums_or_zero(*measures),
    )
    return patterns.withColumn(
        "inr_per_fill", safe_divide(micros_to_rupees("cost_micros"), "form_fills")
    )


def search_term_turnover(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Compare each product's set of search terms with the previous quarter's.

    Reports previous-quarter clicks for lost terms and current-quarter clicks for gained terms, which shows
    whether a drop in clicks comes from searches that no longer trigger an ad.
    """
    terms = normalize_search_terms(read_table(spark, data, "search_terms"))
    terms = with_mapped_product(
        terms, read_table(spark, data, "ad_group_themes"), "inner"
    )

    # Emit each row twice: for its own quarter, and as the baseline for the next quarter.
    quarter = F.trunc("quarter_start", "quarter")
    variants = [
        {"report_quarter": quarter, "is_now": F.lit(True)},
        {"report_quarter": F.add_months(quarter, 3), "is_now": F.lit(False)},
    ]
    exploded_terms = explode_variants(
        terms, ["product", "search_term", "ad_clicks"], variants
    )
    term_status = exploded_terms.groupBy(
        "product", "report_quarter", "search_term"
    ).agg(
        F.bool_and("is_now").alias("gained"),
        (~F.bool_or("is_now")).alias("lost"),
        *sums("ad_clicks"),
    )
    is_gained = F.col("gained")
    is_lost = F.col("lost")
    turnover = term_status.groupBy("product", "report_quarter").agg(
        F.count_if(is_gained).alias("gained_terms"),
        F.count_if(~is_gained & ~is_lost).alias("kept_terms"),
        F.count_if(is_lost).alias("lost_terms"),
        total("ad_clicks", where=is_gained).alias("gained_clicks"),
        total("ad_clicks", where=is_lost).alias("lost_clicks"),
    )

    # Exclude the quarter after the data ends, where every term would appear lost.
    turnover = materialize(turnover, "turnover")
    last_quarter = turnover.filter(F.col("gained_terms") + F.col("kept_terms") > 0).agg(
        F.max("report_quarter")
    )
    return turnover.filter(F.col("report_quarter") <= last_quarter.scalar())


def brand_term_leakage(
    spark: SparkSession, data: DatasetLike, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure the cost of search terms containing the company name, per non-brand ad group and period.

    Brand searchers would have visited anyway, so they inflate an ad group's performance. An ad group is non-brand
    if ``ad_group_themes`` maps it to at least one theme and to no brand theme.
    """
    company_name = rules.company_name.lower()
    terms = read_table(spark, data, "search_terms").withColumn(
        "month", truncate_to_month("quarter_start")
    )
    terms = filter_to_periods(terms, "month", rules.periods)
    # Run the cheap substring check first so that most rows skip tokenization.
    is_brand_term = F.lower("search_term").contains(company_name) & F.array_contains(
        words("search_term"), company_name
    )
    keys = ["ad_group_id", "period"]
    per_term = terms.groupBy(
        *keys, F.when(is_brand_term, normalize_text("search_term")).alias("leaked_term")
    ).agg(*sums("cost_micros", "form_fills"))
    is_leak = F.col("leaked_term").isNotNull()
    leakage = per_term.groupBy(*keys).agg(
        F.count("leaked_term").alias("leaked_terms"),
        total("cost_micros", where=is_leak).alias("leaked_micros"),
        total("form_fills", where=is_leak).alias("leaked_fills"),
        total("cost_micros").alias("total_micros"),
    )

    themes = read_table(spark, data, "ad_group_themes").groupBy("ad_group_id")
    non_brand_ad_groups = themes.agg(
        F.bool_or(is_brand("theme", rules)).alias("has_brand")
    ).filter(~F.col("has_brand"))
    non_brand_leakage = (
        leakage.filter(F.col("leaked_terms") > 0)
        .join(non_brand_ad_groups, "ad_group_id")
        .drop("has_brand")
    )
    return non_brand_leakage.withColumn(
        "leaked_share", safe_divide("leaked_micros", "total_micros")
    )
