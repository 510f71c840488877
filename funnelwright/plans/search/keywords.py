"""Bing keyword cost and coverage analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.numbers import safe_divide
from funnelwright.functions.text import is_blank, normalize_text, words
from funnelwright.operators.classify import filter_to_periods
from funnelwright.operators.filters import filter_to_reporting_range
from funnelwright.operators.joins import join_dimension, with_mapped_product
from funnelwright.operators.ranking import top_k
from funnelwright.operators.totals import sums_or_zero
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.workspace import materialize


def top_keywords(
    spark: SparkSession, data: DatasetLike, *, k: int = 50, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ``k`` Bing keywords by cost for each product and period.

    Keywords are normalized for case and surrounding whitespace. ``cost_share`` is relative to all keywords in the
    group, not just the top ``k``.
    """
    stats = filter_to_reporting_range(
        read_table(spark, data, "keyword_stats"), "stat_date", rules
    )
    stats = filter_to_periods(stats, "stat_month", rules.periods)
    stats = stats.filter(~is_blank("keyword_text")).withColumn(
        "keyword_text", normalize_text("keyword_text")
    )
    stats = with_mapped_product(stats, read_table(spark, data, "ad_group_themes"))
    group_cols = ["product", "period"]
    measures = ["ad_clicks", "impressions", "cost_inr"]
    keywords = materialize(
        stats.groupBy(*group_cols, "keyword_text").agg(*sums_or_zero(*measures)),
        "keywords",
    )

    # Aggregate the totals separately, since a window would shuffle all of a product's keywords to one task.
    # A struct join key makes the join null-safe, so rows with a null product also match their total.
    totals = keywords.groupBy(F.struct(*group_cols).alias("group")).agg(
        F.sum("cost_inr").alias("group_cost")
    )
    ranked_keywords = top_k(
        keywords, group_cols, "cost_inr", k, ["keyword_text"], "keyword_rank"
    )
    return (
        ranked_keywords.withColumn("group", F.struct(*group_cols))
        .join(totals, "group")
        .select(
            *group_cols,
            "keyword_text",
            *measures,
            safe_divide("cost_inr", "ad_clicks").alias("cpc_inr"),
            safe_divide("cost_inr", "group_cost").alias("cost_share"),
            "keyword_rank",
        )
    )


def cross_engine_keyword_gaps(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Match each Google search term that has sign-ups to the best Bing keyword for the same product.

    A keyword matches if the term contains it as a contiguous word sequence; the match with the most words is chosen.
    ``coverage`` is ``exact``, ``phrase`` or ``none``. Unmatched terms are candidates for new keywords.
    """
    themes = read_table(spark, data, "ad_group_themes")
    measures = ["ad_clicks", "cost_micros", "form_fills"]

    def normalize_and_map_product(df: DataFrame, text_col: str) -> DataFrame:
        normalized_df = df.filter(~is_blank(text_col)).withColumn(
            text_col, F.array_join(words(text_col), " ")
        )
        return with_mapped_product(normalized_df, themes, "inner")

    bid_keywords = (
        read_table(spark, data, "keyword_stats")
        .select("ad_group_id", "keyword_text")
        .distinct()
    )
    keywords = materialize(
        normalize_and_map_product(bid_keywords, "keyword_text")
        .select("product", "keyword_text")
        .distinct(),
        "keywords",
    )
    keyword_lengths = keywords.groupBy("product").agg(
        F.collect_set(F.size(F.split("keyword_text", " "))).alias("lengths")
    )
    terms = normalize_and_map_product(
        read_table(spark, data, "search_terms"), "search_term"
    ).groupBy("product", "search_term")
    terms = join_dimension(
        terms.agg(*sums_or_zero(*measures)).filter(F.col("form_fills") > 0),
        keyword_lengths,
        "product",
        "left",
    )

    # Explode each term into n-grams of every keyword length so that phrase matching becomes an equi-join.
    tokens, length = F.col("words"), F.col("length")
    ngrams = (
        terms.withColumn("words", F.split("search_term", " "))
        .withColumn(
            "length",
            F.explode_outer(F.filter("lengths", lambda n: n <= F.size(tokens))),
        )
        .withColumn(
            "start", F.explode_outer(F.sequence(F.lit(1), F.size(tokens) - length + 1))
        )
        .withColumn("run", F.array_join(F.slice(tokens, F.col("start"), length), " "))
    )
    matches = join_dimension(
        ngrams,
        keywords.withColumn("run", F.col("keyword_text")),
        ["product", "run"],
        "left",
    )
    longest_match = F.min(
        F.when(F.col("keyword_text").isNotNull(), F.struct(-length, "keyword_text"))
    )["keyword_text"]
    best_matches = matches.groupBy("product", "search_term", *measures).agg(
        longest_match.alias("best_keyword")
    )
    is_exact = F.col("best_keyword") == F.col("search_term")
    return best_matches.withColumn(
        "coverage",
        F.when(is_exact, "exact").when(~is_exact, "phrase").otherwise("none"),
    )
