"""Product classification and performance-based clustering of ad groups."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import all_of
from funnelwright.functions.numbers import safe_divide, micros_to_rupees
from funnelwright.functions.text import is_blank, words
from funnelwright.months import start_of_year
from funnelwright.operators.filters import filter_not_null
from funnelwright.operators.joins import with_mapped_product
from funnelwright.operators.totals import AD_MEASURES, aggregate_ad_stats, sums
from funnelwright.plans.inputs import read_search_stats
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.sinks import save_table
from funnelwright.sources.workspace import (
    OutputPath,
    materialize,
    resolve_output_folder,
)

FEATURE_COLUMNS = ("daily_impressions", "ctr", "cpc_inr")


def ad_group_product_suggestions(
    spark: SparkSession,
    data: DatasetLike,
    *,
    score_from: date | None = None,
    word_buckets: int = 1 << 16,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Suggest a product for each recently active ad group based on its search terms.

    The suggestions fill gaps and resolve conflicts in the manually maintained mapping. A Naive Bayes model is trained
    on the mapped ad groups' terms before ``score_from`` (by default the start of the report year) and scores the
    terms from that date on. Words are hashed into ``word_buckets`` features, which fixes the model size per product.
    Saves ``product_model`` under ``out``, and its per-product agreement with the mapping as ``product_model_agreement``.
    """
    score_from = score_from or start_of_year(rules.report_month)
    themes = read_table(spark, data, "ad_group_themes")
    terms = read_table(spark, data, "search_terms").filter(~is_blank("search_term"))
    terms = terms.withColumn("words", F.array_distinct(words("search_term")))
    is_recent = F.col("quarter_start") >= score_from
    recent_terms = terms.filter(is_recent)

    # Naive Bayes needs only the word counts per product.
    product_words = with_mapped_product(
        terms.filter(~is_recent), themes, "inner"
    ).select("product", F.explode("words").alias("word"))
    examples = materialize(
        product_words.groupBy("product", "word").count(), "word-counts"
    ).withColumn("words", F.array("word"))

    model_path = f"{resolve_output_folder(spark, out)}/product_model"
    if examples.isEmpty():
        null_columns = {
            "suggested_product": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
        predictions = (
            recent_terms.select("ad_group_id").distinct().withColumns(null_columns)
        )
    else:
        stages = [
            StringIndexer(
                inputCol="product", outputCol="label", stringOrderType="alphabetAsc"
            ),
            HashingTF(inputCol="words", outputCol="features", numFeatures=word_buckets),
            NaiveBayes(weightCol="count", smoothing=0.05),
        ]
        Pipeline(stages=stages).fit(examples).write().overwrite().save(model_path)
        predictions = _predict_from_terms(recent_terms, PipelineModel.load(model_path))

    suggestions = with_mapped_product(predictions, themes).select(
        "ad_group_id",
        F.col("product").alias("mapped_product"),
        "suggested_product",
        "confidence",
    )
    suggestions = save_table(suggestions, f"{model_path}_suggestions")
    matches_mapping = F.col("suggested_product").eqNullSafe(F.col("mapped_product"))
    agreement = filter_not_null(suggestions, "mapped_product").groupBy("mapped_product")
    agreement = agreement.agg(
        F.count("*").alias("ad_groups"),
        F.avg(matches_mapping.cast("int")).alias("agreement"),
    )
    save_table(agreement, f"{model_path}_agreement")
    return suggestions


def _predict_from_terms(terms: DataFrame, model: PipelineModel) -> DataFrame:
    """Predict each ad group's product by summing per-term log scores, which avoids collecting its words into one row."""
    indexer, _, naive_bayes = model.stages
    totals = model.transform(terms).groupBy("ad_group_id")
    totals = totals.agg(
        vector_to_array(Summarizer.sum(F.col("rawPrediction"))).alias("summed"),
        F.count("*").alias("terms"),
    )
    # Every term's score includes the product's log prior, which should be counted only once.
    log_priors = F.lit(naive_bayes.pi.toArray().tolist())
    log_scores = F.zip_with(
        "summed",
        log_priors,
        lambda score_sum, log_prior: score_sum - (F.col("terms") - 1) * log_prior,
    )
    scored = totals.withColumn("evidence", log_scores).withColumn(
        "best", F.array_max("evidence")
    )
    softmax_denominator = F.aggregate(
        "evidence", F.lit(0.0), lambda acc, score: acc + F.exp(score - F.col("best"))
    )
    best_position = F.array_position("evidence", F.col("best")).cast("int")
    product = F.element_at(F.lit(list(indexer.labelsArray[0])), best_position)
    return scored.select(
        "ad_group_id",
        product.alias("suggested_product"),
        (1 / softmax_denominator).alias("confidence"),
    )


def ad_group_segments(
    spark: SparkSession,
    data: DatasetLike,
    *,
    segments: int = 4,
    seed: int = 1,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster ad groups into a few segments, each of which can share a bidding policy.

    K-means runs on the standardized logarithms of daily impressions, click-through rate and cost per click in rupees.
    Saves ``ad_group_segments`` under ``out``, with each segment's size and its centroid, both in the scaled feature
    space and in the original units.
    """
    stats = read_search_stats(spark, data, rules)
    totals = aggregate_ad_stats(stats, ["ad_group_id", "stat_date"]).groupBy(
        "ad_group_id"
    )
    totals = totals.agg(F.count("*").alias("days"), *sums(*AD_MEASURES))
    active = totals.filter(all_of(F.col(measure) > 0 for measure in AD_MEASURES))
    features = active.select(
        "ad_group_id",
        safe_divide("impressions", "days").alias("daily_impressions"),
        safe_divide("ad_clicks", "impressions").alias("ctr"),
        safe_divide(micros_to_rupees("cost_micros"), "ad_clicks").alias("cpc_inr"),
    )
    points = _with_scaled_features(materialize(features, "ad-group-traits"))
    if points.isEmpty():
        clustered = points.withColumn("segment", F.lit(0))
    else:
        vectors = points.withColumn("features", array_to_vector("point"))
        # The default block solver fails when there are fewer distinct points than segments.
        kmeans = KMeans(
            k=segments,
            seed=seed,
            maxIter=50,
            tol=1e-3,
            solver="row",
            predictionCol="segment",
        )
        clustered = kmeans.fit(vectors).transform(vectors)

    centroids = clustered.groupBy("segment").agg(
        F.count("*").alias("ad_groups"),
        F.array(
            *(F.avg(F.col("point")[axis]) for axis in range(len(FEATURE_COLUMNS)))
        ).alias("centre"),
        *(F.exp(F.avg(F.ln(feature))).alias(feature) for feature in FEATURE_COLUMNS),
    )
    save_table(centroids, f"{resolve_output_folder(spark, out)}/ad_group_segments")
    return clustered.select("ad_group_id", *FEATURE_COLUMNS, "segment")


def _with_scaled_features(features: DataFrame) -> DataFrame:
    """Add ``point``: the log of each feature standardized to mean 0 and variance 1, or 0 for a constant feature."""
    log_features = [F.ln(feature) for feature in FEATURE_COLUMNS]
    stats = features.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        )
    ).first()
    scaled = [
        (col - mean) / stddev if varies else F.lit(0.0)
        for col, (mean, stddev, varies) in zip(log_features, stats)
    ]
    return features.withColumn("point", F.array(*scaled))
