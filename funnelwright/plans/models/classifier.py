"""A binary classifier over hashed text tokens, and its evaluation metrics."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.functions.numbers import safe_divide, total

# Feature hashing fixes the model size and handles values unseen in training without a special case.
HASH_BUCKETS = 1 << 14

# Default number of equal-width score bins for evaluation. A small histogram avoids a global sort of the scores.
SCORE_BANDS = 10_000


def to_feature_tokens(features: Mapping[str, Column]) -> Column:
    """Build an array of ``name=value`` tokens. A null value yields just the name, which is treated as a regular token."""
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )


def train(
    examples: DataFrame,
    feature_columns: Sequence[str],
    tokens: Column,
    label_column: str,
    model_path: str,
    hash_buckets: int,
) -> None:
    """Fit a logistic regression of the boolean ``label_column`` on the feature ``tokens`` and save it to ``model_path``.

    Identical examples are first aggregated into one weighted row, so each solver iteration reads only distinct
    combinations. One featureless example per class acts as a prior, so fitting also works on empty or single-class input.
    """
    example_counts = examples.groupBy(*feature_columns, label_column).count()
    weighted = example_counts.select(
        tokens.alias("tokens"),
        F.col(label_column).cast("double").alias("label"),
        "count",
    )
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        F.array(), F.col("id").cast("double"), F.lit(1)
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1e-3, standardization=False, maxIter=100, tol=1e-4
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=hash_buckets, binary=True
    )
    Pipeline(stages=[hashing_tf, regression]).fit(
        weighted.union(prior)
    ).write().overwrite().save(model_path)


def with_score(df: DataFrame, tokens: Column, model_path: str) -> DataFrame:
    """Add ``score``, the positive-class probability predicted by the model saved at ``model_path``."""
    predictions = PipelineModel.load(model_path).transform(
        df.withColumn("tokens", tokens)
    )
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )


def evaluate_scores(
    scored: DataFrame, label_column: str, score_bands: int
) -> DataFrame:
    """Return one row of metrics for the labeled records: count, AUC, observed rate, mean score and Brier score."""
    is_positive = F.col(label_column)
    score = F.col("score")
    histogram = scored.filter(is_positive.isNotNull()).groupBy(
        F.floor(score * score_bands).alias("band")
    )
    histogram = histogram.agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
        F.sum(score).alias("score_sum"),
        F.sum(F.pow(score - is_positive.cast("int"), 2)).alias("squared_error"),
    )

    def accumulate_band(acc: Column, band: Column) -> Column:
        """Update the Mann-Whitney U statistic: negatives in lower bands count as 1, ties in the same band as 0.5."""
        u_statistic = acc["wins"] + band["positives"] * (
            acc["below"] + band["negatives"] / 2
        )
        return F.struct(
            u_statistic.alias("wins"), (acc["below"] + band["negatives"]).alias("below")
        )

    sorted_bands = F.sort_array(
        F.collect_list(F.struct("band", "positives", "negatives"))
    )
    rank_stats = F.aggregate(
        sorted_bands,
        F.struct(F.lit(0.0).alias("wins"), F.lit(0.0).alias("below")),
        accumulate_band,
    )
    record_count = total("positives") + total("negatives")
    return histogram.agg(
        record_count.alias("records"),
        safe_divide(rank_stats["wins"], rank_stats["below"] * total("positives")).alias(
            "auc"
        ),
        safe_divide(total("positives"), record_count).alias("observed_rate"),
        safe_divide(F.sum("score_sum"), record_count).alias("mean_score"),
        safe_divide(F.sum("squared_error"), record_count).alias("brier_score"),
    )
