"""Document quality scoring with two heuristic rules and gradient-boosted trees over text statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from funnelwright.llm.frames import unwrap_rows, wrap_rows
from funnelwright.llm.words import (
    TokenizedTexts,
    iter_chunk_slices,
    build_range_mask,
    find_repeated_windows,
)

# A text fails regardless of its score if it has too few words or too high a percentage of them in repeated n-grams.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_NGRAM_SIZE = 5

SYMBOL_PATTERN = "[#*$%&|<>]"

# Model features, each normalized by word count. -1 is a monotonic constraint: a higher value never raises the score.
FEATURE_CONSTRAINTS = {
    "word_chars": 0,
    "n_symbols": -1,
    "n_dup_lines": -1,
    "n_repeat_words": -1,
    "n_lines": 0,
    "n_short_words": 0,
    "n_upper_words": -1,
    "n_letterless_words": -1,
    "n_exclamations": -1,
}
STATISTICS = ("n_words", *FEATURE_CONSTRAINTS)


def with_statistics(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over each full text with words split on ASCII whitespace.

    ``word_chars`` counts the code points in words and ``n_symbols`` those matching ``SYMBOL_PATTERN``. ``n_lines``
    counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words
    in any 5-gram that occurs at least twice in the text. Short words have at most three characters.

    All statistics are 0 for a null or blank text. All rows are preserved, empty input gives empty output, and existing
    columns with the same names are overwritten.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_statistics(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return unwrap_rows(
        wrap_rows(docs, counts=statistics_udf(text_col)),
        **{name: F.col("counts")[name] for name in STATISTICS},
    )


def train_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    label_col: str = "quality",
    sample_rows: int = 50_000,
    trees: int = 40,
    depth: int = 4,
) -> GradientBoostedTrees:
    """Train the model on at most ``sample_rows`` labelled documents, sampled by lowest id hash.

    ``stats_df`` is the output of ``with_statistics``. A label above 0 means good quality. Null labels and ids are
    ignored, and an id with several labels takes the lowest. With no labels, the model scores every text 0.5.
    """
    binary_labels = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.min(F.col(label_col).cast("double") > 0).alias("good")
    )
    examples = stats_df.select(
        F.col(id_col).alias("id"), _build_features().alias("features")
    ).join(binary_labels.dropna(), "id")
    sample = examples.orderBy(F.xxhash64("id"), "features").limit(sample_rows).toArrow()
    targets = sample["good"].to_numpy().astype(float)
    return fit_boosted_trees(
        _to_feature_matrix(sample["features"].combine_chunks()),
        targets,
        list(FEATURE_CONSTRAINTS.values()),
        trees,
        depth,
    )


def score_quality(
    stats_df: DataFrame, model: GradientBoostedTrees, *, min_score: float = 0.5
) -> DataFrame:
    """Add ``base_failed`` from the heuristic rules, ``quality_score`` from the model, and ``kept`` if both pass.

    ``min_score`` is inclusive. Null and blank texts fail the minimum word count. No shuffle is needed. All rows are
    preserved, empty input gives empty output, and existing columns with the same names are overwritten.
    """

    @F.arrow_udf("double")
    def score_udf(features: pa.Array) -> pa.Array:
        return pa.array(model.probability(_to_feature_matrix(features)))

    n_words = F.col("n_words")
    fails_rules = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return unwrap_rows(
        wrap_rows(stats_df, failed=fails_rules, score=score_udf(_build_features())),
        base_failed=F.col("failed"),
        kept=~F.col("failed") & (F.col("score") >= min_score),
        quality_score=F.col("score"),
    )


def _build_features() -> Column:
    return F.array(
        *(F.col(name) / F.greatest("n_words", F.lit(1)) for name in FEATURE_CONSTRAINTS)
    )


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURE_CONSTRAINTS))


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts)
    vocabulary = words.vocabulary
    word_stats = {
        "word_chars": pc.utf8_length(vocabulary),
        "n_symbols": pc.count_substring_regex(vocabulary, SYMBOL_PATTERN),
        "n_short_words": pc.less_equal(pc.utf8_length(vocabulary), 3),
        "n_upper_words": pc.utf8_is_upper(vocabulary),
        "n_letterless_words": pc.invert(pc.match_substring_regex(vocabulary, r"\p{L}")),
        "n_exclamations": pc.count_substring(vocabulary, "!"),
    }
    counts = {
        name: words.sums(values.to_numpy(zero_copy_only=False)[words.ids])
        for name, values in word_stats.items()
    }

    repeat_starts = find_repeated_windows(words, REPEAT_NGRAM_SIZE, within_text=True)
    counts["n_repeat_words"] = words.sums(
        build_range_mask(
            len(words.strings), repeat_starts, repeat_starts + REPEAT_NGRAM_SIZE
        )
    )
    counts["n_words"] = words.counts
    counts["n_lines"], counts["n_dup_lines"] = _count_lines(texts)
    return pa.StructArray.from_arrays(
        [counts[name] for name in STATISTICS], list(STATISTICS)
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of non-blank lines and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pa.table(
        {"owner": pc.list_parent_indices(line_lists), "line": line_lists.flatten()}
    )
    lines = lines.filter(pc.not_equal(pc.ascii_trim_whitespace(lines["line"]), ""))
    distinct_lines = lines.group_by(["owner", "line"], use_threads=False).aggregate([])
    n_lines, n_distinct = (
        np.bincount(table["owner"].to_numpy(), minlength=len(texts))
        for table in (lines, distinct_lines)
    )
    return n_lines, n_lines - n_distinct
