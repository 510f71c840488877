"""Test text statistics against a plain Python reference, and boosted trees on held-out rows."""

import random
from collections import Counter

import numpy as np

from funnelwright.llm.boosting import fit_boosted_trees
from funnelwright.llm.quality import score_quality, train_quality_model, with_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    spaced_words,
)
from tests.support.results import in_order, rows
from tests.support.tables import make_df

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text: str | None) -> tuple:
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(10)
    fragments = ["a ", "b ", "é# ", "\n", "\r\n", " \n", "<|>", "a b a b a "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    input_rows = [
        *enumerate(
            [*texts, " ".join(generate_words(rng, 30_000) * 2), *EDGE_CASE_TEXTS]
        ),
        (0, texts[0]),
        (None, "x"),
    ]
    stats_df = with_statistics(
        make_documents_df(spark, input_rows, clashing="n_words counts row")
    )
    actual = rows(
        stats_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == in_order(
        (doc_id, *reference_statistics(text)) for doc_id, text in input_rows
    )


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4000, 3))
    labels = ((features[:, 0] > 0.3) & (np.abs(features[:, 1] - 0.5) < 0.3)).astype(
        float
    )
    model = fit_boosted_trees(
        features[:3000], labels[:3000], [1, 0, 0], trees=30, depth=3
    )
    assert ((model.probability(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_vectorized_scoring_matches_recursive_tree_traversal():
    features = np.random.default_rng(2).integers(0, 9, (500, 3)).astype(float)
    model = fit_boosted_trees(
        features,
        (features.prod(axis=1) > 40).astype(float),
        [1, 0, 0],
        trees=8,
        depth=3,
    )

    def traverse(tree, node, sample):
        if node >= len(model.features[tree]):
            return model.leaves[tree][node - len(model.features[tree])]
        goes_right = sample[model.features[tree][node]] > model.thresholds[tree][node]
        return traverse(tree, 2 * node + (2 if goes_right else 1), sample)

    margins = np.array(
        [
            model.prior + sum(traverse(tree, 0, sample) for tree in range(8))
            for sample in features
        ]
    )
    assert np.allclose(model.probability(features), 1 / (1 + np.exp(-margins)))


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + 2 * (features[:, 0] - features[:, 1])
        > rng.normal(size=3000)
    ).astype(float)
    model = fit_boosted_trees(features, labels, [1, -1, 0], trees=30, depth=4)

    def slope_signs(feature):
        sweeps = np.repeat(features[:40, None], 100, axis=1)
        sweeps[:, :, feature] = np.linspace(0, 1, 100)
        return set(
            np.sign(
                np.diff(
                    model.probability(sweeps.reshape(-1, 3)).reshape(40, 100)
                ).round(12)
            ).flat
        )

    assert [slope_signs(feature) for feature in range(3)] == [
        {0, 1},
        {-1, 0},
        {-1, 0, 1},
    ]


def test_model_rejects_unlabelled_low_quality_text_that_passes_base_rules(spark):
    rng = random.Random(11)
    # The last two formatters generate synthetic, deliberately corrupted text.
    formatters = [
        " ".join,
        " ".join,
        " | ".join,
        lambda words: "!! ".join(words).upper(),
    ]
    input_rows = [
        (doc_id, formatters[doc_id % 4](generate_words(rng, rng.randint(20, 200))))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 < 2)) for doc_id in range(200)] + [
        (0, None),
        (2, 1),
        (None, 1),
        (999, 0),
    ]
    stats_df = with_statistics(
        make_documents_df(spark, input_rows, clashing="kept score")
    )
    scored_df = score_quality(
        stats_df,
        train_quality_model(
            stats_df, make_df(spark, LABELS_SCHEMA, labels), sample_rows=150
        ),
    )
    assert rows(scored_df, "doc_id", "base_failed", "kept") == [
        (doc_id, False, doc_id % 4 < 2) for doc_id in range(400)
    ]


def test_base_rules_apply_at_exact_thresholds_without_labels(spark):
    def make_text(num_words):
        return " ".join([*"abcde", *(f"w{i}" for i in range(num_words - 10)), *"abcde"])

    input_rows = enumerate(
        [
            None,
            " ".join("abcdefghi"),
            " ".join("abcdefghij"),
            make_text(49),
            make_text(50),
        ]
    )
    stats_df = with_statistics(make_documents_df(spark, list(input_rows)))
    scored_df = score_quality(
        stats_df, train_quality_model(stats_df, make_df(spark, LABELS_SCHEMA, []))
    )
    assert rows(scored_df, "doc_id", "kept") == list(
        enumerate([False, False, True, False, True])
    )
