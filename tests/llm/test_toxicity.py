"""Tests for the string kernel, SVM optimality conditions and detection of obfuscated insults.

All texts are synthetic, with insults inserted for testing.
"""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelwright.llm.margins import fit_logistic, fit_svm
from funnelwright.llm.sentences import MAX_SENTENCE_WORDS, Sentences
from funnelwright.llm.string_kernel import (
    DECAY,
    KERNEL_DEGREE,
    MAX_SKIPS,
    SUBSEQUENCE_LENGTH,
    Landmarks,
)
from funnelwright.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tests.support.results import rows
from tests.support.tables import make_df

INSULTS = ["nitwit", "blockhead", "numbskull", "dimwit", "loser"]
LABELS_SCHEMA = "doc_id long, toxic int"
WORDS = st.lists(st.text("abé😀", max_size=9), max_size=6)


def brute_force_kernel(first: str, second: str) -> float:
    def subsequence_weights(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), SUBSEQUENCE_LENGTH):
            if (
                skipped := indices[-1] - indices[0] + 1 - SUBSEQUENCE_LENGTH
            ) <= MAX_SKIPS:
                weights[tuple(padded[index] for index in indices)] += DECAY**skipped
        return weights

    def dot(left, right):
        return sum(weight * right[subsequence] for subsequence, weight in left.items())

    left = subsequence_weights(first)
    right = subsequence_weights(second)
    return (
        left
        and right
        and (dot(left, right) / (dot(left, left) * dot(right, right)) ** 0.5)
        ** KERNEL_DEGREE
        or 0
    )


@settings(deadline=None, database=None)
@given(WORDS, WORDS)
def test_kernel_matches_brute_force(words, landmarks):
    expected = [
        brute_force_kernel(word, landmark) for word in words for landmark in landmarks
    ]
    actual = Landmarks.of(landmarks).kernel(pa.array(words, pa.string()))
    assert actual.ravel().tolist() == pytest.approx(expected, abs=1e-5)


def test_svm_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 5))
    labels = np.sign(features[:, 0] + rng.normal(size=300) - 0.5) * (
        rng.random(300) < 0.9
    )
    weights, bias = fit_svm(features, labels, cost=3)
    dual_coefs = 3 * labels * np.maximum(0, 1 - labels * (features @ weights + bias))
    assert [*dual_coefs @ features, dual_coefs.sum()] == pytest.approx(
        [*weights, 0], abs=1e-2
    )


def test_logistic_coefficients_are_non_negative():
    features = np.array([[0, 1], [1, 1], [2, 0], [3, 0.0]])
    correlated_coef, anticorrelated_coef, _ = fit_logistic(
        features, np.array([0, 0, 1, 1]), np.ones(4)
    )
    assert correlated_coef > 0 and anticorrelated_coef == 0


def test_sentences_are_sets_of_normalized_words():
    sentences = Sentences.of(
        pa.array(
            ["Ab,c*d ab! x y z\nE.f.g. hi", None, "la " * (MAX_SENTENCE_WORDS + 1)]
        )
    )
    tokens = sentences.vocabulary.take(sentences.words).to_numpy(zero_copy_only=False)
    expected = [{"ab", "cd"}, {"xyz", "y", "z"}, {"efg"}, {"hi"}, {"la"}, {"la"}]
    assert [
        set(sentence_tokens)
        for sentence_tokens in np.split(tokens, sentences.starts[1:])
    ] == expected
    assert sentences.owners.tolist() == [0, 0, 0, 0, 2, 2]
    assert sentences.sums(np.ones(len(sentences.vocabulary))).tolist() == [
        2,
        3,
        1,
        1,
        1,
        1,
    ]


def make_text_with_word(rng: random.Random, num_sentences: int, word: str = "") -> str:
    """Generate eight-word sentences and insert ``word`` into one chosen at random."""
    sentences = [generate_words(rng, 8) for _ in range(num_sentences)]
    rng.choice(sentences).insert(4, word)
    return " ".join(" ".join(sentence) + "." for sentence in sentences)


@pytest.mark.parametrize("sentences", [1, 12])
def test_model_trained_on_sentences_or_documents_detects_unseen_obfuscations(
    spark, sentences
):
    rng = random.Random(5)
    texts = [
        make_text_with_word(
            rng, sentences, INSULTS[n % 5] if n < 100 else "closer" * (n % 4 == 0)
        )
        for n in range(400)
    ]
    labels = [(n, int(n < 100)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (400, 1),
    ]
    train_df = make_documents_df(
        spark,
        [*enumerate(texts), (0, texts[0]), (400, None)],
        clashing="label id draw toxic",
    )
    model = train_toxicity_model(
        train_df, make_df(spark, LABELS_SCHEMA, labels), landmarks=32
    )

    obfuscated = [
        "NITWIT",
        "n.i.t.w.i.t",
        "n i t w i t",
        "block*head",
        "bloockhead",
        "numbxskull",
    ]
    obfuscated += ["numskull", "dimmwit"]
    toxic = [make_text_with_word(rng, 5, word) for word in obfuscated] + [
        make_text_with_word(rng, 5_000) + " you nitwit"
    ]
    clean = [make_text_with_word(rng, 5, word) for word in ("", "closer", "block")] + [
        make_text_with_word(rng, 5_000),
        *EDGE_CASE_TEXTS,
    ]
    test_df = make_documents_df(
        spark,
        [(1, text) for text in toxic] + [(None, text) for text in clean * 2],
        "score row",
    )
    scored = rows(score_toxicity(test_df, model), "doc_id", "score", "text")
    assert len(scored) == len(toxic) + 2 * len(clean) and all(
        0 <= score <= 1 for _, score, _ in scored
    )
    assert [
        text[-300:] for doc_id, score, text in scored if (score >= 0.3) != (doc_id == 1)
    ] == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.1), ([(1, 1)] * 2, 0.55), ([(1, 0)], 0.05)]
)
def test_model_predicts_smoothed_base_rate_when_a_class_is_missing(
    spark, labels, expected
):
    model = train_toxicity_model(
        make_documents_df(spark, [(1, "some words")]),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    assert model.probability(pa.array(["nitwit", None])) == pytest.approx(
        [expected] * 2
    )
    assert len(model.probability(pa.array([], pa.string()))) == 0
