"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from funnelwright.llm import buckets, jaccard
from funnelwright.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from funnelwright.llm.prefixes import choose_required_matches
from funnelwright.llm.shingle_sets import SERIAL_BITS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    replace_random_words,
    generate_words,
    spaced_words,
)
from tests.support.results import rows


def brute_force_jaccard(texts: dict, width: int, threshold: Fraction) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = spaced_words(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a] += 1
            degrees[b] += 1
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]), degrees[doc_id])
        for doc_id in shingles
    )


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(5)
    base_doc = generate_words(rng, 150)
    shared_prefix = generate_words(rng, 80)
    long_doc = generate_words(rng, 30_000)
    chain_words = generate_words(rng, 200)
    corpus = [replace_random_words(rng, base_doc, rng.randrange(7)) for _ in range(90)]
    corpus += [
        shared_prefix + generate_words(rng, rng.randrange(40)) for _ in range(50)
    ]
    corpus += [chain_words[start : start + 100] for start in range(0, 100, 9)]
    corpus += [
        long_doc,
        replace_random_words(rng, long_doc, 500),
        replace_random_words(rng, long_doc, 1500),
    ]
    for _ in range(40):
        original = generate_words(rng, rng.choice([1, 4, 5, 6, 30, 90]))
        corpus += [
            original,
            replace_random_words(rng, original, rng.randrange(4)),
            [word.upper() for word in original][1:],
        ]
    boundary_doc = [f"tie{i}" for i in range(8)]
    doc_texts = [
        rng.choice([" ", "\n", " \t"]).join(words)
        for words in [*corpus, boundary_doc, boundary_doc[:-1]]
    ] + EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(-500, 500), len(doc_texts)), doc_texts))


@pytest.fixture
def small_limits(monkeypatch):
    """Lower the limits so a few dozen near-duplicates act as a large cluster, with hot shingles and many cells."""
    monkeypatch.setattr(jaccard, "SETS_PER_CELL", 8)
    monkeypatch.setattr(buckets, "HOT_FROM_SIGHTINGS", 30)
    monkeypatch.setattr(buckets, "HOT_SHINGLES", 100)


def test_clusters_match_brute_force(spark, texts, small_limits):
    docs_df = make_documents_df(
        spark, texts.items(), clashing="size tokens component_id text_hash"
    )
    assert rows(cluster_near_duplicates(docs_df)) == [
        row[:3] for row in brute_force_jaccard(texts, 5, Fraction(3, 4))
    ]


def test_link_counts_match_brute_force_with_custom_width_and_threshold(
    spark, texts, small_limits
):
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts.items()),
        width=3,
        threshold=0.6,
        count_links=True,
    )
    assert rows(clusters_df) == brute_force_jaccard(texts, 3, Fraction(3, 5))


def test_large_cluster_avoids_comparing_all_cell_pairs(
    spark, small_limits, monkeypatch
):
    rng = random.Random(1)
    pair_counts = []
    compare_cells = jaccard._meet
    original = generate_words(rng, 200)

    def compare_cells_spy(cells, pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return compare_cells(cells, pairs, *args)

    monkeypatch.setattr(jaccard, "_meet", compare_cells_spy)
    docs_df = make_documents_df(
        spark,
        [(doc_id, " ".join([*original, f"end{doc_id}"])) for doc_id in range(400)],
    )
    assert set(rows(cluster_near_duplicates(docs_df), "component_id")) == {(0,)}
    assert sum(pair_counts) <= 400 / 8


def test_prefix_extends_over_rare_tokens_and_stops_before_frequent_ones():
    def make_tokens(*frequency_levels):
        return np.array(frequency_levels) << SERIAL_BITS

    assert choose_required_matches(make_tokens(*[1] * 100), overlap=75) > 3
    assert choose_required_matches(make_tokens(*[1] * 28, *[20] * 72), overlap=75) == 3
    assert choose_required_matches(make_tokens(*[1] * 26, *[20] * 74), overlap=75) == 1


def test_deduplication_keeps_one_row_per_cluster_and_id(spark):
    doc_rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (3, "c"),
        (3, "d"),
        (None, "a b"),
        (4, None),
        (5, None),
    ]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, doc_rows, clashing="row count component_id")
    )
    assert deduped_df.columns == ["doc_id", "text", "row", "count", "component_id"]
    assert rows(deduped_df, "doc_id", "row") == [
        (doc_id, "rubbish") for doc_id in (None, 1, 3, 4, 5)
    ]


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(make_documents_df(spark, []), threshold=0)
