"""Test substring deduplication against a brute-force count of every window."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from funnelwright.llm import buckets, substrings
from funnelwright.llm.substrings import remove_repeated_passages
from funnelwright.llm.words import TokenizedTexts, window_hashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_words,
    spaced_words,
)
from tests.support.results import in_order, rows


def brute_force_repeated_spans(input_rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [spaced_words(text) for _, text in input_rows]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = []
    for (doc_id, _), words, ngrams in zip(input_rows, tokenized, ngrams_by_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        results.append((doc_id, len(words), len(removed), kept_text))
    return in_order(results)


@pytest.mark.parametrize(("window", "minimiser"), [(35, 5), (3, 3), (1, 1)])
def test_removes_words_in_duplicate_windows(spark, monkeypatch, window, minimiser):
    monkeypatch.setattr(buckets, "HOT_FROM_SIGHTINGS", 20)
    rng = random.Random(7)
    passage, exact_window, too_short, self_repeated, long_doc = (
        generate_words(rng, length) for length in (120, 35, 34, 40, 20_000)
    )
    corpus = [
        generate_words(rng, rng.randrange(60))
        + passage
        + generate_words(rng, rng.randrange(60))
        for _ in range(60)
    ]
    corpus += [
        [f"in{copy}", *shared, f"out{copy}"]
        for shared in (exact_window, too_short)
        for copy in range(2)
    ]
    corpus += [
        self_repeated + ["between"] + self_repeated,
        ["echo"] * 35,
        ["again"] * 36,
        long_doc,
        replace_random_words(rng, long_doc, 300),
    ]
    corpus += [[word.upper() for word in exact_window]]
    input_rows = list(
        enumerate(
            [rng.choice([" ", "\n", " \t"]).join(words) for words in corpus]
            + EDGE_CASE_TEXTS
        )
    )
    input_rows += [(900, " ".join(generate_words(rng, 50)))] * 2 + [
        (None, " ".join(passage)),
        (None, "alone"),
        (0, "same id"),
    ]

    docs_df = make_documents_df(
        spark, input_rows, clashing="row starts n_words id_hash"
    )
    result_df = remove_repeated_passages(docs_df, window=window, minimiser=minimiser)
    assert rows(
        result_df, "doc_id", "n_words", "n_removed", "kept_text"
    ) == brute_force_repeated_spans(input_rows, window)


def test_task_shuffles_two_copies_of_frequent_passage_and_marks_duplicates_in_any_order():
    text = " ".join(generate_words(random.Random(1), 35))
    hashes = TokenizedTexts(pa.array([text])).hashes()
    skew_stats = substrings._SkewStats(
        hot=pd.Index(window_hashes(hashes, 5)),
        copied=pd.Index(window_hashes(hashes, 35)),
    )

    def summarize_shuffle_output(ids):
        batch = pa.record_batch(
            {"id_hash": ids, "text_hash": ids, "text": [text] * len(ids)}
        )
        strings, origins = substrings._unpack_super_kmers(
            substrings._pack_super_kmers(35, 5, skew_stats, 50, [batch[:1], batch[1:]])
        )
        return np.count_nonzero(strings), sorted(
            origins[~strings.astype(bool)]["id_hash"]
        )

    assert (
        summarize_shuffle_output(list(range(100)))
        == summarize_shuffle_output(list(range(100))[::-1])
        == (2, list(range(100)))
    )


def test_super_kmers_group_windows_and_avoid_hot_minimisers():
    rng = random.Random(2)
    phrases = [generate_words(rng, 25) for _ in range(8)]
    tokenized = TokenizedTexts(
        pa.array(
            [
                " ".join(generate_words(rng, 50) + phrase + generate_words(rng, 50))
                for phrase in phrases * 100
            ]
        )
    )
    hot_hashes = pd.Index(
        window_hashes(TokenizedTexts(pa.array(map(" ".join, phrases))).hashes(), 5)
    )
    _, window_counts, minimisers, _ = substrings._build_super_kmers(
        tokenized, 35, 5, substrings._SkewStats(hot_hashes)
    )
    assert window_counts.mean() > 10
    assert max(Counter(minimisers.tolist()).values()) < 10
    baseline = substrings._build_super_kmers(
        tokenized, 35, 5, substrings._SkewStats(hot_hashes[:0])
    )
    assert max(Counter(baseline.routes.tolist()).values()) > 50


def test_binary_vocabulary_is_deduplicated_exactly_without_bucket_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(buckets, "HOT_FROM_SIGHTINGS", 20)
    monkeypatch.setattr(substrings, "WINDOWS_PER_BUCKET", 4000)
    rng = random.Random(4)
    corpus = [
        rng.choices("01", weights, k=300) for weights in [(1, 1), (1, 1), (30, 1)] * 40
    ]
    corpus += [generate_words(rng, 20) + words[40:140] for words in corpus[:10]]
    input_rows = list(enumerate(map(" ".join, corpus)))
    docs_df = make_documents_df(spark, input_rows)
    result_df = remove_repeated_passages(docs_df)
    assert rows(
        result_df, "doc_id", "n_words", "n_removed", "kept_text"
    ) == brute_force_repeated_spans(input_rows, 35)

    def max_bucket_size(skew_stats):
        """Return the largest number of windows that any bucket has to hold and sort."""
        ids, texts = map(list, zip(*input_rows))
        [packed_batch] = substrings._pack_super_kmers(
            35,
            5,
            skew_stats,
            num_buckets,
            [pa.record_batch([ids, ids, texts], columns)],
        )
        unpacked_buckets = (
            substrings._unpack_super_kmers([packed_batch[i : i + 1]])
            for i in range(len(packed_batch))
        )
        return max(
            origins["windows"][strings.astype(bool)].sum()
            for strings, origins in unpacked_buckets
        )

    (skew_stats, num_buckets), columns = substrings._profile_skew(
        docs_df.select("text"), 35, 5
    ), ["id_hash", "text_hash", "text"]
    assert (
        max_bucket_size(skew_stats) < 2000
        and max_bucket_size(substrings._SkewStats(skew_stats.hot)) > 8000
    )
