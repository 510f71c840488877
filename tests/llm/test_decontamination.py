"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re
from collections import defaultdict

import pytest

from funnelwright.llm.decontamination import find_contamination, remove_contaminated
from funnelwright.operators import joins
from funnelwright.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    replace_random_words,
    generate_words,
)
from tests.support.results import in_order, rows, values
from tests.support.tables import make_df

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(doc_rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    results = []
    for doc_id, text in doc_rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in range(1, 11):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
                bool(hit_positions),
            )
        )
    return in_order(results)


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(3)
    questions = [
        generate_words(rng, length) for length in (2, 3, 7, 10, 11, 40, 40, 60)
    ]
    items = list(enumerate(map(" ".join, questions), start=5))
    items += [
        items[5],
        (100, items[5][1]),
        (None, "without any id"),
        (20, None),
        (21, "?!"),
        (22, "Élan"),
    ]
    items += [(23, "ΟΔΟΣ ΑΛΦΑ"), (24, "ha " * 12), (25, "straße eins")]
    texts = [
        "élan",
        "ÉLAN!",
        "ΟΔΟΣ.ΑΛΦΑ",
        "ha " * 9,
        "ha " * 30,
        "Without_any-ID",
        "STRASSE EINS",
        "Straße Eins",
    ]
    for _ in range(80):
        question = rng.choice(questions)
        excerpt = replace_random_words(
            rng,
            question[rng.randrange(3) :][: rng.choice([9, 10, 99])],
            rng.randrange(2),
        )
        words = (
            generate_words(rng, rng.randrange(4))
            + excerpt
            + generate_words(rng, rng.randrange(4))
            + rng.choice([[], *questions])
        )
        texts.append(
            rng.choice([" ", ", ", "_\n"]).join(
                rng.choice([word, word.upper()]) for word in words
            )
        )
    texts += [" ".join(generate_words(rng, 20_000) + questions[-1]), *EDGE_CASE_TEXTS]
    doc_rows = [
        *enumerate(texts),
        (4, texts[4]),
        (4, "another text"),
        (None, "ha " * 10),
        (None, "clean"),
    ]

    docs_df = make_documents_df(
        spark, doc_rows, clashing="row words shingle start n_hit"
    )
    result_df = find_contamination(docs_df, make_df(spark, ITEMS_SCHEMA, items))
    assert rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == brute_force_contamination(doc_rows, items)
    clean_df = remove_contaminated(docs_df, make_df(spark, ITEMS_SCHEMA, items))
    assert clean_df.dtypes == docs_df.dtypes
    assert rows(clean_df, "doc_id", "text") == rows(
        result_df.filter("NOT contaminated"), "doc_id", "text"
    )


@pytest.mark.parametrize("shingle", [1, 10])
def test_distinguishes_templated_items_at_any_shingle_size(spark, shingle):
    items = [
        (
            item_id,
            f"which of the {item_id} answers below is {item_id % 7} most likely right",
        )
        for item_id in range(300)
    ]
    doc_rows = [
        (doc_id, f"{'so ' * (doc_id % 12)}{text.upper()} {items[7][1]}")
        for doc_id, text in items[:40]
    ]
    doc_rows += [(50, "which of the 1 answers below is 2 most likely right")]
    result_df = find_contamination(
        make_documents_df(spark, doc_rows),
        make_df(spark, ITEMS_SCHEMA, items),
        shingle=shingle,
    )
    assert rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == brute_force_contamination(doc_rows, items)


def test_joining_counts_above_broadcast_limit_does_not_shuffle_text(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    docs_df = materialize(
        make_documents_df(spark, [(1, "x a b"), (2, "y")]), "documents"
    )
    result_df = find_contamination(docs_df, make_df(spark, ITEMS_SCHEMA, [(1, "a b")]))
    result_df.select("doc_id", "n_words", "n_hit").explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        re.search(r"\b(text|row)#", columns) for columns in exchange_inputs
    )


def test_merges_adjacent_hits_into_one_span(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, "x a b c y a b")]),
        make_df(spark, ITEMS_SCHEMA, [(1, "a b"), (2, "c")]),
    )
    assert values(result_df, "hit_spans") == [
        [{"start": 1, "end": 4}, {"start": 5, "end": 7}]
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, "some words")]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert rows(result_df, "n_words", "n_hit", "item_ids", "contaminated") == [
        (2, 0, [], False)
    ]
