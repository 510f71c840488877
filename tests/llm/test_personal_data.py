"""Test PII detection against reference regexes, and pattern bootstrapping. All addresses and numbers are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

from hypothesis import given, settings
from hypothesis import strategies as st

from funnelwright.llm.mentions import (
    find_candidate_spans,
    find_known_spans,
    looks_generated,
    shape_of,
)
from funnelwright.llm.personal_data import find_personal_data, redact
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tests.support.results import in_order, rows

TEXT_FRAGMENTS = [
    *"a@.-_+ ()é0",
    "255",
    "256",
    "4111",
    "1111",
    "b.c",
    "x@y.z",
    "1.2",
    "+1 (555) ",
    "4111111111111111",
]


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        return (
            sum(
                digit * 2 % 9 or digit if i % 2 else digit
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], list(detectors).index(span[0])))


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_known_spans_match_reference_regexes(text):
    known = find_known_spans(text)
    assert known == reference_spans(text)
    candidate_offsets = [
        i
        for _, start, end in find_candidate_spans(text, known)
        for i in range(start, end)
    ]
    assert len(candidate_offsets) == len(
        set(candidate_offsets)
        - {i for _, start, end in known for i in range(start, end)}
    )


def test_long_runs_take_linear_time():
    text = f"{'a' * 300_000} {'7' * 300_000}, {'0' * 5_000}.0.0.1 ann@mail.example"
    assert [span[0] for span in find_known_spans(text)] == ["ip", "email"]
    assert len(list(find_candidate_spans(text, find_known_spans(text)))) == 1


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    rng = random.Random(9)
    handles = [f"user_{i:03}" for i in range(16)]
    phrases = [
        ("Reach me: {}", f"person{i}@mail.example", "[email]") for i in range(120)
    ]
    phrases += [("reach me {}", handle, "[identifier]") for handle in handles]
    phrases += [
        ("login={}", handle, "[identifier]") for handle in [*handles, "XK-4471-QZ"]
    ]
    # These contexts mostly precede ordinary words or a single seed, so they must not become trusted patterns.
    phrases += [("the {}", f"10.0.0.{i}", "[ip]") for i in range(5)]
    phrases += [
        ("the {}", word, word) for word in [*generate_words(rng, 40), "2026-07-01"]
    ]
    phrases += [("write {}", "desk@mail.example", "[email]")] * 30 + [
        ("write {}", "chapter12", "chapter12")
    ]
    phrases += [("😀 {}", "10.0.0.1@mail.example", "[email]")]

    input_rows, expected = [], []
    for doc_id, (phrase, value, mask) in enumerate(phrases):
        template = f"{' '.join(generate_words(rng, 30))} {phrase} {' '.join(generate_words(rng, 30))}"
        input_rows.append((doc_id or None, template.format(value)))
        expected.append((doc_id or None, template.format(mask)))
    edge_cases = [(1, text) for text in EDGE_CASE_TEXTS]
    result_df = find_personal_data(
        make_documents_df(
            spark,
            input_rows + input_rows[:2] + edge_cases,
            clashing="spans row kind start",
        )
    )
    assert rows(redact(result_df), "doc_id", "text") == in_order(
        expected + expected[:2] + edge_cases
    )


def test_seeds_discover_short_identifiers_far_from_context_words(spark):
    customer_ids = [f"A{i:04}" for i in range(200)]
    gap = " " * 500
    input_rows = [
        (doc_id, f"é customer{gap}{customer_id}")
        for doc_id, customer_id in enumerate(customer_ids)
    ]
    # A digit that mostly occurs in other contexts matches the pattern only by chance.
    non_pii_rows = [(200, "é customer 7"), (201, "page 7"), (202, "line 7")]
    span = {"kind": "identifier", "start": 510, "end": 515}
    result_df = find_personal_data(
        make_documents_df(spark, input_rows + non_pii_rows), seeds=customer_ids[:4]
    )
    assert rows(result_df, "doc_id", "spans") == [
        (doc_id, [span] * (doc_id < 200)) for doc_id in range(203)
    ]


def reference_bootstrap(texts: list[str], seeds: list[str]) -> list[list[tuple]]:
    """Return the PII spans of each text by scoring patterns and instances in plain Python dictionaries."""
    pattern_counts = defaultdict(Counter)
    ngram_counts = Counter()
    candidate_counts = Counter()
    auto_trusted = set()
    spans = []
    for text in texts:
        words, known = re.findall("[A-Z0-9]+", text.upper()), reference_spans(text)
        ngram_counts.update([*zip(words), *pairwise(words)])
        spans.append(
            sorted(
                [*known, *find_candidate_spans(text, known)], key=lambda span: span[1]
            )
        )
        for kind, start, end in spans[-1]:
            value = text[start:end]
            before, after = (
                re.findall("[A-Z0-9]+", side.upper())
                for side in (text[:start], text[end:])
            )
            for pattern in {
                ("<", *before[-1:]),
                ("<", *before[-2:]),
                (">", *after[:1]),
                (">", *after[:2]),
            }:
                pattern_counts[pattern][value] += 1
            candidate_counts[value] += kind == "identifier"
            auto_trusted |= (
                {value} if kind != "identifier" or looks_generated(value) else set()
            )

    trusted = dict.fromkeys(seeds, 1)
    while True:
        scores, discovered = trusted | dict.fromkeys(auto_trusted, 1), {}
        for pattern, counts in pattern_counts.items():
            known, unknown = (
                counts.keys() & scores.keys(),
                counts.keys() - scores.keys(),
            )
            discount = sum(
                counts[instance]
                * (1 if shape_of(instance) in map(shape_of, known) else 0.75)
                for instance in unknown
            )
            adjusted_count = max(ngram_counts[pattern[1:]], counts.total()) - discount
            confidence = sum(
                scores[instance] * counts[instance] for instance in known
            ) / (adjusted_count + 1)
            if pattern[1:] and len(known) >= 3 and round(confidence, 9) >= 0.7:
                eligible = (
                    instance
                    for instance in counts
                    if 0
                    < candidate_counts[instance]
                    <= counts[instance] * 2 ** (len(instance) - 1)
                )
                discovered |= {
                    instance: max(confidence, discovered.get(instance, 0))
                    for instance in eligible
                    if instance not in trusted
                }
        if not discovered:
            return [
                [
                    span
                    for span in doc_spans
                    if span[0] != "identifier" or text[span[1] : span[2]] in trusted
                ]
                for text, doc_spans in zip(texts, spans)
            ]
        trusted |= discovered


def test_bootstrapping_matches_reference_implementation(spark):
    rng = random.Random(14)
    value_factories = [
        lambda: f"p{rng.randrange(99)}@mail.example",
        lambda: f"{rng.getrandbits(128):032x}",
        lambda: f"u_{rng.randrange(60)}",
        lambda: f"K-{rng.randrange(100, 160)}",
        lambda: str(rng.randrange(12)),
        lambda: generate_words(rng, 1)[0],
    ]
    texts = []
    for context in ("".join(letters) for letters in product("qxy", repeat=4)):
        weights = [rng.random() ** 5 for _ in value_factories]
        for make_value in rng.choices(value_factories, weights, k=rng.randint(2, 14)):
            texts.append(
                " ".join(
                    [
                        *generate_words(rng, rng.randrange(3)),
                        context,
                        make_value(),
                        *generate_words(rng, rng.randrange(3)),
                    ]
                )
            )

    seeds = [f"K-{i}" for i in range(100, 110)]
    expected = reference_bootstrap(texts, seeds)
    actual = rows(
        find_personal_data(
            make_documents_df(spark, list(enumerate(texts))), seeds=seeds
        ),
        "doc_id",
        "spans",
    )
    assert [
        [tuple(span.values()) for span in doc_spans] for _, doc_spans in actual
    ] == expected
    num_discovered = sum(
        doc_spans[0][0] == "identifier" for doc_spans in expected if doc_spans
    )
    assert (
        100
        < num_discovered
        < sum(any(find_candidate_spans(text, find_known_spans(text))) for text in texts)
        - 50
    )
