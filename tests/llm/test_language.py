"""Cross-parsing against substring search, and language identification on made-up languages."""

import random
from math import log2
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelwright.llm import cross_parsing
from funnelwright.llm.cross_parsing import Lanes, Parser, normalize_texts
from funnelwright.llm.language import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from tests.llm.corpus import make_documents_df, generate_words
from tests.support.results import rows
from tests.support.tables import make_df

LABELLED_SCHEMA = "text string, lang string"


def brute_force_phrase_count(text: bytes, sample: bytes) -> int:
    count = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in sample:
            length += 1
        text, count = text[length:], count + 1
    return count


@settings(deadline=None, database=None)
@given(
    st.text("abc é", max_size=60),
    st.lists(st.text("abcd É1", max_size=30), max_size=4),
    st.integers(1, 30),
    st.sampled_from([(1, 1), (7, 2), (256, 48)]),
)
def test_the_automaton_counts_the_phrases_of_a_greedy_parse_in_lanes_of_any_size(
    sample, texts, repeats, sizes
):
    array = pa.array([text * repeats for text in texts], pa.string())
    expected = [
        brute_force_phrase_count(text, sample.encode())
        for text in normalize_texts(array)
    ]
    with patch.multiple(cross_parsing, LANE=sizes[0], RUN_UP=sizes[1]):
        assert Parser.of(sample.encode()).phrases(Lanes.of(array)).tolist() == expected


def test_a_phrase_may_be_as_long_as_the_sample_and_a_parse_need_never_fall_into_step():
    text = pa.array([" ".join(generate_words(random.Random(2), 3000))])
    assert Parser.of(normalize_texts(text)[0]).phrases(Lanes.of(text)).tolist() == [1]
    assert Parser.of(b"a" * 101).phrases(
        Lanes.of(pa.array(["a" * 1_010_000]))
    ).tolist() == [10_002]


def test_predictions_are_those_of_searching_the_whole_samples(spark):
    rng = random.Random(5)
    letters = {"aa": "abcde  ", "bb": "bcdef  ", "cc": "aaceéf "}
    samples = {
        lang: "".join(rng.choices(own, k=rng.randint(600, 3000)))
        for lang, own in letters.items()
    }
    texts = [
        "e" + "".join(rng.choices(own, k=rng.choice([3, 12, 900])))
        for own in [*letters.values(), "bcde "] * 15
    ]

    def plain(text):
        return f" {' '.join(text.split())} ".encode()

    def bits(text, lang):
        return brute_force_phrase_count(plain(text), plain(samples[lang])) * log2(
            len(plain(samples[lang])) + 1
        )

    model = train_language_model(
        make_df(
            spark, LABELLED_SCHEMA, [(text, lang) for lang, text in samples.items()]
        )
    )
    expected = [min(letters, key=lambda lang: bits(text, lang)) for text in texts]
    found = identify_language(make_documents_df(spark, list(enumerate(texts))), model)
    assert rows(found, "doc_id", "lang_pred") == list(enumerate(expected))


def test_whole_texts_decide_and_unreadable_ones_score_nothing(spark):
    rng = random.Random(8)

    def forward(length):
        return " ".join(generate_words(rng, length))

    labelled = [(forward(80), "fw") for _ in range(40)] + [
        (forward(80)[::-1], "bw") for _ in range(20)
    ]
    labelled += [(None, "xx"), ("123", "xx"), ("unlabelled", None), labelled[0]]
    model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, labelled), sample_rows=30
    )
    assert model.languages == ("bw", "fw")

    texts = [
        forward(30).upper(),
        forward(30)[::-1],
        forward(20_000) + forward(40_000)[::-1],
        None,
        "",
        "12 + 3 €",
    ]
    docs = make_documents_df(
        spark,
        [*enumerate(texts), (9, "漢字だけの文章です"), (None, None)],
        clashing="score row verdict",
    )
    *found, foreign = rows(
        identify_language(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1] for row in found] == ["und", "fw", "bw", "bw", "und", "und", "und"]
    assert [round(row[2], 3) for row in found] == [0, 1, 1, 1, 0, 0, 0]
    assert foreign[1] in model.languages and foreign[2] < 0.1


def test_books_are_learned_within_the_bound_and_a_tie_goes_to_the_first_language(spark):
    text = " ".join(generate_words(random.Random(1), 50_000))
    model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, [(text, "b"), (text, "a")]), model_bytes=20_000
    )
    assert (
        model.phrase_bits[0] == model.phrase_bits[1]
        and 7_500 < 2 ** model.phrase_bits[0] < 10_020
    )
    [verdict] = model.predict(pa.array([text])).to_pylist()
    assert verdict["lang_pred"] == "a" and 0 < verdict["score"] <= 0.5


def test_stray_labels_take_no_more_room_than_their_texts(spark):
    rng = random.Random(3)
    strays = [("ba de", f"stray{number}") for number in range(200)]
    labelled = [
        (" ".join(generate_words(rng, 100)), "main") for _ in range(200)
    ] + strays
    model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, labelled), model_bytes=20_000
    )
    assert len(model.languages) == 201 and 18_000 < 2 ** model.phrase_bits[0] < 20_000


def test_without_labels_every_text_is_undetermined(spark):
    model = train_language_model(make_df(spark, LABELLED_SCHEMA, [("words", None)]))
    assert model == LanguageModel()
    assert model.predict(pa.array(["words"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]
