"""Test column expressions against hand-picked cases and pure Python reference implementations."""

import unicodedata
from datetime import date
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from funnelwright import DEFAULT_RULES
from funnelwright.functions.dates import (
    parse_crm_date,
    parse_month_prefix,
    get_period_label,
)
from funnelwright.functions.numbers import rounded_quotient
from funnelwright.functions.pages import extract_page_locale, url_path
from funnelwright.functions.text import is_blank, normalize_text, phrases, words
from tests.support.results import values
from tests.support.tables import make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression on column ``x`` maps each dict key to its value."""

    def assert_mapping(expression, expected, data_type="string"):
        input_df = make_df(spark, f"x {data_type}", [(key,) for key in expected])
        assert dict(zip(expected, values(input_df, expression))) == expected

    return assert_mapping


def test_parse_crm_date_is_strict(check):
    valid = [
        "01 Jan 2026 12:00:00",
        "1 JAN 2026 12:00:00",
        " 1 jan 2026",
        "01 Jan 2026x",
    ]
    # Synthetic, deliberately malformed dates.
    invalid = [
        "31 Feb 2025 12:00:00",
        "00 Jan 2026",
        "2026-01-01",
        "1 June 2025",
        "1 Jan 20260",
        "1 Jan 02026",
    ]
    invalid += [
        "1 Jan -2026",
        "1 Jan +2026",
        "+1 Jan 2026",
        "1  Jan 2026",
        "\t1 Jan 2026",
        "1 Jan 26",
        "n/a",
        "",
        None,
    ]
    check(
        parse_crm_date("x"),
        dict.fromkeys(valid, date(2026, 1, 1)) | dict.fromkeys(invalid),
    )


def test_parse_month_prefix_uses_first_seven_characters(check):
    valid = ["2025-03-05", "2025-03", "2025-03-99 junk"]
    # Synthetic, deliberately malformed months.
    invalid = [
        "05/03/2025",
        "2025-13-01",
        "2025-00-01",
        "2025-3-05",
        "2025-3",
        " 2025-03",
        "2025",
        "",
        None,
    ]
    check(
        parse_month_prefix("x"),
        dict.fromkeys(valid, date(2025, 3, 1)) | dict.fromkeys(invalid),
    )


def test_period_bounds_are_inclusive(check):
    expected = {
        date(2023, 12, 1): None,
        date(2025, 12, 1): "2025",
        date(2026, 6, 1): "H12026",
        date(2026, 7, 1): None,
    }
    check(get_period_label("x", DEFAULT_RULES.periods), expected, "date")


def test_normalize_text_trims_only_leading_and_trailing_whitespace(check):
    check(
        normalize_text("x"),
        {
            "\t Été  Promo\xa0\u3000": "été  promo",
            "\u200bA": "\u200ba",
            " \n": "",
            None: None,
        },
    )
    check(is_blank("x"), {None: True, "": True, "\xa0\t": True, " a": False})


def test_whitespace_matches_unicode_definition(spark):
    characters = [chr(code_point) for code_point in range(0xD800)]
    expected = [
        char in "\t\n\v\f\r\x85" or unicodedata.category(char).startswith("Z")
        for char in characters
    ]
    text_df = make_df(
        spark,
        "alone string, inside string",
        [(char, f"a{char}b") for char in characters],
    )
    for is_space in (
        is_blank("alone"),
        normalize_text("alone") == "",
        F.size(words("inside")) == 2,
    ):
        assert values(text_df, is_space) == expected


def test_long_text_is_not_truncated(spark):
    body = "a😀" * 200_000 + " \n" * 200_000 + "z"
    text_df = make_df(spark, "x string", [(" " * 200_000 + body + "\xa0" * 200_000,)])
    assert values(text_df, normalize_text("x") == body) == [True]
    assert values(
        text_df, F.transform(phrases(words("x")), lambda phrase: F.length(phrase))
    ) == [[400_000, 1, 400_002]]


def test_phrases_returns_distinct_unigrams_and_bigrams(check):
    expected = {
        " Log\tAUDIT\xa0log  audit.": [
            "audit",
            "audit log",
            "audit.",
            "log",
            "log audit",
            "log audit.",
        ],
        "a a a": ["a", "a a"],
        "one": ["one"],
        " ": [],
        None: None,
    }
    check(F.sort_array(phrases(words("x"))), expected)


def test_extract_url_path(check):
    expected = {
        "/IT/a/?x=1#y": "/it/a",
        "/a#b?c/": "/a",
        "/": "",
        "/a//": "/a/",
        "/a/\n": "/a/\n",
    }
    check(url_path("x"), expected | dict.fromkeys(["https://x.example/a", "", None]))


def test_extract_page_locale_matches_entire_first_segment(check):
    no_locale_cases = dict.fromkeys(
        ["/items", "/it?x=1", "it/a", "//it", "/a/it/", None]
    )
    check(
        extract_page_locale("x", DEFAULT_RULES.locales),
        {"/it": "it", "/IT/a": "it", "/latam/": "latam"} | no_locale_cases,
    )


def test_rounded_quotient_is_exact_and_rounds_half_away_from_zero(spark):
    pairs = [
        *product(range(-12, 13), range(-5, 6)),
        (2**61 + 1, 2),
        (2**62 - 1, 2**63 - 1),
    ]

    def compute_expected(numerator, denominator):
        if denominator:
            quotient = Fraction(numerator, denominator)
            return int(quotient + Fraction(1 if quotient > 0 else -1, 2))

    actual = values(make_df(spark, "a long, b long", pairs), rounded_quotient("a", "b"))
    assert actual == [compute_expected(*pair) for pair in pairs]
