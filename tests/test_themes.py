"""Tests for classifying campaign themes into products and families."""

import pytest

from funnelwright import jobs
from funnelwright.operators import themes as theme_rules
from funnelwright.operators.classify import with_family, with_product
from funnelwright.operators.themes import ThemeRules
from tests.support.results import rows
from tests.support.tables import make_df, lead, make_table_df, write_tables

RULES = [
    (1, "set", "BETA", False, "B", "ONE"),
    (2, "set", "ALPHA", False, "A", "TWO"),
    (3, "set", "GAM", True, "G", None),
    (4, "set", "IO+", True, "I", "ONE"),
    (5, "set", "Z", True, "Z", None),
    (6, "set", "\\E(", True, "E", None),
    (0, "other set", "A", False, "other", None),
]


@pytest.fixture(params=[100, 0], ids=["inline", "joined"])
def check(request, spark, monkeypatch):
    """Return a helper that asserts a classifier assigns each theme its expected label in the given column."""
    monkeypatch.setattr(theme_rules, "INLINE_RULES", request.param)

    def assert_labels(classifier, column, expected, rules=RULES):
        themes_df = make_df(
            spark, "first_theme string", [(theme,) for theme in expected]
        )
        labelled_df = classifier(
            themes_df, ThemeRules(make_table_df(spark, "theme_rules", rules)), "set"
        )
        actual = rows(labelled_df, "first_theme", column)
        assert dict(actual) == expected and len(actual) == len(expected)

    return assert_labels


def test_first_matching_theme_rule_takes_precedence(check):
    expected = {
        "Alpha Beta Suite": "B",
        "alphabet": "A",
        "gam - logs": "G",
        "éGAMé": "G",
        "IO+ Tools": "I",
    }
    expected |= {"z": "Z", "😀 \\e(": "E"} | dict.fromkeys(
        ["Gaming", "GAM_1", "IOO Tools", "", None]
    )
    check(with_family, "sub_family", expected)
    check(with_family, "family", {"Alpha Beta": "ONE", "GAM IO+": None})
    check(with_family, "sub_family", {"Alpha": None}, rules=[])


def test_unmatched_themes_keep_their_name_but_get_no_family(check):
    rules = [(1, "set", "GAM", True, "GAM", "SIEM")]
    check(
        with_product,
        "theme_product",
        {"gam - Logs": "GAM", "Gaming": "Gaming", None: None},
        rules,
    )
    check(
        with_family, "family", {"gam - Logs": "SIEM", "Gaming": None, None: None}, rules
    )


def test_supports_large_rule_sets(spark, tmp_path):
    rules = [(i, "product7", f"{i}X", True, f"P{i}", None) for i in range(5001)]
    leads = [lead(first_theme=theme) for theme in ("5000x", "77x 12x", "5001x")]
    enriched_df = jobs.lead_enrichment(
        spark, write_tables(tmp_path, leads=leads, theme_rules=rules)
    )
    assert rows(enriched_df, "theme_product") == [("5001x",), ("P12",), ("P5000",)]
