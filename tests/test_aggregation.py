"""Tests for the funnel aggregation, totals, reshape, comparison and ranking operators."""

from collections import defaultdict
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from funnelwright.operators import comparison, ranking, reshape, totals
from funnelwright.operators.funnel import (
    aggregate_funnel,
    aggregate_funnel_by_period,
    aggregate_funnel_by_horizon,
)
from tests.support.results import rows, values
from tests.support.tables import make_df, lead, spend, make_table_df

LEAD_ROWS = st.lists(
    st.tuples(
        st.sampled_from(["x", "y", None]),
        st.sampled_from(["a", "A", "", None]),
        st.sampled_from(["converted", "open", None]),
    ),
    min_size=1,
    max_size=25,
)


@given(LEAD_ROWS)
@settings(max_examples=12, deadline=None, derandomize=True, database=None)
def test_funnel_and_grand_total_match_distinct_counts(spark, lead_rows):
    emails_by_group = defaultdict(lambda: (set(), set()))
    for place, email, status in lead_rows:
        for emails, converted in (emails_by_group[place, 0], emails_by_group[None, 1]):
            emails.add(email)
            converted.add(email if status == "converted" else None)
    expected = {
        (*key, len(emails - {None}), len(converted - {None}))
        for key, (emails, converted) in emails_by_group.items()
    }
    leads_df = make_df(
        spark, "place string, email string, status string", lead_rows * 2
    ).repartition(3)
    assert set(rows(aggregate_funnel(leads_df, ["place"], totals=[[]]))) == expected


def test_null_emails_are_not_counted_but_their_group_is_kept(spark):
    leads = [
        lead("ann"),
        lead("ann", lag=3),
        lead(None, lag=3),
        lead(None, country="Malta"),
    ]
    assert rows(
        aggregate_funnel(make_table_df(spark, "leads", leads), ["country"])
    ) == [("Italy", 1, 1), ("Malta", 0, 0)]


def test_conversion_is_counted_only_in_its_period(spark):
    leads = [
        lead("ann", "2024-12-31"),
        lead("ann", "2025-01-01", lag=1),
        lead("bo", "2026-07-01", lag=1),
    ]
    assert rows(
        aggregate_funnel_by_period(make_table_df(spark, "leads", leads), ["country"])
    ) == [("Italy", 1, 1, 0, 0, 1, 0)]


def test_horizons_are_cumulative_and_inclusive(spark):
    leads = [lead(f"p{lag}", lag=lag) for lag in (-1, 0, 30, 31, 90, 91)] + [
        lead("undated", lag=1, converted_raw=None)
    ]
    leads += [lead("twice", lag=lag, country="Malta") for lag in (-3, 45)]
    counts_df = aggregate_funnel_by_horizon(
        make_table_df(spark, "leads", leads), ["country"], [30, 60, 90]
    )
    assert rows(counts_df) == [("Italy", 7, 2, 3, 4), ("Malta", 1, 0, 1, 1)]


def test_additive_total_double_counts_and_distinct_total_deduplicates(spark):
    leads_df = make_table_df(
        spark, "leads", [lead("ann"), lead("ann", country="Malta")]
    )
    rollup_df = totals.rollup_totals(
        aggregate_funnel(leads_df, ["country"]), ["country"], [], ["leads"]
    )
    assert rows(rollup_df) == [
        (None, True, 2),
        ("Italy", False, 1),
        ("Malta", False, 1),
    ]
    assert values(
        aggregate_funnel(leads_df, ["country"], totals=[[]]).filter("rolled_up = 1"),
        "leads",
    ) == [1]


def test_spend_is_rounded_after_summing(spark):
    spend_df = make_table_df(
        spark,
        "spend",
        [spend("-0.25", "1.25")] * 2 + [spend(None, None, product="BETA")],
    )
    assert rows(totals.aggregate_spend(spend_df, ["product"])) == [
        ("ALPHA", 3, -1),
        ("BETA", None, None),
    ]


def test_densify_fills_gaps_and_preserves_existing_nulls(spark):
    metrics_df = make_df(
        spark,
        "place string, year int, cost long",
        [(None, 1, 5), (None, 2, None), ("a", 9, 7)],
    )
    assert rows(reshape.densify(metrics_df, ["place"], "year", [1, 2])) == [
        (None, 1, 5),
        (None, 2, None),
        ("a", 1, 0),
        ("a", 2, 0),
    ]


def test_full_outer_join_is_null_safe(spark):
    left_df = make_df(spark, "k string, a long", [(None, 1), ("x", 2)])
    right_df = make_df(spark, "k string, b long", [(None, 3)])
    assert rows(reshape.full_outer_join(["k"], left_df, right_df)) == [
        (None, 1, 3),
        ("x", 2, None),
    ]


def test_pivots_have_a_column_for_every_requested_value(spark):
    metrics_df = make_df(
        spark,
        "year int, place string, leads long",
        [(1, "Saudi Arabia", 5), (1, "other", 9)],
    )
    wide_df = reshape.pivot_measures(
        metrics_df, ["year"], "place", ["Saudi Arabia", "Italy"], ["leads"]
    )
    assert (wide_df.columns, rows(wide_df)) == (
        ["year", "saudi_arabia_leads", "italy_leads"],
        [(1, 5, 0)],
    )
    transposed_df = reshape.transpose_metrics(
        metrics_df,
        ["year"],
        {"n": F.col("leads"), "2n": F.col("leads") * 2},
        "place",
        ["other"],
    )
    assert rows(transposed_df) == [("2n", 1, 18), ("n", 1, 9)]


def test_comparison_windows(spark):
    months = [
        date(2025, 2, 1),
        date(2025, 3, 1),
        date(2026, 1, 1),
        date(2026, 3, 1),
        None,
    ]
    months_df = make_df(spark, "month date", [(month,) for month in months])
    assert rows(
        comparison.with_comparison_window(
            months_df, "month", date(2026, 2, 1), ytd=True
        )
    ) == [
        (date(2025, 2, 1), "prior", "month"),
        (date(2025, 2, 1), "prior", "ytd"),
        (date(2026, 1, 1), "current", "ytd"),
    ]


def test_missing_months_do_not_shift_the_prior_year(spark):
    series = [
        (None, date(2024, 3, 1), 1),
        (None, date(2025, 3, 1), 2),
        (None, date(2025, 4, 1), 3),
    ]
    comparison_df = comparison.with_prior_year(
        make_df(spark, "k string, month date, n long", series), ["k"], "month", ["n"]
    )
    assert rows(comparison_df, "n", "prior_n") == [(1, None), (2, 1), (3, None)]


def test_trends_use_the_unrounded_change(spark):
    expected = {
        (110, 100): "up",
        (99, 90): "up",
        (90, 100): "down",
        (1096, 1000): "flat",
        (5, 0): "flat",
        (0, 5): "down",
    }
    yoy_df = comparison.with_yoy(
        make_df(spark, "now long, past long", expected), "now", "past"
    )
    assert values(comparison.with_trend(yoy_df, 10), "trend") == list(expected.values())


def test_ties_are_resolved_by_tiebreak_columns_with_nulls_first(spark):
    metrics_df = make_df(
        spark,
        "place string, name string, n long",
        [("x", "b", 5), ("x", None, 5), ("x", "a", 5), ("y", "c", 9)],
    )
    assert rows(
        ranking.top_k(metrics_df, ["place"], "n", 2, ["name"]), "name", "rank"
    ) == [(None, 1), ("a", 2), ("c", 1)]
    assert rows(ranking.top_k(metrics_df, [], "n", 2, ["name"]), "rank", "name") == [
        (1, "c"),
        (2, None),
    ]
    assert values(
        ranking.sort_report(metrics_df, ["name"], largest_first="n"), "name"
    ) == ["c", None, "a", "b"]
    assert values(
        ranking.sort_by_custom_order(metrics_df, "name", ["b", "a"], then=["name"]),
        "name",
    ) == ["b", "a", None, "c"]
