"""Tests comparing approximate distinct counts and heavy hitter estimates with exact counts."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import pytest

from funnelwright import jobs
from funnelwright.months import start_of_year, shift_month
from funnelwright.operators.heavy_hitters import find_heavy_hitters
from tests.support.results import rows
from tests.support.tables import make_df, lead, write_tables

MARKETS = {"Italy": "Italy", "Malta": "Rest Of Europe"}
MONTHS = [
    date(2024, 2, 1),
    date(2024, 3, 1),
    date(2024, 12, 1),
    date(2025, 1, 1),
    date(2025, 2, 1),
]


def is_close(estimate, distinct_values):
    return abs(estimate - len(distinct_values)) <= max(0.05 * len(distinct_values), 3)


@pytest.fixture(scope="module")
def visits():
    """Generate (person, month, country, traffic group, converted) tuples, with too many people for exact sketches."""
    rng = random.Random(4)
    people = ["", *(f"p{number}" for number in range(25_000))]
    choices = [people, MONTHS, list(MARKETS), ["Direct", None], [True, False, False]]
    return [tuple(map(rng.choice, choices)) for _ in range(50_000)]


@pytest.fixture(scope="module")
def data(visits, tmp_path_factory):
    leads = [
        lead(
            person,
            month,
            1 if is_converted else None,
            country=country,
            traffic_group=group,
        )
        for person, month, country, group, is_converted in visits
    ]
    excluded_leads = [
        lead(None, "2024-06-01"),
        lead("x", "2024-06-01", country="India"),
        lead("x", created_raw=""),
    ]
    return write_tables(tmp_path_factory.mktemp("visits"), leads=leads + excluded_leads)


def test_cube_estimates_are_within_tolerance(spark, visits, data):
    people = defaultdict(set)
    converted = defaultdict(set)
    for person, month, country, group, is_converted in visits:
        dimensions = (MARKETS[country], str(month.year), group)
        for grouping_id, rollup_mask in enumerate(product([False, True], repeat=3)):
            key = (
                grouping_id,
                *(
                    None if is_rolled_up else value
                    for is_rolled_up, value in zip(rollup_mask, dimensions)
                ),
            )
            people[key].add(person)
            converted[key].update([person] if is_converted else [])
    cube = {row[:4]: row[4:] for row in rows(jobs.approx_people_cube(spark, data))}
    assert cube.keys() == people.keys()
    assert all(
        is_close(leads, people[key]) and is_close(conversions, converted[key])
        for key, (leads, conversions) in cube.items()
    )


def test_period_estimates_are_within_tolerance_and_sketches_are_compact(
    spark, visits, data, tmp_path
):
    def get_distinct_people(market, start_month, end_month):
        return {
            person
            for person, month, country, *_ in visits
            if MARKETS[country] == market and start_month <= month <= end_month
        }

    actual = rows(jobs.approx_ytd_people(spark, data, out=tmp_path))
    assert [row[:2] for row in actual] == list(product(MARKETS.values(), MONTHS))
    for market, month, *estimates in actual:
        for estimate, start_month in zip(
            estimates, (month, start_of_year(month), shift_month(month, -11))
        ):
            assert is_close(estimate, get_distinct_people(market, start_month, month))
    sketches = rows(spark.read.parquet(str(tmp_path / "people_sketches")), "sketch")
    assert all(
        len(sketch) < 17_000 and b"mail.example" not in sketch for (sketch,) in sketches
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_heavy_hitters_satisfy_error_bounds(spark, configure, partitions):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    rng = random.Random(5)
    weighted_rows = [
        (rng.choice("ab"), f"v{int(rng.paretovariate(0.4))}", rng.randint(1, 9))
        for _ in range(6000)
    ] + [("c", "only", 2)]
    weights, totals = Counter(), Counter()
    for group, value, weight in weighted_rows:
        weights[group, value] += weight
        totals[group] += weight

    partitioned_df = make_df(
        spark, "g string, v string, w long", weighted_rows
    ).repartition(partitions)
    actual = rows(
        find_heavy_hitters(partitioned_df, "g", "v", "w", capacity=30, prune_every=200)
    )
    for group, value, total, estimate in actual:
        assert total == totals[group]
        assert 0 <= weights[group, value] - estimate <= total / 31
    assert {
        key for key, weight in weights.items() if weight > 2 * totals[key[0]] / 31
    } <= {row[:2] for row in actual}


def test_frequent_search_terms_include_all_frequent_and_exclude_rare_terms(
    spark, tmp_path
):
    quarter = date(2026, 1, 1)
    clicks = [
        ("log audit", 60),
        (" LOG audit\t", 40),
        ("log  audit", 79),
        ("top", 821),
        ("", 900),
        (None, 900),
        ("no", -5),
    ]
    clicks += [(f"rare {number}", 2) for number in range(9500)]
    data_dir = write_tables(
        tmp_path,
        search_terms=[(quarter, 1, term, count, 1, 1, 0) for term, count in clicks],
    )
    [(_, first_term, total, borderline_estimate), (_, second_term, _, top_estimate)] = (
        rows(jobs.approx_frequent_search_terms(spark, data_dir))
    )
    assert (first_term, second_term, total) == ("log audit", "top", 20_000)
    assert 80 <= borderline_estimate <= 100 and 801 <= top_estimate <= 821
