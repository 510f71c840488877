"""Test bootstrap intervals against resampling, and monetary apportionment against exact arithmetic."""

import random
from decimal import Decimal

import numpy as np
import pytest

from funnelwright.operators.apportion import apportion
from funnelwright.operators.bootstrap import with_change_interval
from tests.support.results import in_order, rows
from tests.support.tables import make_df


def compute_change_intervals(spark, counts, confidence=0.95):
    indexed_counts = [
        (case_id, *case_counts) for case_id, case_counts in enumerate(counts)
    ]
    counts_df = make_df(
        spark,
        "id long, current_value long, prior_value long, shared_people long",
        indexed_counts,
    )
    return rows(with_change_interval(counts_df, confidence).drop("id"))


@pytest.mark.parametrize("confidence", [0.8, 0.95, 0.999])
def test_interval_bounds_match_poisson_bootstrap_percentiles(spark, confidence):
    rng = np.random.default_rng(1)
    num_resamples = 200_000
    counts = [(0, 0, 0), (4, 4, 4), (1, 0, 0), (0, 3, 0), (12, 9, 5), (70, 20, 10)]
    for current, prior, overlap, lower, upper, _ in compute_change_intervals(
        spark, counts, confidence
    ):
        weights = rng.poisson(1, (num_resamples, current + prior - overlap))
        changes = weights[:, :current].sum(axis=1) - weights[
            :, current - overlap :
        ].sum(axis=1)
        for bound, quantile in (
            (lower, (1 - confidence) / 2),
            (upper, (1 + confidence) / 2),
        ):
            tolerance = 4 * np.sqrt(quantile * (1 - quantile) / num_resamples)
            assert (
                np.mean(changes < bound) - tolerance
                < quantile
                < np.mean(changes <= bound) + tolerance
            )


def test_interval_matches_normal_approximation_for_large_counts(spark):
    [(*_, lower, upper, direction)] = compute_change_intervals(
        spark, [(4_999_000_000, 5_001_000_000, 0)]
    )
    assert (lower, upper, direction) == (
        pytest.approx(-2_195_996.4, abs=1),
        pytest.approx(-1_804_003.6, abs=1),
        "down",
    )


@pytest.mark.parametrize(("gaining", "losing"), [(40, 40), (300, 220)])
def test_interval_coverage_is_close_to_95_percent(spark, gaining, losing):
    trials = np.random.default_rng(2).poisson([gaining, losing, 25], (2000, 3)).tolist()
    intervals = compute_change_intervals(
        spark,
        [
            (gained + overlap, lost + overlap, overlap)
            for gained, lost, overlap in trials
        ],
    )
    assert (
        0.935
        < np.mean(
            [lower <= gaining - losing <= upper for *_, lower, upper, _ in intervals]
        )
        < 0.975
    )


def test_apportion_matches_largest_remainder_method(spark):
    rng = random.Random(3)
    input_rows = []
    expected = []
    for group_id in range(300):
        cents = rng.choice([0, 1, -1]) * rng.randrange(10 ** rng.choice([1, 4, 27]))
        weights = [
            rng.randrange(10 ** rng.choice([0, 1, 1, 11]))
            for _ in range(rng.randint(1, 6))
        ]
        effective_weights = weights if any(weights) else [1] * len(weights)
        shares = [
            divmod(abs(cents) * w, sum(effective_weights)) for w in effective_weights
        ]
        by_remainder = sorted(
            range(len(effective_weights)), key=lambda i: -shares[i][1]
        )
        round_up_indices = by_remainder[
            : abs(cents) - sum(share for share, _ in shares)
        ]
        for i, weight in enumerate(weights):
            input_rows.append((group_id, i, Decimal(cents) / 100, weight))
            expected.append(
                (
                    group_id,
                    i,
                    Decimal(shares[i][0] + (i in round_up_indices)).copy_sign(cents)
                    / 100,
                )
            )
    input_df = make_df(
        spark, "pot long, place long, amount decimal(28,2), weight long", input_rows
    )
    apportioned_df = apportion(input_df, ["pot"], "amount", "weight", ["place"], "part")
    assert rows(apportioned_df, "pot", "place", "part") == in_order(expected)
