"""Test model accuracy on holdout data and model output on small inputs with known results."""

import math
import random
from datetime import date, datetime

import numpy as np
import pytest

from funnelwright import jobs
from funnelwright.months import shift_month
from tests.support.results import rows
from tests.support.tables import make_ad_stat, lead, spend, write_tables


def compute_auc(labelled_scores):
    positives = np.array([score for label, score in labelled_scores if label])
    negatives = np.array([score for label, score in labelled_scores if label is False])
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_conversion_scores_meet_auc_threshold_and_are_calibrated(
    spark, samples, tmp_path
):
    scored_df = jobs.lead_conversion_scores(spark, samples / "sf0.01", out=tmp_path)
    mature_rows = rows(scored_df.filter("is_mature"), "converted_90d", "score")
    conversion_rate, mean_score = np.mean(mature_rows, axis=0)
    assert compute_auc(mature_rows) >= 0.60
    assert abs(conversion_rate - mean_score) <= 0.05
    [metrics] = rows(
        spark.read.parquet(str(tmp_path / "conversion_model_quality")),
        "auc",
        "observed_rate",
        "mean_score",
    )
    assert metrics == pytest.approx(
        (compute_auc(mature_rows), conversion_rate, mean_score), abs=1e-3
    )


def test_junk_scores_meet_auc_threshold(spark, samples):
    assert (
        compute_auc(
            rows(jobs.junk_lead_scores(spark, samples / "sf0.01"), "is_junk", "score")
        )
        >= 0.70
    )


def test_mean_junk_score_matches_junk_rate(spark, samples):
    labelled_df = jobs.junk_lead_scores(spark, samples / "sf0.1").filter(
        "is_junk IS NOT NULL"
    )
    junk_rate, mean_score = np.mean(rows(labelled_df, "is_junk", "score"), axis=0)
    assert abs(junk_rate - mean_score) <= 0.01


def test_junk_scores_generalize_to_unseen_domains_and_ignore_non_feature_columns(
    spark, tmp_path
):
    # All email addresses and domains are synthetic.
    historical_leads = [
        lead(created="2025-03-01", email=f"a@temp{n}.test", junk="true")
        for n in range(40)
    ]
    historical_leads += [
        lead(created="2025-03-01", email=f"a@firm{n}.example") for n in range(40)
    ]
    historical_leads += [
        lead(created="2025-03-01", email="a@temp0.test", junk="False")
        for _ in range(400)
    ]
    recent_leads = [
        lead(lead_id=1, email="b@tempnew.test"),
        lead(
            lead_id=2,
            email="b@tempnew.test",
            junk="true",
            lag=3,
            email_status="Junk Email",
            product="beta",
        ),
        lead(lead_id=3, email="b@firmnew.example", junk=None),
        lead(
            lead_id=4,
            email=None,
            country=None,
            first_source=None,
            first_theme=None,
            landing_url=None,
        ),
        lead(lead_id=5, email="é" * 5000 + "@" + "x" * 5000),
        lead(lead_id=6, created_raw="n/a"),
    ]
    ids, labels, scores = zip(
        *rows(
            jobs.junk_lead_scores(
                spark, write_tables(tmp_path, leads=historical_leads + recent_leads * 2)
            )
        )
    )
    assert (ids, labels) == ((1, 2, 3, 4, 5), (False, True, None, False, False))
    assert scores[2] < 0.2 < 0.8 < scores[0] == scores[1]
    assert all(0 <= score <= 1 for score in scores)


def test_conversion_scores_avoid_label_leakage_and_handle_unseen_categories(
    spark, tmp_path
):
    historical_leads = [
        lead(f"w{n}", "2025-03-01", lag=5, traffic_group="Direct") for n in range(40)
    ]
    historical_leads += [
        lead(f"l{n}", "2025-03-01", traffic_group="Display") for n in range(40)
    ]
    immature_leads = [
        lead(f"y{n}", "2025-10-01", lag=5, traffic_group="Display") for n in range(400)
    ]
    recent_leads = [
        lead(lead_id=1, traffic_group="Direct"),
        lead(lead_id=2, traffic_group="Direct", lag=3, loaded_at=datetime(2026, 8, 1)),
        lead(lead_id=3, traffic_group="Display"),
        lead(
            None,
            lead_id=4,
            traffic_group=None,
            country=None,
            first_theme="unseen " * 2000,
        ),
    ]
    data_dir = write_tables(
        tmp_path, leads=historical_leads + immature_leads + recent_leads
    )
    scores = dict(
        rows(jobs.lead_conversion_scores(spark, data_dir), "lead_id", "score")
    )
    assert 0 < scores[3] < 0.2 < scores[4] < 0.8 < scores[1] == scores[2] < 1


def test_product_suggestions_agree_with_product_mapping(spark, samples, tmp_path):
    suggestions_df = jobs.ad_group_product_suggestions(
        spark, samples / "sf0.01", out=tmp_path
    )
    mapped_rows = rows(
        suggestions_df.filter("mapped_product IS NOT NULL"),
        "mapped_product",
        "suggested_product",
        "confidence",
    )
    match_count = sum(mapped == suggested for mapped, suggested, _ in mapped_rows)
    assert match_count >= 0.75 * len(mapped_rows)
    assert all(0 < confidence <= 1 for *_, confidence in mapped_rows)
    metrics = rows(
        spark.read.parquet(str(tmp_path / "product_model_agreement")),
        "ad_groups",
        "agreement",
    )
    assert sum(
        count * agreement_rate for count, agreement_rate in metrics
    ) == pytest.approx(match_count)


def test_product_suggestions_use_recent_search_terms_rather_than_mapping(
    spark, tmp_path
):
    past, recent = date(2025, 4, 1), date(2026, 4, 1)
    terms = [
        (past, 1, "log audit"),
        (past, 2, "password reset"),
        (recent, 1, " PASSWORD\treset new"),
        (recent, 3, "audit"),
    ]
    terms += [(recent, 4, " "), (recent, 5, None)]
    themes = [(1, "t", "ALPHA"), (2, "t", "KAPPA")]
    data_dir = write_tables(
        tmp_path,
        search_terms=[(*term, 1, 1, 1, 0) for term in terms],
        ad_group_themes=themes,
    )
    suggestions_df = jobs.ad_group_product_suggestions(spark, data_dir)
    assert rows(suggestions_df.drop("confidence")) == [
        (1, "ALPHA", "KAPPA"),
        (3, None, "ALPHA"),
    ]


def test_segments_have_low_within_cluster_variance_and_centroids_are_saved(
    spark, samples, tmp_path
):
    result = np.array(
        rows(
            jobs.ad_group_segments(spark, samples / "sf0.01", out=tmp_path).drop(
                "ad_group_id"
            )
        )
    )
    log_features = np.log(result[:, :3])
    labels = result[:, 3].astype(int)
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= (
        scaled_features**2
    ).sum() / 2

    _, sizes, saved_centroids = zip(
        *rows(
            spark.read.parquet(str(tmp_path / "ad_group_segments")),
            "segment",
            "ad_groups",
            "centre",
        )
    )
    assert list(sizes) == np.bincount(labels).tolist()
    assert np.allclose(saved_centroids, centroids)


def test_segmentation_recovers_synthetic_clusters(spark, tmp_path):
    rng = random.Random(6)
    cluster_means = [
        (100, 2, 10**6),
        (100, 50, 10**9),
        (90_000, 900, 10**11),
        (90_000, 40_000, 10**9),
    ]
    stats = [
        make_ad_stat(ad_group_id=900, cost_micros=None),
        make_ad_stat(ad_group_id=901, network="CONTENT"),
    ]
    for ad_group_id in range(80):
        impressions, clicks, cost = (
            round(mean * rng.uniform(0.9, 1.1))
            for mean in cluster_means[ad_group_id % 4]
        )
        stats += [
            make_ad_stat(
                ad_group_id=ad_group_id,
                impressions=impressions,
                ad_clicks=clicks,
                cost_micros=cost,
            )
        ] * 2
    assignments = rows(
        jobs.ad_group_segments(spark, write_tables(tmp_path, ad_stats=stats)),
        "ad_group_id",
        "segment",
    )
    assert len(assignments) == 80
    assert sorted(
        segment
        for _, segment in {
            (ad_group_id % 4, segment) for ad_group_id, segment in assignments
        }
    ) == [0, 1, 2, 3]


def test_identical_ad_groups_share_one_segment(spark, tmp_path):
    stats = [
        make_ad_stat(ad_group_id=1),
        make_ad_stat(ad_group_id=2),
        make_ad_stat(ad_group_id=3, ad_clicks=0),
    ]
    segments_df = jobs.ad_group_segments(spark, write_tables(tmp_path, ad_stats=stats))
    assert rows(segments_df) == [(1, 100.0, 0.1, 5.0, 0), (2, 100.0, 0.1, 5.0, 0)]


def test_forecast_error_is_within_threshold_on_holdout_months(spark, samples, tmp_path):
    forecast_df = jobs.market_lead_forecast(spark, samples / "sf0.1", out=tmp_path)
    actual, predicted = np.array(rows(forecast_df, "actual_leads", "forecast_leads")).T
    assert np.abs(actual - predicted).sum() <= 0.22 * actual.sum()
    errors = rows(
        spark.read.parquet(str(tmp_path / "forecast_errors")), "mean_absolute_error"
    )
    assert np.mean(errors) == pytest.approx(np.abs(actual - predicted).mean())


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark, tmp_path):
    history = {
        shift_month(date(2024, 1, 1), n): (4 if n % 12 == 1 else 2)
        * (2 if n < 12 else 3)
        for n in range(24)
    }
    leads = [
        lead(f"p{n}", month)
        for month, count in (history | {date(2026, 1, 1): 70}).items()
        for n in range(count)
    ]
    forecast_df = jobs.market_lead_forecast(
        spark, write_tables(tmp_path, leads=leads), last_month=date(2026, 2, 1)
    )
    by_market = {
        (market, month.month): (actual, round(predicted, 9))
        for market, month, actual, predicted in rows(forecast_df)
    }
    assert (by_market["Italy", 1], by_market["Italy", 2], by_market["Empty", 1]) == (
        (70, 9),
        (0, 18),
        (0, 0),
    )


def test_forecast_uses_full_lead_history(spark, tmp_path):
    leads = [lead("ann", date(2020, month, 1)) for month in range(1, 13)]
    # Synthetic, deliberately invalid year.
    leads += [lead("bo", created_raw="01 Jan 0000 00:00:00", country="Malta")]
    forecast_df = jobs.market_lead_forecast(spark, write_tables(tmp_path, leads=leads))
    assert {
        market
        for market, predicted in rows(forecast_df, "market", "forecast_leads")
        if predicted != 0
    } == {"Italy"}
    assert all(
        0 < predicted < 1
        for (predicted,) in rows(
            forecast_df.filter("market = 'Italy'"), "forecast_leads"
        )
    )


def make_power_law_spend(product, leads_at_100, elasticity, seed=0):
    rng = random.Random(seed)
    costs = {
        shift_month(date(2025, 7, 1), n): rng.randrange(80, 125) for n in range(12)
    }
    return [
        spend(
            str(cost),
            f"{leads_at_100 * (cost / 100) ** elasticity:.6f}",
            month,
            product=product,
        )
        for month, cost in costs.items()
    ]


def test_response_curves_recover_power_law(spark, tmp_path):
    constant_cost = [
        spend("50", str(n), shift_month(date(2025, 1, 1), n), product="FLAT")
        for n in range(1, 9)
    ]
    spend_rows = (
        make_power_law_spend("ALPHA", 20, 0.5)
        + make_power_law_spend("BETA", 3, 0)
        + make_power_law_spend("FEW", 5, 1)[:5]
    )
    curves_df = jobs.spend_response_curves(
        spark, write_tables(tmp_path, spend=spend_rows + constant_cost)
    )
    assert rows(curves_df.drop("market", "engine")) == [
        pytest.approx(("ALPHA", 12, 0.5, math.log(2), 1), abs=1e-5),
        pytest.approx(("BETA", 12, 0, math.log(3), None), abs=1e-5),
    ]


def test_budget_reallocation_preserves_total_and_is_optimal(spark, tmp_path):
    lead_counts = {"ALPHA": 20, "BETA": 19, "KAPPA": 60, "OMEGA": 2, "SIGMA": 0}
    spend_rows = [
        row
        for product, count in lead_counts.items()
        for row in make_power_law_spend(product, count, 0.5)
    ]
    converted_leads = [
        lead(f"p{n}", "2026-02-02", 1, product=product.lower())
        for product, count in lead_counts.items()
        for n in range(count)
    ]
    allocation_df = jobs.budget_reallocation(
        spark, write_tables(tmp_path, spend=spend_rows, leads=converted_leads)
    )
    allocation_rows = rows(
        allocation_df,
        "product",
        "current_usd",
        "proposed_usd",
        "current_conversions",
        "elasticity",
        "conversion_gain",
    )
    current, proposed, conversions, elasticity, gain = np.array(
        [row[1:] for row in allocation_rows]
    ).T

    assert proposed.sum() == pytest.approx(current.sum())
    assert (proposed / current)[2:] == pytest.approx([1.3, 0.7, 0.7])
    scales = np.random.default_rng(0).uniform(0.7, 1.3, (200_000, len(lead_counts)))
    scales *= current.sum() / (scales @ current)[:, None]
    feasible_scales = scales[(np.abs(scales - 1) <= 0.3).all(axis=1)]
    assert gain.sum() >= ((feasible_scales**elasticity - 1) @ conversions).max() > 0
