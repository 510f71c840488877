"""Tests that joining ad statistics to spend by name does not inflate sums through join fan-out."""

from datetime import date

import pytest

from funnelwright.operators.ad_links import attribute_ads, get_latest_names
from funnelwright.operators.joins import with_mapped_product
from tests.support.results import rows
from tests.support.tables import make_ad_stat, make_df, spend, make_table_df


def make_snapshots_df(spark, table_name, *id_name_pairs):
    return make_table_df(
        spark,
        table_name,
        [
            (entity_id, name, date(2026, 1, day))
            for day, (entity_id, name) in enumerate(id_name_pairs, 1)
        ],
    )


@pytest.fixture
def clicks_by_product(spark):
    def attribute_clicks(stats, campaigns, ad_groups, spend_rows):
        snapshot_dfs = make_snapshots_df(
            spark, "campaigns", *campaigns
        ), make_snapshots_df(spark, "ad_groups", *ad_groups)
        totals_df = attribute_ads(
            make_table_df(spark, "ad_stats", stats),
            *snapshot_dfs,
            make_table_df(spark, "spend", spend_rows),
            ["product"]
        )
        return rows(totals_df, "product", "ad_clicks")

    return attribute_clicks


def test_duplicates_and_renames_do_not_double_count(clicks_by_product):
    campaigns = [(1, "Campaign 1"), (1, "\tCAMPAIGN 1\xa0"), (1, "Renamed")]
    spend_rows = [spend(), spend(), spend(campaign_name="renamed ")]
    assert clicks_by_product(
        [make_ad_stat()], campaigns, [(1, "Group 1")] * 3, spend_rows
    ) == [("ALPHA", 10)]


def test_join_requires_matching_campaign_and_ad_group_names(clicks_by_product):
    stats = [
        make_ad_stat(),
        make_ad_stat(campaign_id=2, ad_clicks=500),
        make_ad_stat(campaign_id=3),
        make_ad_stat(campaign_id=4),
    ]
    campaigns = [(1, "Campaign 1"), (2, "Group 1"), (3, None)]
    assert clicks_by_product(
        stats, campaigns, [(1, "Group 1")], [spend(), spend(campaign_name=None)]
    ) == [("ALPHA", 10)]


def test_clicks_are_attributed_to_every_matching_product(clicks_by_product):
    spend_rows = [spend(), spend(product="BETA"), spend(product=None)]
    actual = clicks_by_product(
        [make_ad_stat(), make_ad_stat()],
        [(1, "Campaign 1")],
        [(1, "Group 1")],
        spend_rows,
    )
    assert actual == [("ALPHA", 20), ("BETA", 20)]


def test_latest_name_can_be_null(spark):
    snapshots_df = make_snapshots_df(
        spark, "campaigns", (1, "Old"), (1, " New"), (2, "Old"), (2, None)
    )
    assert rows(get_latest_names(snapshots_df, "campaign")) == [(1, "new"), (2, None)]


def test_ad_group_with_conflicting_mappings_has_null_product(spark):
    themes = [
        (1, "t", "A"),
        (1, "u", "A"),
        (1, "t", None),
        (2, "t", "A"),
        (2, "t", "B"),
        (None, "t", "A"),
    ]
    ad_groups_df = make_df(spark, "ad_group_id long", [(1,), (2,), (3,)])
    mapped_df = with_mapped_product(
        ad_groups_df, make_table_df(spark, "ad_group_themes", themes)
    )
    assert rows(mapped_df) == [(1, "A"), (2, None), (3, None)]
