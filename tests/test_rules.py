from datetime import date

import pytest

from funnelwright import DEFAULT_RULES, Period, Rules, SpendExclusion
from funnelwright.months import shift_month


def test_rules_from_mapping_uses_defaults_for_omitted_settings():
    rules = Rules.from_mapping(
        {
            "brand_themes": ["Acme"],
            "report_month": "2027-03",
            "periods": [
                {"label": "FY 27", "first_month": "2026-04", "last_month": "2027-03"}
            ],
            "spend_exclusions": [
                {"products": ["X"], "first_month": "2026-05", "last_month": "2026-05"}
            ],
        }
    )
    assert rules == Rules(
        brand_themes=("Acme",),
        report_month=date(2027, 3, 1),
        periods=(Period("FY 27", date(2026, 4, 1), date(2027, 3, 1)),),
        spend_exclusions=(SpendExclusion(("X",), date(2026, 5, 1), date(2026, 5, 1)),),
    )
    assert (rules.years, rules.latest_period.suffix, rules.locales) == (
        (2026, 2027),
        "fy_27",
        DEFAULT_RULES.locales,
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"brand_theme": ["misspelt setting"]},
        {"brand_themes": "not a list"},
        {"report_month": "2026-07-15"},
        {"periods": []},
        {
            "periods": [
                {
                    "label": "backwards",
                    "first_month": "2026-04",
                    "last_month": "2026-03",
                }
            ]
        },
        {
            "periods": [
                {"label": label, "first_month": "2026-04", "last_month": "2026-05"}
                for label in ("a", "A")
            ]
        },
        {"horizons": [-1]},
    ],
)
def test_invalid_rules_are_rejected(settings):
    with pytest.raises(ValueError):
        Rules.from_mapping(settings)


def test_shift_month_crosses_year_boundaries():
    assert [shift_month(date(2026, 1, 31), offset) for offset in (-13, 0, 11)] == [
        date(2024, 12, 1),
        date(2026, 1, 1),
        date(2026, 12, 1),
    ]
