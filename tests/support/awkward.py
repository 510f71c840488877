"""Generate a synthetic dirty dataset with nulls, malformed text, duplicates and conflicting configuration.

Values are sampled from small pools, so identity collisions, name collisions and ties are far more common than in real data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.tables import (
    BING,
    DEFAULT_CONFIG_TABLES,
    GOOGLE,
    format_crm_timestamp,
    spend,
)

INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "31 Feb 2025 10:00:00",
    "2025-03-05 10:00",
    "1 June 2025",
    "1 Jan -2025",
    "1  Jan 2025",
]
INVALID_MONTHS = [
    "",
    "05/03/2025",
    "2025-13-01",
    "2025-3-05",
    "2025-00",
    " 2025-03",
    "2025",
]
COUNTRIES = [
    "Italy",
    "Italy",
    "Italy",
    "Saudi Arabia",
    "Malta",
    "Norway",
    "Vietnam",
    "India",
    "Atlantis",
]
THEMES = [
    "Branding",
    "GAM - Branding",
    "BRANDING",
    "Cloud Branding\xa0",
    "Alpha Beta Suite",
    "alpha",
    "Beta",
    "gam-logs",
    "Gaming",
    "éGAMé",
    "GAM_1",
    "IO+ Tools",
    "IOO Tools",
    "c.d (x)",
    "",
]
SOURCES = [
    GOOGLE,
    GOOGLE,
    GOOGLE,
    BING,
    "google / organic",
    "google / organic",
    "bing / organic",
    "organic",
    "",
]
URLS = [
    "/it",
    "/IT/a/",
    "/it/a?x=1",
    "/it?x=1",
    "/items#top",
    "/sa/b",
    "/",
    "/a//",
    "/a/\n",
    "https://x.example/it/",
    "",
]
WORDS = [
    "audit",
    "Audit",
    "log",
    "quorvane",
    "QUORVANE",
    "quorvane.",
    "журнал",
    "ログ",
    "été",
]
WHITESPACE = [
    " ",
    " ",
    " ",
    "  ",
    "\t",
    "\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\n",
]
PRODUCTS = ["ALPHA", "ALPHA", "BETA", "GAM", "alpha", ""]


class EdgeCaseTableGenerator:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)

    def all(self) -> dict[str, list]:
        return {
            "leads": self.leads(),
            "spend": self.spend(),
            "ad_stats": self.ad_stats(),
            "campaigns": self._snapshots("Campaign", ids=9, names=14),
            "ad_groups": self._snapshots("Group", ids=14, names=5),
            "ad_group_themes": self._rows(30, self._ad_group_theme),
            "keyword_stats": self._rows(1500, self._keyword),
            "search_terms": self._rows(600, self._search_term),
            "markets": [
                *DEFAULT_CONFIG_TABLES["markets"],
                ("Twin", "owner_2", "Italy", 3),
            ],
            "country_market": [
                *DEFAULT_CONFIG_TABLES["country_market"],
                ("Vietnam", "Unlisted"),
                ("Saudi Arabia", "Twin"),
            ],
            "product_families": [
                *DEFAULT_CONFIG_TABLES["product_families"],
                ("rho", "IDM", "ALPHA"),
                ("phi", "SIEM", "ALPHA"),
                ("psi", "A/B", None),
            ],
            "theme_rules": [
                *DEFAULT_CONFIG_TABLES["theme_rules"],
                (0, "family", "SUITE", True, "Suite", None),
                (10, "family", "C.D (X)", True, "TOTAL", "OTHER"),
            ],
        }

    def leads(self, num_leads: int = 2500) -> list[dict]:
        rows = []
        for lead_id in self._random.sample(range(-(10**15), 10**15), num_leads):
            day = self._day()
            row = self._lead(day)
            loaded_at = datetime(day.year, day.month, day.day)
            for _ in range(self._pick([1, 1, 1, 2, 3], nulls=0)):
                loaded_at += timedelta(days=self._pick([1, 1, 17, 60, 400], nulls=0))
                rows.append(row | {"lead_id": lead_id, "loaded_at": loaded_at})
                correction = self._lead(
                    day + timedelta(self._random.randrange(-40, 40))
                )
                row = row | {
                    column: value
                    for column, value in correction.items()
                    if self._random.random() < 0.2
                }
        return self._with_repeats(rows)

    def spend(self) -> list[dict]:
        # Random spend rows rarely leave an ad group without leads for several months, so add that case explicitly.
        no_lead_rows = [
            spend("3", None, f"2026-0{month}", ad_group_name=" Barren", product="GAM")
            for month in range(4, 9)
        ]
        return self._rows(8000, self._booking) + no_lead_rows

    def ad_stats(self) -> list[tuple]:
        return self._rows(1500, self._ad_stat)

    def _lead(self, day: date) -> dict:
        person = (
            "desk" if self._random.random() < 0.3 else f"p{self._random.randrange(400)}"
        )
        email = self._mostly(
            self._smudged(f"{person}é@mail.example"), ["", " ", "\xa0"]
        )
        lag_days = self._pick([-3, 0, 1, 29, 30, 31, 45, 60, 90, 91, 370, 420], nulls=0)
        return {
            "email": email,
            "clean_email": self._mostly(email, [""]),
            "created_raw": self._time(day),
            "status": self._mostly(
                self._pick(["converted", "open", "lost"]), ["Converted", "converted "]
            ),
            "converted_raw": self._time(day + timedelta(lag_days)),
            "junk": self._mostly("false", ["true", "true", "False"]),
            "product_line": self._mostly("AD_GROUP", ["ad_group"]),
            "user_type": self._mostly(
                self._pick(["new", "inactive lead"], nulls=0), ["New"]
            ),
            "email_status": self._mostly("Non Junk Email", ["Junk Email"]),
            "sales_region": self._pick(["APAC", "APAC", "Europe", ""]),
            "country": self._smudged(self._pick(COUNTRIES)),
            "product": self._smudged(
                self._pick(["alpha", "beta", "gam", "rho", "psi", "other"])
            ),
            "first_source": self._smudged(self._pick(SOURCES)),
            "first_theme": self._pick(THEMES),
            "campaign_type": self._pick(
                ["Search", "Search", None, "Display", "display", "Performance Max"]
            ),
            "landing_url": self._mostly(
                self._pick([*URLS, *[f"/offer-{day.year}"] * 4]), ["/" + "long/" * 900]
            ),
            "traffic_group": self._pick(
                ["Paid Search", "Organic Search", "Direct", ""]
            ),
        }

    def _booking(self) -> dict:
        return {
            "date_raw": self._mostly(
                str(self._day())[: self._pick([10, 10, 7], nulls=0)], INVALID_MONTHS
            ),
            "spend_key": self._smudged(
                self._pick(
                    ["Italy", "Italy", "Saudi Arabia", "Region - Europe", "India"]
                )
            ),
            "source_medium": self._pick([GOOGLE, GOOGLE, BING, None, None, ""]),
            "source_medium_alt": self._pick([GOOGLE, BING, "social / paid"]),
            "theme": self._pick(THEMES),
            "product": self._pick(PRODUCTS),
            "lead_type": self._pick(
                ["All Leads", "All Leads", "All Leads", "all leads", "Trial Leads"]
            ),
            "campaign_name": self._name("Campaign", 300),
            "ad_group_name": self._name("Group", 9),
            "credited_leads": self._amount(["0", "0.5", "0.333333", "1.25", "-0.5"]),
            "cost_usd": self._amount(
                ["0", "0.50", "10.25", "999.50", "-20.50", "-1500"]
            ),
        }

    def _ad_stat(self) -> tuple:
        return (
            self._day(),
            self._random.randrange(10),
            self._random.randrange(16),
            self._pick(["SEARCH", "SEARCH", "SEARCH_PARTNERS", "search", "CONTENT"]),
            self._pick([0, 0, 1, 2, 7]),
            self._pick([0, 8, 800, 1000]),
            self._pick(
                [0, 500_000, 500_000, 1_500_000, 2_499_999, -500_000, 40_000_000]
            ),
            self._pick([0.0, 0.25, 0.3, 1.0, 1.5, float("nan")]),
        )

    def _snapshots(self, prefix: str, ids: int, names: int) -> list[tuple]:
        rows = []
        for entity_id in range(ids):
            entity_names = [self._name(prefix, names), self._name(prefix, names)]
            for day_offset in self._random.sample(
                range(100), self._random.randrange(1, 7)
            ):
                rows.append(
                    (
                        entity_id,
                        self._smudged(self._pick(entity_names)),
                        date(2024, 1, 1) + timedelta(day_offset),
                    )
                )
        return self._with_repeats(rows)

    def _ad_group_theme(self) -> tuple:
        return (
            self._pick(range(16)),
            self._pick(THEMES),
            self._pick(PRODUCTS[:3], nulls=0.3),
        )

    def _keyword(self) -> tuple:
        keyword = self._mostly(
            self._smudged(f"word {self._random.randrange(90)}"), ["", "\t"]
        )
        ad_group_id = self._random.randrange(18)
        return (
            self._day(),
            ad_group_id,
            keyword,
            self._pick([0, 3]),
            self._pick([9]),
            self._amount(["0", "2.50", "-2.50"]),
        )

    def _search_term(self) -> tuple:
        words = self._random.choices(
            WORDS, k=self._pick([0, 1, 1, 2, 2, 3, 200], nulls=0)
        )
        term = self._mostly(
            self._smudged(self._pick(WHITESPACE, nulls=0).join(words)), [" "]
        )
        quarter = self._pick(
            [date(2023, 10, 1), date(2025, 1, 1), date(2025, 5, 17), date(2025, 10, 1)],
            nulls=0,
        )
        quarter = self._pick(
            [quarter, quarter, date(2026, 1, 1), date(2026, 6, 30)], nulls=0
        )
        measures = [
            self._pick([0, 1, 5]),
            self._pick([10]),
            self._pick([0, 700_000]),
            self._pick([0, 0, 1]),
        ]
        return (quarter, self._random.randrange(18), term, *measures)

    def _day(self) -> date:
        """Return a random date, biased towards period boundaries and the two Julys that scorecards compare."""
        july_day = date(
            self._random.choice([2025, 2026]), 7, self._random.randint(1, 31)
        )
        boundary = date(
            *self._random.choice(
                [(2024, 1), (2025, 1), (2026, 1), (2026, 7), (2026, 8)]
            ),
            1,
        )
        any_day = date(2023, 1, 1) + timedelta(self._random.randrange(1400))
        return self._random.choice(
            [
                july_day,
                july_day,
                boundary,
                boundary - timedelta(1),
                any_day,
                any_day,
                any_day,
                any_day,
            ]
        )

    def _time(self, day: date) -> str | None:
        text = format_crm_timestamp(day)
        return self._mostly(
            self._random.choice(
                [text, text, text.upper(), text.lstrip("0"), text[:11]]
            ),
            INVALID_TIMESTAMPS,
        )

    def _name(self, prefix: str, pool_size: int) -> str | None:
        return self._mostly(
            self._smudged(f"{prefix} É{self._random.randrange(pool_size)}"), ["", " "]
        )

    def _amount(self, amounts: list[str]) -> Decimal | None:
        return self._pick([Decimal(amount) for amount in amounts])

    def _pick(self, values, nulls: float = 0.04):
        return None if self._random.random() < nulls else self._random.choice(values)

    def _mostly(self, default, edge_cases: list):
        return (
            default
            if self._random.random() < 0.93
            else self._random.choice([None, *edge_cases])
        )

    def _smudged(self, text: str | None) -> str | None:
        if text is None or self._random.random() < 0.85:
            return text
        padding = self._random.choice(WHITESPACE)
        return self._random.choice(
            [text.upper(), text.lower(), text + padding, padding + text]
        )

    def _rows(self, num_rows: int, row_factory) -> list:
        return self._with_repeats([row_factory() for _ in range(num_rows)])

    def _with_repeats(self, rows: list) -> list:
        rows = rows + self._random.choices(rows, k=len(rows) // 8)
        self._random.shuffle(rows)
        return rows
