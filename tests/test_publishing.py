"""Test that outputs are published atomically, and only after passing validation."""

import logging
from datetime import date

import pytest
from pyspark.sql import functions as F

from funnelwright import Dataset, SchemaError, jobs
from funnelwright.plans.deep_dive import analysis
from funnelwright.plans.deep_dive.analysis import (
    DOCUMENT,
    PART_SORT_KEYS,
    AnalysisValidationError,
    get_country_analyses,
)
from funnelwright.plans.deep_dive.gate import DraftValidator
from funnelwright.sources.editions import RuleViolationError, Publication
from tests.support.results import rows, values
from tests.support.tables import GOOGLE, make_df, lead, spend, write_tables

MAR = date(2026, 3, 1)
CELLS_SCHEMA = "country string, section string, period string, channel string, brand_flag string, item string, value double"
PAID, GROUPED, ALPHA, WITHHELD = SOUND = [
    ("Italy", "paid", "H12026", GOOGLE, "Non-Brand", None, 2),
    ("Italy", "traffic_group", "H12026", "Paid | <b>\nSearch", None, None, 2),
    ("Italy", "spend", "H12026", GOOGLE, "Non-Brand", "ALPHA", 1234),
    ("Italy", "spend", "H12026", GOOGLE, "Non-Brand", "GAM", None),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    leads = [
        lead(person, MAR, traffic_group=GROUPED[3], first_theme="BRANDING")
        for person in ("ann", "ann", "bo")
    ]
    spend_rows = [spend("1234", day=MAR), spend("7777", day=MAR, product="GAM")]
    leads.append(lead("cy", MAR, country="France"))
    return write_tables(tmp_path_factory.mktemp("data"), leads=leads, spend=spend_rows)


def test_rule_violations_are_counted_during_write_and_block_publishing(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def publish(*records):
        df = make_df(spark, "country string, leads long", records)
        with publication.publishing(["Italy"]) as edition:
            edition.write(
                "notes",
                make_df(spark, "country string, size long", [("Italy", len(records))]),
                [],
            )
            edition.write(
                "funnel",
                df.mapInArrow(count_rows, df.schema),
                ["leads"],
                {"no debts": F.col("leads") >= 0},
            )

    publication = Publication(spark, str(tmp_path), "country")
    publish(("Italy", 1), ("Italy", None))
    with pytest.raises(RuleViolationError) as exc_info:
        publish(("Italy", -1), ("Italy", -2), (None, 3))
    assert (
        exc_info.value.counts == {"a row has a country": 1, "no debts": 2}
        and rows_read.value == 5
    )
    assert rows(publication.read("funnel"), "leads") == [(None,), (1,)]
    assert values(publication.read("notes"), "size") == [2]
    assert len(list(tmp_path.glob("editions/*"))) == 1
    publish()
    assert publication.read("funnel").isEmpty()


def test_validator_reports_each_invalid_cell_and_preserves_published_report(
    spark, data, tmp_path
):
    validator = DraftValidator(spark, data, ["Italy"], tmp_path)
    invalid_draft = [
        PAID,
        PAID,
        (*ALPHA[:-1], 1234.4),
        (*WITHHELD[:-1], 7777),
        ("Italy", "extra", *[None] * 5),
    ]
    assert not any(
        values(
            validator.submit({"blank": make_df(spark, CELLS_SCHEMA, [])}), "published"
        )
    )
    assert not validator.published.editions()
    assert all(
        values(
            validator.submit(
                {"monday": make_df(spark, CELLS_SCHEMA, [*SOUND, ("Spain", *PAID[1:])])}
            ),
            "published",
        )
    )

    counts_df = validator.submit(
        {"tuesday": make_df(spark, CELLS_SCHEMA, invalid_draft)}
    )
    assert rows(
        counts_df.filter("NOT published"), "section", "draft_cells", "wrong_cells"
    ) == [
        ("extra", 1, 1),
        ("locality", 0, 0),
        ("paid", 2, 1),
        ("spend", 2, 2),
        ("traffic_group", 0, 1),
    ]
    mismatches_df = spark.read.parquet(f"{tmp_path}/wrong_cells").filter(
        "draft = 'tuesday'"
    )
    assert rows(
        mismatches_df, "fault", F.col("drafted").cast("double"), "required"
    ) == [
        ("different", 1234.4, 1234),
        ("different", 7777, None),
        ("missing", None, 2),
        ("surplus", None, None),
        ("surplus", 2, 2),
    ]
    assert set(rows(validator.published.read("cells"))) == {
        ("monday", *cell) for cell in SOUND
    }
    with pytest.raises(SchemaError, match="value"):
        validator.submit(
            {"wednesday": make_df(spark, CELLS_SCHEMA, SOUND).drop("value")}
        )


def test_countries_are_validated_and_published_independently(spark, data, tmp_path):
    make_df(spark, CELLS_SCHEMA, SOUND).write.parquet(path := f"{tmp_path}/draft")
    counts_df = jobs.report_publish_gate(
        spark, data, drafts={"saved": path}, countries=["Italy", "France"], out=tmp_path
    )
    assert set(rows(counts_df, "country", "published")) == {
        ("Italy", True),
        ("France", False),
    }
    assert list(DraftValidator(spark, data, [], tmp_path).published.editions()) == [
        "Italy"
    ]


def test_analysis_is_readable_and_replaced_atomically_per_country(
    spark, data, tmp_path, caplog, monkeypatch
):
    def get_edition_paths():
        return {
            country: edition.path for country, edition in analyses.editions().items()
        }

    analyses = get_country_analyses(spark, str(tmp_path))
    locales = {"Italy": "it", "France": "fr"}
    with caplog.at_level(logging.WARNING):
        contents = rows(
            jobs.country_analysis_run(spark, data, own_locales=locales, out=tmp_path)
        )
    assert "'BRANDING' in Italy" in caplog.text and len(contents) == 2 * len(
        PART_SORT_KEYS
    )
    report_df = analyses.read("country_deep_dive_report")
    assert rows(report_df) == rows(
        jobs.country_deep_dive_report(spark, data, countries=list(locales))
    )

    [document] = (
        file.read_text()
        for file in tmp_path.glob(
            f"country_analysis/*/*/{DOCUMENT}/country=Italy/*.txt"
        )
    )
    assert document.startswith(
        "# Search marketing in Italy\n\n## Paid search\n\n| engine |"
    )
    assert (
        f"| {GOOGLE} | Non-Brand | GAM | H12026 | 1 | — † | — |" in document
        and "\n† Spend is withheld" in document
    )
    assert (
        "| $1,234 ‡ |" in document
        and "7,777" not in document
        and "9,011" not in document
    )
    assert (
        f"| {GOOGLE} | H12026 | 2 | 0 |" in document
        and r"| Paid \| \<b> Search | H12026 | 2 | 0 |" in document
    )

    old_paths = get_edition_paths()
    jobs.country_analysis_run(spark, data, own_locales={"France": "fr"}, out=tmp_path)
    new_paths = get_edition_paths()
    assert (
        new_paths["Italy"] == old_paths["Italy"] != new_paths["France"]
        and rows(analyses.read("contents")) == contents
    )

    original_fn = analysis.efficiency_table
    monkeypatch.setattr(
        analysis,
        "efficiency_table",
        lambda *args: original_fn(*args).filter("product <> 'ALPHA'"),
    )
    with pytest.raises(AnalysisValidationError, match="Italy failed"):
        jobs.country_analysis_run(spark, data, own_locales=locales, out=tmp_path)
    assert (
        get_edition_paths() == new_paths and rows(analyses.read("contents")) == contents
    )


def test_missing_column_fails_analysis_before_any_write(spark, data, tmp_path):
    with pytest.raises(SchemaError, match="ad_group_name"):
        jobs.country_analysis_run(
            spark,
            Dataset(data, columns={"ad_groups": {"ad_group_name": "name"}}),
            out=tmp_path,
        )
    assert not list(tmp_path.iterdir())
