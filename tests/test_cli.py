import csv
import json
from datetime import date

import pytest

from funnelwright import jobs
from funnelwright.cli import build_parser, main
from tests.support.tables import make_ad_stat, lead, write_rows, write_tables


def test_every_job_has_a_command_with_help(capsys):
    parser = build_parser()
    for job_name in jobs.__all__:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([job_name, "--help"])
        assert exc_info.value.code == 0
    assert "--ytd, --no-ytd" in capsys.readouterr().out
    assert "market_scorecard" in parser.format_help()


def test_options_are_parsed_as_job_parameter_types():
    parse = build_parser().parse_args
    scorecard_args = parse(
        ["market_scorecard", "--month", "2026-03", "--no-ytd", "--out", "reports"]
    )
    assert (scorecard_args.month, scorecard_args.ytd, scorecard_args.out) == (
        date(2026, 3, 1),
        False,
        "reports",
    )
    cohort_args = parse(
        [
            "conversion_cohort_report",
            "--countries",
            "Sri Lanka",
            "Japan",
            "--horizons",
            "7",
            "14",
        ]
    )
    assert (cohort_args.countries, cohort_args.horizons, cohort_args.region) == (
        ["Sri Lanka", "Japan"],
        [7, 14],
        "APAC",
    )
    locale_args = parse(
        ["country_locale_pages", "--own-locales", "Italy=it; Saudi Arabia=sa"]
    )
    assert locale_args.own_locales == {"Italy": "it", "Saudi Arabia": "sa"}
    span_args = parse(["market_span_totals", "--spans", "fairs=2026-03,2026-07"])
    assert span_args.spans == {"fairs": [date(2026, 3, 1), date(2026, 7, 1)]}


def test_job_uses_config_file_and_exports_csv(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", leads=[lead(created="2027-02-02", product_line="CORE")]
    )
    config_path = tmp_path / "config.json"
    config_path.write_text(
        json.dumps({"rules": {"product_line": "CORE", "report_month": "2027-02"}})
    )
    export_args = ["--export", str(tmp_path / "sheet"), "--export-format", "csv"]
    assert (
        main(
            [
                "scorecard_sheet",
                "--data",
                data_dir,
                "--config",
                str(config_path),
                "--no-ytd",
                *export_args,
            ]
        )
        == 0
    )

    [csv_path] = (tmp_path / "sheet").glob("*.csv")
    actual = [
        (row["market"], row["qualified_leads"])
        for row in csv.DictReader(csv_path.read_text("utf-8").splitlines())
    ]
    assert actual == [("Rest Of Europe", "—"), ("Italy", "1"), ("Empty", "—")]


def test_missing_column_exits_with_error_message(spark, tmp_path, capsys):
    write_rows(tmp_path / "leads.parquet", "ad_stats", [make_ad_stat()])
    assert main(["paid_funnel", "--data", str(tmp_path)]) == 1
    assert "column email is missing" in capsys.readouterr().err
