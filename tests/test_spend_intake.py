"""Test ingestion of text exports with malformed records. All records, valid or deliberately corrupt, are synthetic."""

import csv
import gzip
import io
import json
import random
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from funnelwright import Dataset, jobs
from funnelwright.plans.loading import spend_intake
from funnelwright.plans.loading.spend_intake import SpendIngestion, ReconciliationError
from funnelwright.sources import text_records
from funnelwright.sources.schemas import SCHEMAS
from funnelwright.streaming.batch_log import BatchLog
from tests.support.results import in_order, rows
from tests.support.tables import spend

SPEND_COLUMNS = SCHEMAS["spend"].names
EDGE_CASE_FRAGMENTS = [
    "",
    "a",
    " ",
    ",",
    '"',
    "\n",
    "\r\n",
    "\r",
    "\\",
    r"\N",
    "é𝛑",
    "\u2028",
    "null",
    '",',
    f"\n{'x,' * 10}1\n",
]


def to_csv_record(values, line_terminator="\n") -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_STRINGS, lineterminator=line_terminator
    ).writerow(values)
    return buffer.getvalue()


def to_json_record(row) -> str:
    return json.dumps(row, default=str, ensure_ascii=False) + "\n"


def generate_edge_case_rows(count: int) -> list[dict]:
    rng = random.Random(7)

    def random_text():
        return (
            None
            if rng.random() < 0.2
            else "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(4)))
        )

    return [
        spend(
            "-9999999999999999.99",
            "0.000001",
            **{name: random_text() for name in SPEND_COLUMNS[:-2]},
        )
        for _ in range(count)
    ]


@pytest.fixture
def export(tmp_path):
    def write(name: str, content: str | bytes) -> str:
        path = tmp_path / "exports" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
        return str(tmp_path / "exports")

    return write


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_edge_case_text_round_trips_across_file_splits(
    spark, tmp_path, configure, export, file_format
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    input_rows = generate_edge_case_rows(200) * 2
    records = (
        (
            to_csv_record(row.values(), "\r\n")
            if file_format == "csv"
            else to_json_record(row)
        )
        for row in input_rows
    )
    ingestion = SpendIngestion(spark, tmp_path)
    ingestion.load(export("a b/spend.txt", "".join(records)), file_format)
    assert rows(ingestion.outcomes()) == in_order(
        (file_format, "loaded", *row.values()) for row in input_rows
    )


def test_malformed_csv_records_do_not_affect_adjacent_records(spark, tmp_path, export):
    plain = "2026-07-01,Italy,,,t,p,l,c,g,1,2.50"
    quoted = to_csv_record(spend("1", theme="two\nlines").values(), "")
    malformed = [
        ('2026-07-01,Italy,"cut inside a quote', "broken_record"),
        ('2026-07-01,"', "broken_record"),
        (plain.replace("2.50", "(2.50)"), "bad_amount"),
        (quoted.rpartition(",")[0], "broken_record"),
        (plain.replace(",t,", ',5" disk,'), "broken_record"),
        (plain.replace(",1,", ",1e30,"), "bad_amount"),
        (f"{plain},more", "broken_record"),
    ]
    text = "".join(f"{record}\n{plain}\n\n" for record, _ in malformed) + f"{quoted}\n"
    export_dir = export(
        "spend.csv", text.encode() + plain.replace("Italy", "Itàly").encode("latin-1")
    )
    audit_df = jobs.spend_export_intake(spark, export_dir, out=tmp_path)
    assert rows(audit_df, "records", "loaded", "quarantined") == [(16, 8, 8)]

    ingestion = SpendIngestion(spark, tmp_path)
    quarantined = rows(
        ingestion.quarantine.read(), "line_number", "raw_text", "reason", "source_file"
    )
    assert [row[1:3] for row in quarantined] == [
        *malformed,
        (plain.replace("Italy", "It\ufffdly"), "broken_record"),
    ]
    assert quarantined[1][0] == 4 and quarantined[1][3].endswith("/spend.csv")
    spend_df = jobs.market_spend(
        spark, Dataset(tables={"spend": ingestion.loaded.read()})
    )
    assert rows(spend_df, "spend_key", "sem_spend") == [("Italy", 1)]


def test_malformed_json_records_are_quarantined(spark, tmp_path, export):
    valid = [
        '{"cost_usd": 9999999999999999.99, "other": [1]}',
        '{"cost_usd": "3", "theme": 7}\r',
        '{"theme": ""}',
    ]
    malformed = [
        '{"cost_usd": 1',
        '{"cost_usd": 1}{"cost_usd": 2}',
        '{"theme": "a"},{"theme": "b"}',
        "[1]",
        "null",
        "7",
    ]
    ingestion = SpendIngestion(spark, tmp_path)
    ingestion.load(
        export("spend.json", "\n".join([*valid, *malformed, '{"cost_usd": true}'])),
        "json",
    )
    loaded = rows(ingestion.loaded.read(), "theme", "cost_usd")
    assert loaded == [(None, Decimal("9999999999999999.99")), ("", None), ("7", 3)]
    expected = [
        ('{"cost_usd": true}', "bad_amount"),
        *((text, "broken_record") for text in malformed),
    ]
    assert rows(ingestion.quarantine.read(), "raw_text", "reason") == in_order(expected)


def test_header_defines_column_order_per_file(spark, tmp_path, export):
    row = spend("12.50")
    reordered = to_csv_record(
        ["note", *map(str.upper, SPEND_COLUMNS[::-1])]
    ) + to_csv_record(["", *list(row.values())[::-1]])
    export("reordered.csv.gz", gzip.compress(reordered.encode("utf-8-sig")))
    export(
        "lacking.csv",
        to_csv_record([*SPEND_COLUMNS[:-1], "cost_eur"]) + to_csv_record(row.values()),
    )
    ingestion = SpendIngestion(spark, tmp_path)
    ingestion.load(export("bare.csv", to_csv_record(row.values())), "csv")
    assert rows(ingestion.loaded.read(), *SPEND_COLUMNS) == [tuple(row.values())] * 2
    assert rows(ingestion.quarantine.read(), "line_number", "reason") == [
        (2, "broken_record")
    ]


def test_load_is_idempotent_across_failures_and_reruns(
    spark, tmp_path, export, monkeypatch
):
    ingestion = SpendIngestion(spark, tmp_path)
    export_dir = export("first.json", to_json_record(spend("1")) + "cut {\n")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingestion.quarantine, "log", lambda *_: 1 / 0)
        ingestion.load(export_dir, "json")
    export("second.json", to_json_record(spend("2")))
    for _ in range(2):
        SpendIngestion(spark, tmp_path).load(export_dir, "json")
        assert rows(ingestion.outcomes(), "outcome", "cost_usd") == [
            ("broken_record", None),
            ("loaded", 1),
            ("loaded", 2),
        ]
    with pytest.raises(ValueError, match="second.json has changed"):
        ingestion.load(export("second.json", to_json_record(spend("200"))), "json")


def test_reconciliation_detects_dropped_record(spark, tmp_path, export, monkeypatch):
    ingestion = SpendIngestion(spark, tmp_path)
    monkeypatch.setattr(
        ingestion.loaded,
        "log",
        lambda df, batch: BatchLog.log(ingestion.loaded, df.limit(1), batch),
    )
    with pytest.raises(ReconciliationError, match="'records': 2.*'loaded': 1"):
        ingestion.load(export("spend.json", to_json_record(spend()) * 2), "json")
    assert not ingestion.receipts.exists()


def test_reconciliation_detects_unaccounted_line(spark, tmp_path, export, monkeypatch):
    original_fn = spend_intake.records
    monkeypatch.setattr(
        spend_intake,
        "records",
        lambda *args: original_fn(*args).filter("line_number <> 2"),
    )
    with pytest.raises(ReconciliationError):
        SpendIngestion(spark, tmp_path).load(
            export("spend.json", f"{to_json_record(spend())}\n"), "json"
        )


def test_audit_counts_duplicates_and_nulls_but_not_header_blank_or_continuation_lines(
    spark, tmp_path, export
):
    multiline_record = to_csv_record(spend("1", theme="a\n\nb").values())
    null_record = "," * 10 + "\n"
    export(
        "headed.csv",
        to_csv_record(SPEND_COLUMNS)
        + multiline_record * 2
        + "\n"
        + null_record
        + "cut,off\n",
    )
    export("opening.csv", multiline_record)
    export("empty.csv", "")
    audit_df = jobs.spend_export_intake(
        spark, export("blank.csv", "\n \n"), out=tmp_path
    )
    actual = [(path.rpartition("/")[2], *fields) for path, *fields, _ in rows(audit_df)]
    assert actual == [
        ("blank.csv", "csv", 0, 0, 0),
        ("headed.csv", "csv", 4, 3, 1),
        ("opening.csv", "csv", 1, 1, 0),
    ]


@pytest.mark.parametrize(("file_format", "line_scans"), [("csv", 3), ("json", 2)])
def test_header_detection_and_audit_counts_need_no_extra_scans(
    spark, tmp_path, configure, export, monkeypatch, capsys, file_format, line_scans
):
    def explain_and_write(writer, *args):
        writer._df.explain()
        original_write(writer, *args)

    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    record = (
        to_csv_record(spend().values())
        if file_format == "csv"
        else to_json_record(spend())
    )
    SpendIngestion(spark, tmp_path).load(export("spend.txt", record), file_format)
    scan_counts = Counter(
        re.findall(
            r"FileScan .*/funnelwright/(lines|records)-", capsys.readouterr().out
        )
    )
    assert scan_counts == {"lines": line_scans, "records": 2}


def test_only_flagged_lines_are_scanned_for_headers_and_line_breaks(
    spark, tmp_path, configure, export, monkeypatch
):
    def capture_plan_and_materialize(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return original_materialize(df, purpose)

    plans = {}
    original_materialize = text_records.materialize
    monkeypatch.setattr(text_records, "materialize", capture_plan_and_materialize)
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    header_like_record = to_csv_record(
        spend("1", theme=" ".join(SPEND_COLUMNS)).values()
    )
    null_record = "," * 10 + "\n"
    export("bare.csv", header_like_record * 2 + null_record + 'stray",quote\n')
    header = to_csv_record(f" {name.title()} " for name in SPEND_COLUMNS)
    audit_df = jobs.spend_export_intake(
        spark, export("headed.csv", header + null_record + "\n" + header), out=tmp_path
    )
    assert rows(audit_df, "records", "loaded", "quarantined") == [(2, 1, 1), (4, 3, 1)]
    assert "EqualTo(may_be_landmark,true)" in plans["landmarks"]
    assert "spans" not in plans
