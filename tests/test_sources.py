"""Test reading tables from each supported source and failing fast on schema mismatches."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from funnelwright import Dataset, SchemaError, jobs
from funnelwright.sources.dataset import read_table
from funnelwright.sources.schemas import SCHEMAS
from funnelwright.sources.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    shared_folder,
)
from tests.support.results import rows
from tests.support.tables import make_df, lead, make_table_df, write_tables


@pytest.fixture
def leads(spark):
    return make_table_df(spark, "leads", [lead(lead_id=7)]).select(
        *SCHEMAS["leads"].names
    )


def test_all_schema_errors_are_reported_before_any_write(spark, leads, tmp_path):
    invalid_df = leads.drop("junk").withColumn("lead_id", F.lit("seven"))
    data = Dataset(write_tables(tmp_path / "data"), tables={"leads": invalid_df})
    with pytest.raises(
        SchemaError,
        match="table leads: column lead_id is string, not bigint; column junk is missing",
    ):
        jobs.market_scorecard(spark, data, out=tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_source_columns_are_renamed_widened_and_pruned(spark, leads):
    source_df = leads.withColumnsRenamed({"created_raw": "Opened On", "email": "EMAIL"})
    source_df = source_df.withColumns(
        {"lead_id": F.col("lead_id").cast("int"), "period": F.lit("unrelated")}
    )
    data = Dataset(
        tables={"leads": source_df}, columns={"leads": {"Opened On": "created_raw"}}
    )
    result_df = read_table(spark, data, "leads")
    assert result_df.columns == [
        *SCHEMAS["leads"].names,
        "created_date",
        "created_month",
        "converted_date",
    ]
    assert result_df.schema["lead_id"].dataType == SCHEMAS["leads"]["lead_id"].dataType
    assert rows(result_df, "created_date") == [(date(2026, 7, 10),)]


def test_missing_source_column_can_be_computed(spark, leads):
    source_df = leads.drop("loaded_at").withColumn("junk", F.lit(False))
    column_exprs = {
        "loaded_at": "timestamp_ntz '2026-08-14 06:00'",
        "junk": "string(junk)",
    }
    result_df = read_table(
        spark,
        Dataset(tables={"leads": source_df}, computed={"leads": column_exprs}),
        "leads",
    )
    assert rows(result_df, "junk", "loaded_at") == [("false", datetime(2026, 8, 14, 6))]


@pytest.mark.parametrize("file_format", ["csv", "orc"])
def test_reads_csv_and_orc_files(spark, leads, tmp_path, file_format):
    leads.write.save(str(tmp_path / f"leads.{file_format}"), file_format, header=True)
    result_df = read_table(spark, Dataset(str(tmp_path), file_format), "leads")
    assert rows(result_df, "lead_id", "junk", "loaded_at") == [
        (7, "false", datetime(2026, 7, 10, 13))
    ]


def test_reads_catalog_tables(spark, leads):
    leads.createOrReplaceTempView("crm_export")
    assert rows(
        read_table(spark, Dataset(tables={"leads": "crm_export"}), "leads"), "lead_id"
    ) == [(7,)]
    with pytest.raises(ValueError, match="spend"):
        read_table(spark, Dataset(tables={"leads": "crm_export"}), "spend")


def test_materialize_truncates_lineage_by_writing_to_shared_folder(spark):
    materialized_df = materialize(make_df(spark, "n long", [(1,)]), "test")
    assert rows(materialized_df) == [(1,)]
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_config(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={SHARED_FOLDER_SETTING: "hdfs:/w"}
            )
        )
        == "hdfs:/w"
    )
