"""Intermediate tables must be cleaned up only by the run that created them."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from funnelwright.sources.files import OwnFiles
from funnelwright.sources.workspace import (
    Scratch,
    run_concurrently,
    materialize,
    releasing,
)
from tests.support.results import rows


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_releasing_keeps_only_intermediate_tables_read_by_result(spark):
    existing_df = materialize(spark.range(3), "test")
    table_dirs = {}

    @releasing
    def double_ids():
        [step_df] = run_concurrently(
            spark, lambda: materialize(existing_df.selectExpr("id * 2 AS id"), "step")
        )
        result_df = materialize(step_df, "step")
        table_dirs.update(step=get_table_dir(step_df), result=get_table_dir(result_df))
        return result_df.filter("id > 0"), "no table"

    with Scratch() as scratch:
        result_df, _ = double_ids()
        assert rows(result_df) == [(2,), (4,)]
        assert (table_dirs["step"].exists(), table_dirs["result"].exists()) == (
            False,
            True,
        )
        scratch.release()
    assert not table_dirs["result"].exists() and existing_df.count() == 3


def test_cannot_remove_path_not_created_by_run(spark, tmp_path):
    own_files = OwnFiles()
    created_dir = own_files.new_folder(spark, f"{tmp_path}/made-")
    Path(created_dir, "part").mkdir(parents=True)
    for path, subpath in (
        (str(tmp_path), None),
        (created_dir, ".."),
        (created_dir, "../.."),
        (created_dir, ""),
    ):
        with pytest.raises(PermissionError):
            own_files.remove(path, subpath)
    own_files.remove(created_dir, "part")
    assert list(Path(created_dir).iterdir()) == []
    own_files.remove(created_dir)
    assert list(tmp_path.iterdir()) == [] and list(own_files) == []
