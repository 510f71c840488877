"""Working folders under the shared storage configured by ``spark.checkpoint.dir``."""

import logging
import re
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from os import PathLike, fspath
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from funnelwright.sources.files import OwnFiles

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maximum number of concurrent Spark jobs per ``run_concurrently`` call.
MAX_CONCURRENT_JOBS = 16

OutputPath = str | PathLike | None
Result = TypeVar("Result")

_intermediates: ContextVar[OwnFiles | None] = ContextVar("intermediates", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark is running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelwright-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{_path_prefix(spark, purpose)}{uuid4().hex}"


def _path_prefix(spark: SparkSession, purpose: str) -> str:
    return f"{shared_folder(spark).rstrip('/')}/funnelwright/{purpose}-"


def resolve_output_folder(spark: SparkSession, out: OutputPath) -> str:
    """Return a job's output folder: ``out`` if given, otherwise a new path under the shared folder."""
    folder = new_folder(spark, "output") if out is None else fspath(out)
    log.info("saving results under %s", folder)
    return folder


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared folder and read them back.

    This truncates lineage in a way that survives executor loss, and gives the planner accurate size statistics. The
    table is retained until the enclosing ``Scratch``, if any, releases it.
    """
    spark = rows.sparkSession
    path = (_intermediates.get() or OwnFiles()).new_folder(
        spark, _path_prefix(spark, purpose)
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class Scratch:
    """A context manager that tracks materialized tables for cleanup. Unreleased tables pass to the enclosing scope."""

    def __enter__(self) -> "Scratch":
        self._tables = OwnFiles()
        self._entry = _intermediates.set(self._tables)
        return self

    def __exit__(self, *_: object) -> None:
        _intermediates.reset(self._entry)
        self._tables.hand_over(_intermediates.get() or OwnFiles())

    def release(self, *kept: DataFrame) -> None:
        """Delete this scope's tables, except those that the ``kept`` DataFrames still read."""
        referenced_ids = {
            name.rpartition("-")[2]
            for df in kept
            for file in df.inputFiles()
            for name in file.split("/")[:-1]
        }
        for path in self._tables:
            if path.rpartition("-")[2] not in referenced_ids:
                self._tables.remove(path)


def releasing(work: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a function to delete its intermediate tables when it returns.

    Tables backing a returned DataFrame, whether returned directly or in a tuple, are retained.
    """

    @wraps(work)
    def wrapper(*args: object, **kwargs: object) -> Result:
        with Scratch() as scratch:
            result = work(*args, **kwargs)
            outputs = result if isinstance(result, tuple) else [result]
            scratch.release(
                *(output for output in outputs if isinstance(output, DataFrame))
            )
        return result

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the block exits. Unlike ``materialize``, this leaves no files, so it suits streaming."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *writes: Callable[[], Result]
) -> list[Result]:
    """Run independent writes concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(write))
            for write in writes
        ]
        return [future.result() for future in futures]
