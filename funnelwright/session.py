"""SparkSession configuration tuned for these jobs. The jobs also run on any existing session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketch aggregations have hundreds of groups; above the default of 128, tasks fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streaming and iterative jobs rerun the same plans, so cache more generated classes than the default of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own classes, and a per-session class loader slows down compilation of every plan.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("funnelwright").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, overrides: Mapping[str, int | str]
) -> SparkSession:
    """Create a session with the same SQL and file system config plus ``overrides``, leaving the original unchanged."""
    new_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if (
            name in overrides
            or new_session.conf.isModifiable(name)
            or not name.startswith("spark.")
        ):
            new_session.conf.set(name, value)
    return new_session
