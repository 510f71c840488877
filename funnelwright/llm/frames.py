"""DataFrame helpers shared by the operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.operators.joins import is_broadcastable
from funnelwright.sources.workspace import materialize

# Results are broadcast only if their JSON-serialized size is at most this many bytes.
BROADCAST_THRESHOLD_BYTES = 32 << 20


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def build_join_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Build a composite key for joining results back to a text, even if its id is null or not unique."""
    return {"id_hash": F.xxhash64(id_col), "text_hash": F.xxhash64(text_col)}


def join_results(
    texts: DataFrame, results: DataFrame, on: Iterable[str], how: str = "left"
) -> DataFrame:
    """Join results back to the texts, shuffling the texts only if the results are too large to broadcast.

    Results compress so well that file size alone is unreliable, so their uncompressed size is checked too. With either
    strategy the results are the build side of a hash join, and the texts are never sorted.
    """
    materialized_results = materialize(results, "findings")
    uncompressed_size = materialized_results.agg(
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))
    )
    can_broadcast = (
        is_broadcastable(materialized_results)
        and uncompressed_size.first()[0] <= BROADCAST_THRESHOLD_BYTES
    )
    return texts.join(
        materialized_results.hint("broadcast" if can_broadcast else "shuffle_hash"),
        list(on),
        how,
    )


def wrap_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the working columns next to it."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items())
    )


def unwrap_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append the result columns, which replace input columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        *(column.alias(name) for name, column in result_cols.items())
    )
