"""Approximate heavy hitters of a long-tailed column, computed without shuffling the tail.

Each task keeps a weighted Misra-Gries summary per group. The summaries are merged by addition (Agarwal et al.,
"Mergeable summaries", 2012). A value's weight is never overestimated, and is underestimated by at most the
group's total weight divided by ``capacity + 1``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.operators.ranking import top_k

# Number of rows a task buffers between prunes of its summary.
PRUNE_EVERY_ROWS = 250_000


def find_heavy_hitters(
    df: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    capacity: int,
    prune_every: int = PRUNE_EVERY_ROWS,
) -> DataFrame:
    """Return up to ``capacity`` values per group, each with a weight ``estimate`` and the group's exact ``total``.

    Every value whose weight exceeds twice the error bound is included. The three columns must be non-null, and
    weights must be positive integers.
    """

    def prune(tables: list[pa.Table]) -> pa.Table:
        """Subtract each group's (capacity + 1)-th largest weight from its values, moving that weight to a null value."""
        schema = tables[0].schema
        merged = (
            pa.concat_tables(tables)
            .group_by(["group", "value"], use_threads=False)
            .aggregate([("weight", "sum")])
        )
        groups = merged["group"].combine_chunks().dictionary_encode()
        group_ids = groups.indices.to_numpy()
        weights = merged["weight_sum"].to_numpy()
        value_weights = np.where(merged["value"].is_valid().to_numpy(), weights, 0)

        group_sizes = np.bincount(group_ids)
        over_capacity = group_sizes > capacity
        cutoff_indices = np.lexsort((-value_weights, group_ids))[
            (np.cumsum(group_sizes) - group_sizes)[over_capacity] + capacity
        ]
        thresholds = np.zeros(len(group_sizes), dtype=np.int64)
        thresholds[over_capacity] = value_weights[cutoff_indices]
        new_weights = np.maximum(value_weights - thresholds[group_ids], 0)
        pruned_weights = np.zeros(len(group_sizes), dtype=np.int64)
        np.add.at(pruned_weights, group_ids, weights - new_weights)

        candidates = pa.table(
            [merged["group"], merged["value"], new_weights], schema=schema
        ).filter(new_weights > 0)
        remainders = pa.table(
            [
                groups.dictionary,
                pa.nulls(len(group_sizes), merged["value"].type),
                pruned_weights,
            ],
            schema=schema,
        )
        return pa.concat_tables([candidates, remainders])

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables, buffered_rows = [], 0
        for batch in batches:
            tables.append(pa.table(batch.columns, names=batch.schema.names))
            buffered_rows += batch.num_rows
            if buffered_rows >= prune_every:
                tables, buffered_rows = [prune(tables)], 0
        if tables:
            yield from prune(tables).to_batches()

    projected = df.select(group_col, value_col, F.col(weight_col).cast("long")).toDF(
        "group", "value", "weight"
    )
    summaries = projected.mapInArrow(summarise_partition, projected.schema.toNullable())

    # Every summary row also counts towards its group's total (the null value), which ranks first and so stays in the top k.
    rollup_values = F.when(F.col("value").isNull(), F.array("value")).otherwise(
        F.array("value", F.lit(None))
    )
    grouped = summaries.withColumn("value", F.explode(rollup_values)).groupBy(
        "group", "value"
    )
    top_values = top_k(
        grouped.agg(F.sum("weight").alias("estimate")),
        ["group"],
        "estimate",
        capacity + 1,
        ["value"],
    )
    with_totals = top_values.withColumn(
        "total", F.max("estimate").over(Window.partitionBy("group"))
    )
    heavy_hitters = with_totals.filter(F.col("value").isNotNull())
    return heavy_hitters.select(
        F.col("group").alias(group_col),
        F.col("value").alias(value_col),
        "total",
        "estimate",
    )
