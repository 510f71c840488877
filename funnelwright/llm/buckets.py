"""Hash bucketing for shuffling many small items in batches, and detection of hot keys that would skew a bucket."""

from collections.abc import Mapping
from itertools import accumulate
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from funnelwright.llm.frames import get_shuffle_partitions
from funnelwright.llm.words import find_run_starts
from funnelwright.sources.workspace import materialize

# The hot-shingle table is sent to every task, so its size is capped (16 MB). It only affects load balancing: a shingle
# missing from it takes the regular code path and produces the same results.
HOT_SHINGLES = 1 << 20
HOT_FROM_SIGHTINGS = 256

# The Spark driver cannot track a shuffle with many more tasks than this. Above the limit, each task gets more buckets.
MAX_TASKS = 200_000


def compute_bucket_count(
    df: DataFrame, num_items: int | None, items_per_bucket: int
) -> int:
    """Return a bucket count high enough that each bucket fits in memory and every task gets several."""
    return max(
        2 * get_shuffle_partitions(df), ceil((num_items or 0) / items_per_bucket)
    )


def group_by_bucket(df: DataFrame, buckets: int) -> GroupedData:
    """Repartition and group by ``bucket``, with about two buckets per task, processed sequentially."""
    return df.repartition(min(ceil(buckets / 2), MAX_TASKS), "bucket").groupBy("bucket")


def sort_by_bucket(
    hashes: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort items by hash bucket, the non-empty bucket ids, and their offsets in that order."""
    bucket_ids = (hashes % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids[order])
    return (
        order,
        bucket_ids[order[starts]].astype(np.int64),
        np.append(starts, len(order)),
    )


def pack_buckets(
    hashes: np.ndarray, buckets: int, columns: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Pack items into one row per ``bucket``, with an array of values for each column."""
    order, bucket_ids, offsets = sort_by_bucket(hashes, buckets)
    arrays = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids, **arrays})


def flatten_array_column(table: pa.Table, name: str) -> np.ndarray:
    """Flatten an array column into a single NumPy array."""
    return table[name].combine_chunks().flatten().to_numpy()


def sightings(shingles: np.ndarray) -> dict[str, np.ndarray]:
    """Return each ``shingle`` that occurs more than once, with its occurrence count in ``sightings``."""
    sorted_shingles = np.sort(shingles)
    starts = find_run_starts(sorted_shingles)
    counts = np.diff(starts, append=len(sorted_shingles))
    return {
        "shingle": sorted_shingles[starts[counts > 1]].view(np.int64),
        "sightings": counts[counts > 1],
    }


def find_hot_shingles(
    counts_df: DataFrame, max_shingles: int | None = None
) -> pd.Series:
    """Return the total occurrence counts of the most frequent shingles, indexed by ``shingle``.

    A log2 histogram of the totals gives the cutoff that keeps the table within its size limit, avoiding a global sort.
    """
    totals_df = (
        counts_df.where(F.col("shingle").isNotNull())
        .groupBy("shingle")
        .agg(F.sum("sightings").alias("total"))
    )
    frequent_df = materialize(
        totals_df.where(F.col("total") >= HOT_FROM_SIGHTINGS), "hot"
    )
    log2_bin = F.floor(F.log2("total"))
    histogram = sorted(frequent_df.groupBy(log2_bin).count().collect(), reverse=True)
    cumulative_counts = accumulate(count for _, count in histogram)
    selected_bins = [
        row[0]
        for row, size in zip(histogram, cumulative_counts)
        if size <= (max_shingles or HOT_SHINGLES)
    ]
    table = frequent_df.where(log2_bin.isin(selected_bins)).toArrow()
    return pd.Series(
        table["total"].to_numpy(), index=table["shingle"].to_numpy().view(np.uint64)
    )


def build_null_padded_batch(
    schema: pa.Schema, columns: Mapping[str, object]
) -> pa.RecordBatch:
    """Build a batch with missing columns filled with nulls, so that a single pass can emit two record types."""
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema=schema,
    )
