"""Range partitioning of a table into sorted shards of near-equal byte size, using histogram sort.

Split points are found before any payload is shuffled (Kalé and Krishnan, "A comparison based parallel sorting
algorithm", 1993). Each pass counts the exact bytes and rows below a set of probe keys, using only the keys and sizes.
The next pass probes only the ranges where a split point is not yet within tolerance. The rows are then shuffled once.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from funnelwright.llm.frames import get_shuffle_partitions, unwrap_rows, wrap_rows
from funnelwright.sources.workspace import materialize

# Each pass uses this many probes, or four per unresolved split point if that is more.
PROBES_PER_PASS = 2048

_INT64_MIN = -(1 << 63)


class _SplitPoint(NamedTuple):
    """A composite key packed into one integer, with the total bytes and rows below it."""

    key: int
    bytes_below: int
    rows_below: int


def assign_shards(
    df: DataFrame,
    keys: Sequence[Column],
    size: Column,
    num_shards: int,
    *,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add each row's ``shard`` and its consecutive ``slot`` within that shard, both 0-based and ordered by ``keys``.

    ``keys`` are integer expressions, such as a hash and an id; ``size`` is the row size in bytes. Each shard boundary
    is within ``tolerance`` times the mean shard size of its ideal position, or else at the nearest gap between keys.
    If the session has more shuffle partitions than shards, each shard is sorted across proportionally more partitions.

    Rows with equal keys, including duplicates, stay in one shard and take consecutive slots, so the last key should
    be a unique tiebreaker. Null keys sort first, and null or negative sizes count as 0. A row larger than a shard is
    not split and may leave some shards empty, as may a small or empty input. Existing columns with the same names are
    overwritten.
    """
    if num_shards < 1 or not keys:
        raise ValueError("sharding needs at least one shard and one key")
    key_cols = (
        F.coalesce(key.cast("long"), F.lit(_INT64_MIN)).alias(f"k{i}")
        for i, key in enumerate(keys)
    )
    keyed = wrap_rows(
        df, key=F.struct(*key_cols), size=F.greatest(size.cast("long"), F.lit(0))
    )
    partitions_per_shard = ceil(get_shuffle_partitions(df) / num_shards)
    num_partitions = num_shards * partitions_per_shard
    split_points = _find_split_points(
        materialize(keyed.select("key", "size"), "weights"), num_partitions, tolerance
    )

    row_offsets = [0, *(point.rows_below for point in split_points)]
    slot_offsets = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    assigned = keyed.withColumn(
        "piece", _probe_rank([point.key for point in split_points], len(keys))
    )
    row_index = (
        F.row_number().over(Window.partitionBy("piece").orderBy("key", "size")) - 1
    )
    return unwrap_rows(
        assigned.repartitionById(num_partitions, "piece"),
        shard=F.floor(F.col("piece") / partitions_per_shard).cast("int"),
        slot=F.get(_array_literal(slot_offsets, "long"), "piece") + row_index,
    )


def _find_split_points(
    key_sizes: DataFrame, num_partitions: int, tolerance: float
) -> list[_SplitPoint]:
    """Return the split points that divide the keys into partitions of near-equal byte size, or none for empty input."""
    bins = _compute_histogram(key_sizes, [])
    if not bins:
        return []
    partition_bytes = Fraction(bins[0][1].bytes_below, num_partitions)
    targets = [partition_bytes * i for i in range(1, num_partitions)]
    split_points = []
    while True:
        bin_ends = [upper.bytes_below for _, upper in bins]
        unresolved = []
        for target in targets:
            lower, upper = bins[bisect_left(bin_ends, target)]
            nearest = (
                lower
                if target - lower.bytes_below <= upper.bytes_below - target
                else upper
            )
            if (
                abs(nearest.bytes_below - target) <= tolerance * partition_bytes
                or upper.key - lower.key == 1
            ):
                split_points.append(nearest)
            else:
                unresolved.append((target, lower.key, upper.key))
        if not unresolved:
            return sorted(split_points)

        ranges = {(low, high) for _, low, high in unresolved}
        steps = max(PROBES_PER_PASS, 4 * len(unresolved)) // len(ranges)
        probes = {
            low + (high - low) * step // steps
            for low, high in ranges
            for step in range(steps + 1)
        }
        targets, bins = [target for target, _, _ in unresolved], _compute_histogram(
            key_sizes, sorted(probes)
        )


def _compute_histogram(
    key_sizes: DataFrame, probes: Sequence[int]
) -> list[tuple[_SplitPoint, _SplitPoint]]:
    """For each non-empty bin between probes, return the split points just before its first key and after its last."""
    num_key_cols = len(key_sizes.schema["key"].dataType)
    grouped = key_sizes.groupBy(_probe_rank(probes, num_key_cols).alias("bin"))
    bins, bytes_below, rows_below = [], 0, 0
    for _, min_key, max_key, bin_bytes, bin_rows in sorted(
        grouped.agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*")).collect()
    ):
        lower = _SplitPoint(_key_to_int(min_key), bytes_below, rows_below)
        bytes_below = bytes_below + bin_bytes
        rows_below = rows_below + bin_rows
        bins.append(
            (lower, _SplitPoint(_key_to_int(max_key) + 1, bytes_below, rows_below))
        )
    return bins


def _key_to_int(key: Row) -> int:
    return sum((value - _INT64_MIN) << 64 * i for i, value in enumerate(reversed(key)))


def _int_to_key(packed_key: int, num_key_cols: int) -> dict[str, int]:
    return {
        f"k{i}": (packed_key >> 64 * (num_key_cols - 1 - i)) % (1 << 64) + _INT64_MIN
        for i in range(num_key_cols)
    }


def _probe_rank(probes: Sequence[int], num_key_cols: int) -> Column:
    """Count the sorted probes that are less than or equal to the row's ``key``, using binary search."""
    fields = ", ".join(f"k{i}: long" for i in range(num_key_cols))
    probe_keys = _array_literal(
        [
            _int_to_key(probe, num_key_cols)
            for probe in probes
            if probe < 1 << 64 * num_key_cols
        ],
        f"struct<{fields}>",
    )
    strides = _array_literal(
        [1 << power for power in reversed(range(len(probes).bit_length()))], "int"
    )

    def advance(rank: Column, stride: Column) -> Column:
        return F.when(
            F.get(probe_keys, rank + stride - 1) <= F.col("key"), rank + stride
        ).otherwise(rank)

    return F.aggregate(strides, F.lit(0), advance)


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from a single JSON string, to avoid passing it to Spark element by element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
