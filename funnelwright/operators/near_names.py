"""Fuzzy join on names by edit distance, without comparing every pair.

Each reference name is split into ``max_distance + 1`` segments, so any name within that distance contains at least
one segment unchanged and close to its original position (Li et al., "Pass-Join", 2011). An equi-join on segments
generates candidate pairs, which are prefiltered by a character bitmask before the edit distance is computed.
Multiple columns are matched in sequence: earlier matches become part of the join key, and their distance reduces
the remaining edit budget.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.operators.filters import filter_not_null
from funnelwright.operators.joins import join_dimension
from funnelwright.operators.reshape import explode_axes, union_all
from funnelwright.sources.workspace import materialize

# A segment shared by more names than this on either side is joined in tiles of about this many names per side.
NAMES_PER_TILE = 2048


def near(name: str) -> str:
    """Return the name of the column that holds the matched reference value for a query column."""
    return f"near_{name}"


def edit_distance_join(
    queries: DataFrame,
    reference: DataFrame,
    on: Sequence[str],
    max_distance: int,
    max_matches: int | None = None,
) -> DataFrame:
    """Match each distinct combination of query names to every reference combination within ``max_distance``.

    The result's ``distance`` is the Levenshtein distance in code points, summed over the columns. Rows with a null
    name never match; empty names can. List the column with the lowest cardinality first.

    If ``max_matches`` is set, only that many nearest matches are kept per query row, with a 1-based ``rank``. Ties are
    broken by the reference names, from the last column to the first. The rest are dropped map-side and never shuffled.
    """
    if max_distance < 0 or max_matches is not None and max_matches < 1:
        raise ValueError(
            "the distance cannot be negative, and at least one match must be kept"
        )
    queries, reference = (
        filter_not_null(df.select(*on), *on) for df in (queries, reference)
    )
    partial_matches = queries.select(on[0], F.lit(0).alias("distance")).distinct()
    for num_cols in range(1, len(on)):
        matches = materialize(
            _match_last_column(
                partial_matches, reference, on[:num_cols], max_distance
            ).distinct(),
            "near-names",
        )
        partial_matches = join_dimension(
            queries.select(*on[: num_cols + 1]).distinct(), matches, on[:num_cols]
        )
    matches = _match_last_column(partial_matches, reference, on, max_distance)
    if max_matches is None:
        return matches.distinct()
    rank_window = Window.partitionBy(*on).orderBy("distance", *map(near, reversed(on)))
    return (
        matches.withColumn("rank", F.dense_rank().over(rank_window))
        .filter(F.col("rank") <= max_matches)
        .distinct()
    )


def _match_last_column(
    reached: DataFrame, reference: DataFrame, on: Sequence[str], max_distance: int
) -> DataFrame:
    """Extend the partial matches in ``reached`` to the last column of ``on``. A match appears once per shared segment."""
    query_name = F.col(on[-1])
    ref_name = F.col(near(on[-1]))
    matched_cols = [near(col_name) for col_name in on[:-1]]
    index = (
        reference.select(*on)
        .toDF(*map(near, on))
        .distinct()
        .withColumn("near_letters", _char_parity_mask(ref_name))
    )
    index = explode_axes(index, piece=range(max_distance + 1))
    index = index.select(
        ref_name,
        "near_letters",
        _key(matched_cols, ref_name, F.length(ref_name), F.lit(0), max_distance + 1),
    )

    reached = reached.withColumn("letters", _char_parity_mask(query_name))
    edit_budget = max_distance - F.col("distance")
    positions = reached.select("*", F.inline(_segment_positions(max_distance))).filter(
        F.col("edits") <= edit_budget
    )
    ref_length = F.length(query_name) - F.col("surplus")
    probes = positions.filter(ref_length >= 0).select(
        *reached.columns,
        _key(matched_cols, query_name, ref_length, F.col("shift"), max_distance + 1),
    )

    passes_prefilter = (
        F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters")))
        <= 2 * edit_budget
    )
    edit_distance = F.levenshtein(query_name, ref_name, max_distance)
    matches = _tiled_join(probes, index).filter(
        passes_prefilter & edit_distance.between(0, edit_budget)
    )
    return matches.select(
        *on, *map(near, on), (F.col("distance") + edit_distance).alias("distance")
    )


def _segment_positions(max_distance: int) -> Column:
    """Enumerate each segment's (``piece``) possible shifts and length differences (``surplus``), with the implied ``edits``.

    At least one unchanged segment is preceded by exactly as many edits as segments, which bounds its shift. The rest
    of the length difference must come from edits after that segment.
    """
    positions = (
        {
            "piece": segment,
            "shift": shift,
            "surplus": length_diff,
            "edits": segment + abs(length_diff - shift),
        }
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
        for length_diff in range(
            shift - (max_distance - segment), shift + (max_distance - segment) + 1
        )
    )
    return F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in position.items()))
            for position in positions
        )
    )


def _key(
    matched_cols: Sequence[str],
    name: Column,
    size: Column,
    shift: Column,
    num_segments: int,
) -> Column:
    """Hash the substring at segment ``piece`` of a reference name of length ``size``, offset by ``shift``, into a join key."""
    start, end = (
        F.floor(size * (F.col("piece") + offset) / num_segments).cast("int")
        for offset in (0, 1)
    )
    return F.xxhash64(
        *matched_cols, size, "piece", F.substr(name, start + shift + 1, end - start)
    ).alias("key")


def _char_parity_mask(name: Column) -> Column:
    """Return a bitmask of the character buckets that occur an odd number of times. One edit flips at most two bits."""

    def toggle_bit(mask: Column, char: Column) -> Column:
        return mask.bitwiseXOR(
            F.call_function(
                "shiftleft", F.length(char).cast("long"), F.ascii(char) % 64
            )
        )

    return F.aggregate(F.split(name, ""), F.lit(0).cast("long"), toggle_bit)


def _tiled_join(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join on ``key``, salting hot keys into a grid so that each probe and index row pair falls in exactly one tile."""
    all_keys = union_all(
        probes.select("key", F.lit(1).alias("across")),
        index.select("key", F.lit(1).alias("down")),
    )
    tile_counts = (
        F.ceil(F.count(axis) / NAMES_PER_TILE).alias(axis)
        for axis in ("across", "down")
    )
    hot_keys = materialize(
        all_keys.groupBy("key")
        .agg(*tile_counts)
        .filter(F.col("across") * F.col("down") > 1),
        "crowds",
    )

    def assign_tiles(df: DataFrame, salt_axis: str, replicate_axis: str) -> DataFrame:
        with_tile_counts = join_dimension(df, hot_keys, "key", "left").fillna(
            1, [salt_axis, replicate_axis]
        )
        salted = with_tile_counts.withColumn(
            salt_axis, F.pmod(F.xxhash64(*df.columns), F.col(salt_axis))
        )
        return explode_axes(
            salted, **{replicate_axis: F.sequence(F.lit(0), F.col(replicate_axis) - 1)}
        )

    tiled_index = assign_tiles(index, "down", "across").hint("merge")
    return assign_tiles(probes, "across", "down").join(
        tiled_index, ["key", "across", "down"]
    )
