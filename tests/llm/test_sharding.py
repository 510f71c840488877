"""Test that histogram sort produces balanced, ordered shards with a single shuffle."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from funnelwright.llm.sharding import assign_shards
from tests.support.results import rows
from tests.support.tables import make_df

INPUT_SCHEMA = "major long, minor long, size long"


def assign_test_shards(spark, input_rows, shards, **kwargs):
    df = make_df(spark, INPUT_SCHEMA, input_rows).selectExpr(
        "*", "0 AS shard", "'rubbish' AS key", "'rubbish' AS `a.b`"
    )
    return assign_shards(
        df, [F.col("major"), F.col("minor")], F.col("size"), shards, **kwargs
    )


@pytest.mark.parametrize(("shards", "tolerance"), [(3, 0.01), (40, 0)])
def test_shards_are_sorted_contiguous_and_balanced_with_skewed_key(
    spark, shards, tolerance
):
    rng = random.Random(4)
    input_rows = [
        (7 if i % 3 == 0 else rng.randrange(-(2**63), 2**63), i, rng.randint(1, 100))
        for i in range(9000)
    ]
    actual = rows(
        assign_test_shards(spark, input_rows, shards, tolerance=tolerance),
        "shard",
        "slot",
        "major",
        "minor",
        "size",
    )
    assert [row[2:] for row in actual] == sorted(input_rows)

    sizes_by_shard = defaultdict(list)
    target_size = sum(row[2] for row in input_rows) / shards
    cumulative_size = 0
    for shard, slot, _, _, size in actual:
        assert slot == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size)
    for shard in range(shards):
        cumulative_size += sum(sizes_by_shard[shard])
        assert abs(cumulative_size - target_size * (shard + 1)) <= max(
            tolerance * target_size, 50
        )


def test_shard_boundaries_are_closest_to_ideal_offsets(spark):
    rng, shards = random.Random(5), 11
    input_rows = sorted(
        (rng.randrange(50), i, rng.choice([1, 2, 30, 400])) for i in range(2000)
    )
    offsets = [0, *accumulate(size for *_, size in input_rows)]
    ideal_offsets = (
        Fraction(offsets[-1] * shard, shards) for shard in range(1, shards)
    )
    boundaries = [
        min(range(len(offsets)), key=lambda i: abs(offsets[i] - ideal))
        for ideal in ideal_offsets
    ]
    expected, row_counts = [], Counter()
    for i, row in enumerate(input_rows):
        shard = sum(boundary <= i for boundary in boundaries)
        expected.append((*row, shard, row_counts[shard]))
        row_counts[shard] += 1
    assert (
        rows(
            assign_test_shards(spark, input_rows, shards, tolerance=0),
            "major",
            "minor",
            "size",
            "shard",
            "slot",
        )
        == expected
    )


def test_assigns_shards_to_null_extreme_duplicate_and_oversized_rows(spark):
    input_rows = [
        (None, None, None),
        (0, 0, 5),
        (0, 0, 5),
        (1, 0, -3),
        (2**63 - 1, 2**63 - 1, 1000),
    ]
    assert rows(
        assign_test_shards(spark, input_rows, 4), "shard", "slot", "major", "key"
    ) == [
        (0, 0, None, "rubbish"),
        (0, 1, 0, "rubbish"),
        (0, 2, 0, "rubbish"),
        (0, 3, 1, "rubbish"),
        (2, 0, 2**63 - 1, "rubbish"),
    ]


def test_zero_size_rows_get_contiguous_slots(spark):
    assert rows(assign_test_shards(spark, [(1, 1, 0), (2, 2, 0)], 2), "slot") == [
        (0,),
        (1,),
    ]


def test_plan_has_single_shuffle_and_no_python_udfs(spark, capsys):
    assign_test_shards(spark, [(i, 0, 1) for i in range(50)], 5).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
