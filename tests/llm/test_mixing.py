"""Test source mixing against a reference that iteratively redistributes the budget and sorts by sampling key."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from funnelwright.llm import mixing
from funnelwright.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from tests.support.results import rows
from tests.support.tables import make_df

DOCS_SCHEMA = "doc_id long, source string, size long, quality double"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_mix_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    targets = {}
    while len(targets) < len(sizes):
        remaining, pending = (
            budget * sum(sizes.values()) - sum(targets.values()),
            sizes.keys() - targets.keys(),
        )
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in pending)
            for source in pending
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in pending
            if shares[source] > max_epochs * sizes[source]
        }
        targets |= capped or shares
    return targets


@pytest.mark.parametrize("bands", [(1, 4), mixing.BANDS])
def test_mix_selects_full_epochs_then_lowest_sampling_keys(spark, monkeypatch, bands):
    monkeypatch.setattr(mixing, "BANDS", bands)
    rng = random.Random(6)
    sources = rng.choices(
        ["B", "a", "b", "src10", "src2", "é", None], [1, 30, 20, 8, 10, 3, 25], k=3000
    )
    input_rows = [
        (doc_id, source, rng.randrange(200), rng.random())
        for doc_id, source in enumerate(sources)
    ]
    docs_df = (
        make_df(spark, DOCS_SCHEMA, input_rows)
        .repartition(5)
        .selectExpr("*", "'rubbish' AS key", "'rubbish' AS target")
    )
    mixed_df = mix_sources(
        docs_df,
        assign_cyclic_weights(docs_df, [5, 2, 1]),
        F.col("size"),
        F.col("quality"),
        budget=1.5,
    )
    sampling_key = mixing._log_sampling_key(
        F.xxhash64(F.lit(0), "doc_id"), F.col("quality")
    )
    actual = rows(
        mixed_df, sampling_key, "source", "size", "source_size", "target", "copies"
    )

    sizes, cumulative_sizes = Counter(), Counter()
    for _, source, size, _ in input_rows:
        sizes[source] += size
    targets = reference_mix_targets(
        sizes, {"B": 5, "a": 2, "b": 1, "src10": 5, "src2": 2, "é": 1, None: 5}, 1.5, 2
    )
    assert len(actual) == len(input_rows) and {row[-1] for row in actual} == {0, 1, 2}
    for _, source, size, source_size, target, copies in actual:
        epochs, remainder = divmod(targets[source], sizes[source])
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert size * copies == size * (
            epochs + (cumulative_sizes[source] + size / 2 <= remainder)
        )
        cumulative_sizes[source] += size


def test_weights_and_targets_for_many_sources_are_computed_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(7)
    names = [*sorted(f"host{i}" for i in range(5000)), None]
    sizes = {name: int(10 * rng.paretovariate(1.2)) for name in names}
    expected = {name: [5, 2, 1][i % 3] for i, name in enumerate(names)}
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(i, name, sizes[name], 1.0) for i, name in enumerate(names)],
    ).repartition(5)

    weights_df = assign_cyclic_weights(docs_df, [5, 2, 1])
    weight_rows = weights_df.withColumn("task", F.spark_partition_id()).collect()
    assert {source: weight for source, weight, _ in weight_rows} == expected
    assert len({partition_id for _, _, partition_id in weight_rows}) > 1
    mixed_df = mix_sources(docs_df, weights_df, F.col("size"), budget=1.5)
    assert dict(rows(mixed_df, "source", "target")) == pytest.approx(
        reference_mix_targets(sizes, expected, 1.5, 2)
    )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(1, "a", 10, 1.0), (2, "b", 700, 1.0), (3, None, 3, 1.0)]
    )
    mixed_df = mix_sources(
        docs_df, assign_cyclic_weights(docs_df, [0.3, 0.1]), F.col("size"), budget=5
    )
    assert rows(mixed_df, "doc_id", "target", "copies") == [
        (1, 20, 2),
        (2, 1400, 2),
        (3, 6, 2),
    ]


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(i, "web", 10, [0.0, 1.0, 4.0][i % 3]) for i in range(6000)],
    )
    weights_df = make_df(spark, WEIGHTS_SCHEMA, [("web", 1.0)])
    first, second = (
        rows(
            explode_copies(
                mix_sources(
                    df, weights_df, F.col("size"), F.col("quality"), budget=0.05
                )
            )
        )
        for df in (docs_df, docs_df.repartition(7))
    )
    quality_counts = Counter(row[3] for row in first)
    assert first == second and quality_counts.total() == 300
    assert (
        quality_counts[0.0] == 0 and 2.8 < quality_counts[4.0] / quality_counts[1.0] < 5
    )


def test_mix_handles_edge_case_rows_and_weights(spark):
    input_rows = [
        (1, "a", 10, None),
        (1, "a", 10, None),
        (None, "a", None, float("nan")),
        (2, "unlisted", 20, 1.0),
    ]
    input_rows += [(3, "wordless", 0, -1.0), (4, "unwanted", 10, 1.0)]
    weights_df = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 1.0), ("a", 1.0), ("wordless", 9.0), ("unwanted", 0.0), ("absent", 9.0)],
    )
    mixed_df = mix_sources(
        make_df(spark, DOCS_SCHEMA, input_rows),
        weights_df,
        F.col("size"),
        F.col("quality"),
    )
    actual = rows(mixed_df, "doc_id", "target", "copies")
    assert actual == [
        (None, 40, 2),
        (1, 40, 2),
        (1, 40, 2),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_explode_copies_numbers_copies_in_configurable_column(spark):
    mixed_df = make_df(
        spark,
        "epoch string, copies long",
        [("modern", 2), ("ancient", 0), ("unknown", None)],
    )
    assert rows(explode_copies(mixed_df)) == [(0,), (1,)]
    assert rows(explode_copies(mixed_df, "pass")) == [("modern", 0), ("modern", 1)]
    assert explode_copies(mixed_df.limit(0)).isEmpty()
