"""Size-bounded stratified sampling of labelled texts for model training."""

from collections import defaultdict
from collections.abc import Iterator
from math import sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from funnelwright.operators.joins import join_dimension
from funnelwright.sources.workspace import materialize

# Texts larger than this fraction of their label's size budget are considered after the shorter ones, so that the
# sample covers many documents.
LONG_TEXT_SHARE = 1 / 16


def sample_texts(
    labelled_df: DataFrame, sample_rows: int, size: Column, total_size: int
) -> DataFrame:
    """Sample at most ``sample_rows`` rows of ``label`` and ``text`` whose combined ``size`` fits in ``total_size``.

    Texts are sampled by their hash, ``draw``, and are never truncated: a text that does not fit is skipped. Both limits
    are split about evenly across labels, but a label with few texts gets less and the rest goes to the others. Null
    labels and texts are dropped, and texts are deduplicated per label.
    """
    texts = (
        labelled_df.select(F.col("label").cast("string"), "text")
        .dropna()
        .withColumn("draw", F.xxhash64("text"))
    )
    sizes = materialize(
        texts.select("label", "draw", size.alias("size")).distinct(), "draws"
    )
    with_counts = join_dimension(
        sizes, materialize(sizes.groupBy("label").count(), "labels"), "label"
    )
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    candidates = (
        with_counts.orderBy(expected_rank, "label", "draw")
        .limit(sample_rows)
        .select(sizes.columns)
        .collect()
    )

    key_schema = pa.schema({"label": pa.string(), "draw": pa.int64()})
    selected_keys = pa.Table.from_pylist(
        [row.asDict() for row in _select_within_budget(candidates, total_size)],
        key_schema,
    )
    sampled = texts.join(
        F.broadcast(labelled_df.sparkSession.createDataFrame(selected_keys)),
        key_schema.names,
        "left_semi",
    )
    return sampled.distinct()


def _select_within_budget(candidates: list[Row], budget: int) -> Iterator[Row]:
    """Yield rows that fit the budget, split by the square root of each label's row count, smallest total size first."""
    rows_by_label = defaultdict(list)
    for row in candidates:
        rows_by_label[row.label].append(row)
    remaining_weight = sum(sqrt(len(rows)) for rows in rows_by_label.values())
    for rows in sorted(
        rows_by_label.values(), key=lambda rows: sum(row.size for row in rows)
    ):
        label_budget = min(budget, round(budget * sqrt(len(rows)) / remaining_weight))
        remaining_weight -= sqrt(len(rows))
        for row in sorted(
            rows, key=lambda row: row.size > LONG_TEXT_SHARE * label_budget
        ):
            if row.size <= label_budget:
                label_budget, budget = label_budget - row.size, budget - row.size
                yield row
