"""Mixing sources to target weights by weighted sampling without replacement.

Each source first contributes as many full epochs as fit in its target. For the remainder, each document gets an
exponentially distributed key divided by its quality, and documents are selected in key order until the budget is spent
(Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006).
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.llm.frames import unwrap_rows, wrap_rows
from funnelwright.operators.joins import join_dimension
from funnelwright.sources.workspace import materialize

# Number of bands (histogram buckets) per unit of log key at each refinement level. For any quality distribution, a band
# at the finest level is expected to hold less than a millionth of a source's documents.
BANDS = (1 << 3, 1 << 11, 1 << 19)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column | None = None,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies``, the number of times each row is sampled, and its source's ``source_size`` and ``target``.

    ``weights`` has the columns ``source`` and ``weight``. ``budget`` times the total ``size`` is allocated to the
    sources by weight. Each source is capped at ``max_epochs`` times its own size, and the excess is redistributed to
    the others. Documents are never split, so a source misses its target by at most half a document. The random draw
    depends only on the id and ``seed``, so results are deterministic regardless of partitioning.

    A null source is treated as a separate source. Sources without a positive weight are not sampled, and multiple
    weights for one source are summed. Null and negative sizes count as 0. Rows without a positive quality are sampled
    last. Rows with the same id (including null) and quality tie and are selected together. Empty input gives empty
    output. Existing columns with the output names are overwritten.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("neither the budget nor the number of epochs can be negative")
    keyed = wrap_rows(
        docs,
        source=F.struct(F.col(source_col).alias("name")),
        size=F.greatest(size.cast("long"), F.lit(0)),
        key=_log_sampling_key(
            F.xxhash64(F.lit(seed), id_col), F.lit(1.0) if quality is None else quality
        ),
    )
    sampling_keys = materialize(keyed.drop("row"), "draws")
    targets = _targets(sampling_keys, weights, budget, max_epochs)
    plan = materialize(
        targets.join(_find_cutoff_keys(sampling_keys, targets), "source", "left"), "mix"
    )
    is_sampled = F.coalesce(F.col("key") <= F.col("last_key"), F.lit(False))
    return unwrap_rows(
        join_dimension(keyed, plan, "source"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=F.col("epochs") + is_sampled.cast("long"),
    )


def explode_copies(mixed: DataFrame, epoch_col: str = "epoch") -> DataFrame:
    """Explode a mix into one row per copy, replacing ``copies`` with a zero-based epoch number.

    Rows with null or zero copies are dropped, duplicate rows are each exploded, and empty input gives empty output.
    An existing column named ``epoch_col`` is overwritten, so pass another name to keep it.
    """
    epochs = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    return (
        mixed.filter(F.col("copies") > 0).withColumn(epoch_col, epochs).drop("copies")
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the distinct sources in code point order, nulls last.

    There may be as many sources as hosts on the web, so they are range-partitioned and numbered within each partition,
    offset by the row count of the preceding partitions.
    """
    sort_order = F.col("source").asc_nulls_last()
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    partitioned = materialize(
        sources.repartitionByRange(sort_order).withColumn(
            "range", F.spark_partition_id()
        ),
        "sources",
    )
    counts = dict(partitioned.groupBy("range").count().collect())
    offsets = accumulate(
        (counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))),
        initial=0,
    )
    local_index = (
        F.row_number().over(Window.partitionBy("range").orderBy(sort_order)) - 1
    )
    cycle_index = (
        F.get(F.lit([offset % len(cycle) for offset in offsets]), "range") + local_index
    ) % len(cycle)
    return partitioned.select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def _log_sampling_key(draw: Column, quality: Column) -> Column:
    """Return log(E / quality), where E is an exponential variate derived from the 64-bit hash ``draw``."""
    uniform = (F.shiftrightunsigned(draw, 12) + 0.5) / float(1 << 52)
    clamped = F.least(
        F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(1e-300)),
        F.lit(1e300),
    )
    return F.log(-F.log(uniform)) - F.log(clamped)


def _targets(
    sampling_keys: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and the remainder ``rest``."""
    grouped_weights = weights.filter(F.col("weight") > 0).groupBy(
        F.struct(F.col("source").alias("name")).alias("source")
    )
    sizes = sampling_keys.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sizes.join(
        grouped_weights.agg(F.sum("weight").cast("double").alias("weight")),
        "source",
        "left",
    )
    size = F.col("source_size")
    sources = materialize(weighted.withColumn("capacity", size * max_epochs), "sources")

    target = F.least(
        F.coalesce(
            F.col("weight") * _solve_share_per_weight(sources, budget), F.lit(0.0)
        ),
        "capacity",
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0))
    return sources.select("source", size, target.alias("target")).withColumns(
        {"epochs": epochs, "rest": F.col("target") - epochs * size}
    )


def _solve_share_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the allocation per unit of ``weight`` after redistributing the excess of sources at ``capacity``.

    The redistribution is Newton's method on a piecewise linear function, so it converges exactly in a few aggregation
    passes.
    """
    share = 0.0
    while True:
        is_capped = F.col("capacity") <= F.col("weight") * share
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("capacity")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_share := (budget * total_size - capped_size) / uncapped_weight)
            <= share
        ):
            return share
        share = next_share


def _find_cutoff_keys(sampling_keys: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source with a partial epoch, find the ``last_key`` whose cumulative size is closest to ``rest``.

    The cumulative size is computed over a few hundred key bands, then refined within the band where the budget runs
    out. Only the documents in the final band are sorted, so a large source does not become a hot key.
    """

    def preceding_size(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("size")

    budgets = targets.select(
        "source",
        F.col("rest").alias("left"),
        F.lit(None).cast("double").alias("earlier_key"),
    )
    candidates = join_dimension(sampling_keys, budgets, "source")
    for bands_per_unit in BANDS:
        band = F.floor(F.col("key") * bands_per_unit).alias("band")
        bands = candidates.groupBy("source", band, "left", "earlier_key")
        previous_key = F.lag("key").over(Window.partitionBy("source").orderBy("band"))
        bands = bands.agg(
            F.sum("size").alias("size"), F.max("key").alias("key")
        ).withColumns(
            {
                "left": F.col("left") - preceding_size("band"),
                "earlier_key": F.coalesce(previous_key, "earlier_key"),
            }
        )
        cutoff_bands = bands.filter(
            (F.col("left") > 0) & (F.col("left") <= F.col("size"))
        ).drop("size", "key")
        candidates = join_dimension(
            sampling_keys.select("*", band),
            materialize(cutoff_bands, "bands"),
            ["source", "band"],
        )

    key_sizes = candidates.groupBy("source", "key", "left", "earlier_key").agg(
        F.sum("size").alias("size")
    )
    cutoff = F.when(
        preceding_size("key") + F.col("size") / 2 <= F.col("left"), F.col("key")
    ).otherwise(F.col("earlier_key"))
    return (
        key_sizes.select("source", cutoff.alias("key"))
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
