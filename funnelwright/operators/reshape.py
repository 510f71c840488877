"""Reshape aggregates for reporting: fill in missing rows and convert between long and wide formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import to_column_name, alias_columns
from funnelwright.functions.numbers import coalesce_zero, total


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Perform a null-safe full outer join in a single shuffle. Each input must have one row per key."""
    unioned = union_all(*dfs)
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )


def fill_nulls_with_zero(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    return df.withColumns({measure: coalesce_zero(measure) for measure in measures})


def explode_axes(df: DataFrame, **axes: Column | Sequence) -> DataFrame:
    """Repeat each row for every combination of axis values. Each axis is a list or an array expression."""
    for name, values in axes.items():
        df = df.withColumn(
            name,
            F.explode(values if isinstance(values, Column) else F.lit(list(values))),
        )
    return df


def build_grid(spark: SparkSession, **axes: Column | Sequence) -> DataFrame:
    """Build the Cartesian product of the axes: the cells that a report must show even when they have no data."""
    return explode_axes(spark.range(1, numPartitions=1), **axes).drop("id")


def explode_variants(
    df: DataFrame, id_cols: Sequence[str], variants: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Explode each row into one row per variant. All variants must define the same new columns in the same order."""
    return df.select(
        *id_cols,
        F.inline(F.array(*(F.struct(*alias_columns(variant)) for variant in variants))),
    )


def join_to_market_spine(
    markets: DataFrame, df: DataFrame, **axes: Column | Sequence
) -> DataFrame:
    """Left join ``df`` onto a spine of ``markets`` crossed with the axes, filling missing measures with zero.

    The join keys are the columns that ``df`` shares with the spine. Rows for any other market are dropped.
    """
    spine = explode_axes(markets, **axes)
    join_keys = [name for name in df.columns if name in spine.columns]
    measures = [
        name
        for name, dtype in df.dtypes
        if name not in join_keys and dtype != "boolean"
    ]
    return fill_nulls_with_zero(spine.join(df, join_keys, "left"), measures)


def densify(
    df: DataFrame, keys: Sequence[str], axis: str, values: Column | Sequence
) -> DataFrame:
    """Return one row per existing key and each of the given ``values`` of ``axis``, zero-filling missing rows.

    ``df`` must have one row per key and axis value. Other axis values are dropped. Nulls in existing rows are preserved.
    """
    axis_values = values if isinstance(values, Column) else F.lit(list(values))
    measures = [name for name in df.columns if name not in (*keys, axis)]
    map_entry = F.when(
        F.array_contains(axis_values, F.col(axis)), F.struct(axis, F.struct(*measures))
    )
    measure_maps = df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("_known")
    )
    cell = F.try_element_at("_known", axis)
    filled_measures = {
        name: F.when(cell.isNull(), 0).otherwise(cell[name]) for name in measures
    }
    return explode_axes(measure_maps, **{axis: axis_values}).select(
        *keys, axis, *alias_columns(filled_measures)
    )


def pivot_measures(
    df: DataFrame,
    keys: Sequence[str],
    axis: str,
    values: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Pivot measures into zero-filled ``<value>_<measure>`` columns. ``values`` determines the output schema."""
    columns = {
        f"{to_column_name(value)}_{measure}": total(measure, where=F.col(axis) == value)
        for value in values
        for measure in measures
    }
    return df.groupBy(*keys).agg(*alias_columns(columns))


def transpose_metrics(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, Column],
    axis: str,
    values: Sequence[str],
) -> DataFrame:
    """Transpose to one row per ``metric`` and key, with one column per value of ``axis``."""
    variants = [
        {"metric": F.lit(metric), "_cell": expr} for metric, expr in metrics.items()
    ]
    unpivoted = explode_variants(df, [*keys, axis], variants)
    columns = {
        to_column_name(value): F.max(F.when(F.col(axis) == value, F.col("_cell")))
        for value in values
    }
    return unpivoted.groupBy("metric", *keys).agg(*alias_columns(columns))
