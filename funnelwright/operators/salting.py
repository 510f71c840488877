"""Salted alternative to window aggregates, for groups too large to process in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.functions.columns import ColumnOrName

NUM_SALTS = 4096

# Maps each aggregate name to its (partial, merge) functions.
_AGGREGATE_FUNCTIONS = {
    "min": (F.min, F.min),
    "max": (F.max, F.max),
    "sum": (F.sum, F.sum),
    "count": (F.count, F.sum),
}


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregates: tuple[str, ColumnOrName]
) -> DataFrame:
    """Add group-level aggregates to every row, such as ``size=("count", "id")``. Keys must not be null.

    Groups are salted by a hash of ``salt_by``. Only one partial aggregate per salt is merged across the
    group, and the result is joined back on the keys and salt, so small groups are not replicated either.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(
            _AGGREGATE_FUNCTIONS[func][0](column).alias(name)
            for name, (func, column) in aggregates.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {
            name: _AGGREGATE_FUNCTIONS[func][1](name).over(group_window)
            for name, (func, _) in aggregates.items()
        }
    )
    return salted.join(group_aggs, [*keys, "_salt"]).select(*df.columns, *aggregates)
