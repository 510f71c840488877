"""Sorting, ranking and top-k. Ties are always broken by explicit columns, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sort_report(
    df: DataFrame, keys: Sequence[str], largest_first: str | None = None
) -> DataFrame:
    """Sort by the ``largest_first`` measure descending, if given, then by the keys ascending with nulls first."""
    return df.orderBy(*([F.desc(largest_first)] if largest_first else []), *keys)


def sort_by_custom_order(
    df: DataFrame, label_col: str, order: Sequence[str], then: Sequence[str] = ()
) -> DataFrame:
    """Sort by the position of ``label_col`` in ``order``. Unlisted labels sort last."""
    position = F.nullif(
        F.array_position(F.lit(list(order)), F.col(label_col)), F.lit(0)
    )
    return df.orderBy(position.asc_nulls_last(), *then)


def with_rank(
    df: DataFrame,
    partition_cols: Sequence[str],
    measure: str,
    tiebreakers: Sequence[str],
    rank_col: str,
) -> DataFrame:
    """Add a 1-based row number per group, ordered by the measure descending, then by ``tiebreakers`` with nulls first.

    Each group is sorted in a single task, so use this on data aggregated to one row per label, not on fact rows.
    """
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc(measure), *tiebreakers
    )
    return df.withColumn(rank_col, F.row_number().over(rank_window))


def top_k(
    df: DataFrame,
    partition_cols: Sequence[str],
    measure: str,
    k: int,
    tiebreakers: Sequence[str],
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top k rows of each group, or of the whole table if ``partition_cols`` is empty.

    Spark keeps only k rows per group in each task before the shuffle, so very large groups add no extra cost.
    """
    return with_rank(df, partition_cols, measure, tiebreakers, rank_col).filter(
        F.col(rank_col) <= k
    )
