"""Proportional allocation of monetary amounts, with allocations that sum to the total to the cent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.functions.numbers import to_wide_integer


def apportion(
    df: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    weight_col: str,
    tiebreakers: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Allocate each group's ``amount_col`` to its rows by integer ``weight_col``, using the largest remainder method.

    Shares of the absolute amount are rounded down to cents. Leftover cents go one each to the rows with the largest
    remainders, with ties broken by ``tiebreakers``. If all of a group's weights are 0, the amount is split equally.
    All arithmetic is on integers. Each group is processed in a single task, so it should have one row per dimension
    value, such as a country.
    """
    window = Window.partitionBy(*group_cols)
    total_cents = to_wide_integer(F.abs(amount_col) * 100)
    effective_weight = F.when(F.sum(weight_col).over(window) == 0, 1).otherwise(
        F.col(weight_col)
    )
    weighted_df = df.withColumn("_claim", effective_weight).withColumn(
        "_claims", F.sum("_claim").over(window)
    )
    # Divide the cents before multiplying so that every product stays small enough to be exact.
    weighted_remainder = total_cents % F.col("_claims") * F.col("_claim")
    quotient = ((total_cents - total_cents % F.col("_claims")) / F.col("_claims")).cast(
        "decimal(30,0)"
    )
    floor_cents = to_wide_integer(
        quotient * F.col("_claim")
        + F.call_function("div", weighted_remainder, F.col("_claims"))
    )
    floored_df = weighted_df.withColumns(
        {"_cents": floor_cents, "_remainder": weighted_remainder % F.col("_claims")}
    )

    rank = F.row_number().over(window.orderBy(F.desc("_remainder"), *tiebreakers))
    abs_share = (
        to_wide_integer(
            F.col("_cents")
            + (rank <= total_cents - F.sum("_cents").over(window)).cast("int")
        )
        / 100
    )
    signed_share = (
        F.when(F.col(amount_col) < 0, -abs_share)
        .otherwise(abs_share)
        .cast(df.schema[amount_col].dataType)
    )
    return floored_df.select(*df.columns, signed_share.alias(output_col))
