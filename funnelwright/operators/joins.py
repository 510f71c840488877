"""Skew-tolerant joins between fact and dimension tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024

# Maximum number of 64-bit words in a Bloom filter. The words and their indices together fill the broadcast limit.
BLOOM_FILTER_WORDS = BROADCAST_LIMIT_BYTES // 16


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the plan's file-based size estimate is within the broadcast limit. Unknown sizes return false."""
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= BROADCAST_LIMIT_BYTES
    )


def join_dimension(
    df: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a dimension table of any size.

    Small dimensions are broadcast. Others are rebalanced before a shuffle join: adaptive query execution splits a
    skewed partition only when both sides come directly from a shuffle, which is not the case for a dimension that
    was just grouped by the join key.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        dimension.hint("broadcast" if is_broadcastable(dimension) else "rebalance"),
        join_keys,
        how,
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely do not.

    Keys are hashed into a bitmap of bounded size, so the false positive rate grows with their number: about 3% for
    a million keys. Rows with equal keys land on the same side, and a null key matches only null.
    """
    key_hash = F.xxhash64(on)
    word_index = F.when(F.col(on).isNull(), -1).otherwise(
        F.pmod(F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS))
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = (
        keys.groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bit_mask).alias("_bits"))
        .hint("broadcast")
    )
    might_contain = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def with_market(
    leads: DataFrame, country_market: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``market`` by exact match on the lead's country. Unmatched leads are dropped by default."""
    return join_dimension(
        leads, country_market.select("country", "market"), "country", how
    )


def with_spend_market(
    spend: DataFrame, markets: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``market`` by exact match on the spend key. Unmatched rows are dropped by default."""
    return join_dimension(
        spend, markets.select("spend_key", "market"), "spend_key", how
    )


def with_family_by_code(
    leads: DataFrame, product_families: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``family`` by joining on the lead's lowercased product code."""
    normalised_leads = leads.withColumn("product_code", F.lower("product"))
    return join_dimension(
        normalised_leads,
        product_families.select("product_code", "family"),
        "product_code",
        how,
    )


def with_spend_family(spend: DataFrame, product_families: DataFrame) -> DataFrame:
    """Add ``family`` by exact match on product, returning each spend row once per matching family."""
    families = product_families.select(
        F.col("spend_product").alias("product"), "family"
    ).distinct()
    return join_dimension(spend, families, "product")


def get_ad_group_products(ad_group_themes: DataFrame) -> DataFrame:
    """Return the ``product`` of each ad group that has exactly one in the manually maintained mapping."""
    grouped = ad_group_themes.filter(F.col("product").isNotNull()).groupBy(
        "ad_group_id"
    )
    product_bounds = grouped.agg(
        F.min("product").alias("product"), F.max("product").alias("last_product")
    )
    return product_bounds.filter(F.col("product") == F.col("last_product")).drop(
        "last_product"
    )


def with_mapped_product(
    df: DataFrame, ad_group_themes: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the ad group's mapped ``product``. Duplicate or conflicting mappings never cause join fan-out."""
    return join_dimension(
        df, get_ad_group_products(ad_group_themes), "ad_group_id", how
    )
