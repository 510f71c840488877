"""Spark expressions for word tokenisation and shingling."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches a run of non-whitespace characters. By default, Java regexes only recognise ASCII whitespace.
WHITESPACE_TOKEN = r"\S+"

# Matches a run of ASCII letters, digits and non-ASCII characters. The separators are listed individually because Java
# tests such a list with one table lookup, whereas it tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
BARE_WORD = f"[^{_SEPARATORS}]+"

# Size of the Bloom filter over target shingles, in 64-bit words.
BLOOM_FILTER_WORDS = 1 << 20


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regex pattern, returning 0 for null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(pattern)).cast("long")


def extract_bare_words(text: Column) -> Column:
    """Split text into words without surrounding punctuation, returning an empty array for null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(BARE_WORD), 0)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def hash_words_ignore_case(words: Column) -> Column:
    """Hash each word after upper-casing it. Unlike lower-casing, upper-casing never depends on adjacent letters."""
    return F.transform(words, lambda word: F.xxhash64(F.upper(word)))


def shingle_at(hashes: Column, position: Column, width: int) -> Column:
    """Combine ``width`` word hashes from a zero-based position into one hash, using fewer at the end of the array."""
    return F.xxhash64(*(F.get(hashes, position + offset) for offset in range(width)))


def explode_shingles(
    texts: DataFrame, widths: Sequence[int], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per case-insensitive ``shingle`` of each ``text``, with its ``position`` in the text's ``words``.

    All rows of a text share one ``words`` array. Drop or slice it before shuffling or persisting the result.
    """
    words = F.col("words")
    hashes = F.col("hashes")
    position = F.col("position")
    tokenized = texts.select(
        *keep_cols, extract_bare_words(F.col("text")).alias("words")
    ).withColumn("hashes", hash_words_ignore_case(words))
    # An inner explode would make Spark tokenise every text a second time to filter out the empty ones first.
    exploded = tokenized.select(
        "*", F.posexplode_outer(hashes).alias("position", "hash")
    )
    shingles = [
        F.when(position + width <= F.size(hashes), shingle_at(hashes, position, width))
        for width in widths
    ]
    shingle = F.explode(F.array(*shingles).cast("array<long>"))
    return exploded.select(*keep_cols, words, position, shingle.alias("shingle"))


def apply_bloom_filter(corpus: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep rows whose ``shingle`` is in ``targets``, plus a few false positives, without shuffling the corpus.

    Only a fixed-size Bloom filter is broadcast, regardless of the number of target shingles.
    """
    slot = F.pmod(F.shiftright("shingle", 12), F.lit(BLOOM_FILTER_WORDS))
    first_bit, second_bit = (
        F.expr(f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))")
        for shift in (0, 6)
    )
    bits = first_bit.bitwiseOR(second_bit)
    masks = targets.groupBy(slot.alias("slot")).agg(F.bit_or(bits).alias("mask"))
    probed = corpus.withColumn("slot", slot).join(F.broadcast(masks), "slot")
    return probed.filter(F.col("mask").bitwiseAND(bits) == bits).select(corpus.columns)
