"""Text normalization for names, addresses and search terms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelwright.functions.columns import ColumnOrName, column

# Any character without Unicode's White_Space property. Spark's default trim only strips ASCII spaces.
_NON_WHITESPACE = r"\P{IsWhite_Space}"


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and strip leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.lower(
        F.regexp_extract(text, f"(?s){_NON_WHITESPACE}(?:.*{_NON_WHITESPACE})?", 0)
    )


def normalize_text_or_null(text: ColumnOrName) -> Column:
    """Normalize the text, returning null if the result is empty."""
    return F.nullif(normalize_text(text), F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Whether the text is null, empty or whitespace-only."""
    return F.coalesce(~column(text).rlike(_NON_WHITESPACE), F.lit(True))


def words(text: ColumnOrName) -> Column:
    """Lowercase the text and tokenize it on whitespace. Punctuation and accents are preserved."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{_NON_WHITESPACE}+"), 0)


def phrases(tokens: ColumnOrName) -> Column:
    """Return the distinct unigrams and bigrams in an array of tokens."""
    # Each match consumes one token and captures it together with the next, so that bigrams overlap.
    bigrams = F.regexp_extract_all(
        F.array_join(tokens, " "), F.lit("(?<![^ ])(?=([^ ]++ [^ ]++))[^ ]++"), 1
    )
    return F.array_union(tokens, bigrams)
