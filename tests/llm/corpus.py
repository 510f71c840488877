"""Helpers for building small test corpora. All words, addresses and numbers are synthetic."""

import random
import re

from tests.support.tables import make_df

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()

# Null, empty, blank, unspaced and non-ASCII texts, plus characters that only Unicode treats as whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x" * 70_000,
    "É é İ ß 😀",
    "a\xa0b\u2003c\x1cd\x85e",
    "\x00 \x00",
    "?!",
]


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with up to `num_edits` randomly chosen words replaced."""
    edited = list(words)
    for index in rng.sample(range(len(words)), min(num_edits, len(words))):
        edited[index] = f"edit{rng.randrange(10**6)}"
    return edited


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_documents_df(spark, rows, clashing: str = ""):
    """Build a multi-partition (doc_id, text) DataFrame, with a dummy column for each name in `clashing`."""
    dummy_columns = [f"'rubbish' AS `{name}`" for name in clashing.split()]
    return (
        make_df(spark, "doc_id long, text string", rows)
        .selectExpr("*", *dummy_columns)
        .repartition(3)
    )
