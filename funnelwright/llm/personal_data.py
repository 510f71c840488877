"""Personal data (PII) detection by bootstrapping context patterns from known formats.

The seeds are valid addresses, card numbers, phone numbers and strings that look randomly generated. The one or two
words before or after a mention are its context patterns, giving a bipartite graph of patterns and instances. Trust
propagates from instances to high-precision patterns, and from those patterns to new identifiers next to them, which
in turn support further patterns (Agichtein and Gravano, "Snowball", 2000).
"""

import re
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from funnelwright.functions.columns import is_true
from funnelwright.functions.numbers import total
from funnelwright.llm.frames import build_join_key, unwrap_rows, join_results, wrap_rows
from funnelwright.llm.mentions import (
    DISCOVERED_KIND,
    find_candidate_spans,
    find_known_spans,
    looks_generated,
    shape_of,
)
from funnelwright.llm.tokens import (
    BARE_WORD,
    extract_bare_words,
    hash_words_ignore_case,
    shingle_at,
    explode_shingles,
    apply_bloom_filter,
)
from funnelwright.llm.words import iter_chunk_slices
from funnelwright.operators.joins import join_dimension
from funnelwright.operators.reshape import build_grid
from funnelwright.sources.workspace import materialize, releasing

PATTERN_WIDTHS = (1, 2)

# Penalty on a pattern for each adjacent candidate that is not yet trusted, relative to 1 for an ordinary word.
# No penalty applies if the candidate has the same shape as one of the pattern's trusted instances.
UNKNOWN_INSTANCE_PENALTY = 0.25

_PATTERN_KEY = ["side", "shingle"]
_WORD = re.compile(BARE_WORD)
_MENTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "is_seed": pa.bool_(),
        }
        | {name: pa.string() for name in ("value", "shape", "before", "after")}
    )
)


@releasing
def find_personal_data(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    seeds: Sequence[str] = (),
    confidence: float = 0.7,
    support: int = 3,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` (code points, end exclusive) of each match, sorted by start.

    The kinds ``email``, ``ip``, ``card`` and ``phone`` are detected from the text alone and are always reported. An
    ``identifier`` is a string that appears, anywhere in the corpus, next to a pattern with at least ``confidence`` and
    at least ``support`` distinct trusted instances. Scoring repeats until no new identifier is found. ``seeds`` are
    known identifiers, such as a few customer numbers, which are trusted from the start. A string that only looks
    generated adds evidence for its patterns but, like any other candidate, is reported only if one of them is accepted.

    All rows are preserved, including duplicates and rows with a null id; duplicates add to a pattern's counts but not
    to its support. Null and empty texts have no spans, long texts are not truncated, and empty input gives empty
    output. Spans with the same start follow the order of the kinds above. An existing ``spans`` column is overwritten.
    """
    join_key = build_join_key(id_col, text_col)
    wrapped = wrap_rows(docs, **join_key, text=F.col(text_col))

    @F.arrow_udf(from_arrow_type(_MENTIONS_TYPE))
    def mentions_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_extract_mentions(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    exploded = wrapped.select(
        *join_key, F.posexplode_outer(mentions_udf("text")).alias("place", "mention")
    ).where("place IS NOT NULL")
    mentions = materialize(
        _with_patterns(exploded.select(*join_key, "place", "mention.*")), "mentions"
    )
    trusted = _bootstrap_instances(
        materialize(_build_pattern_graph(mentions, wrapped, support), "graph"),
        seeds,
        confidence,
        support,
    )

    scored = join_dimension(mentions, trusted, "instance", "left")
    reported = scored.where(
        (F.col("kind") != DISCOVERED_KIND) | F.col("trust").isNotNull()
    )
    sorted_spans = F.array_sort(
        F.collect_set(F.struct("place", F.struct("kind", "start", "end").alias("span")))
    )
    spans_by_doc = reported.groupBy(*join_key).agg(sorted_spans["span"].alias("spans"))
    return unwrap_rows(
        join_results(wrapped, spans_by_doc, join_key),
        spans=F.coalesce("spans", F.array()),
    )


def redact(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each of a text's ``spans`` with ``[kind]``. Overlapping spans are merged and take the first one's kind.

    Null and empty texts, texts with null spans and all other columns are unchanged. Empty input gives empty output.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return df.withColumn(text_col, redact_udf(text_col, "spans"))


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def _extract_mentions(texts: pa.Array) -> pa.Array:
    mentions = [None] * len(texts)
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, "[0-9@_]").fill_null(False)
    ):
        mentions[row] = list(_iter_mentions(texts[row].as_py()))
    return pa.array(mentions, _MENTIONS_TYPE)


def _iter_mentions(text: str) -> Iterator[tuple]:
    """Yield a text's seeds and candidates in order, with the nearest whole words on each side, at any distance."""
    known_spans = find_known_spans(text)
    reversed_text = text[::-1]

    def get_context(source: str, position: int) -> str:
        return " ".join(
            match[0]
            for match in islice(_WORD.finditer(source, position), max(PATTERN_WIDTHS))
        )

    for kind, start, end in sorted(
        [*known_spans, *find_candidate_spans(text, known_spans)],
        key=lambda span: span[1],
    ):
        value = text[start:end]
        before = get_context(reversed_text, len(text) - start)[::-1]
        is_seed = kind != DISCOVERED_KIND or looks_generated(value)
        yield kind, start, end, is_seed, value, shape_of(value), before, get_context(
            text, end
        )


def _with_patterns(mentions: DataFrame) -> DataFrame:
    """Replace each mention's strings with hashes: its ``instance`` and its ``patterns`` of (side, shingle) pairs."""

    def build_pattern(side: str, width: int) -> Column:
        words = hash_words_ignore_case(extract_bare_words(F.col(side)))
        shingle = shingle_at(
            words, F.size(words) - width if side == "before" else F.lit(0), width
        )
        return F.when(
            F.size(words) >= width,
            F.struct(F.lit(side).alias("side"), shingle.alias("shingle")),
        )

    patterns = [
        build_pattern(side, width)
        for side in ("before", "after")
        for width in PATTERN_WIDTHS
    ]
    instance_cols = {
        "instance": F.xxhash64("value"),
        "shape": F.xxhash64("shape"),
        "length": F.length("value"),
    }
    hashed = mentions.withColumns(
        {**instance_cols, "patterns": F.array_compact(F.array(*patterns))}
    )
    return hashed.drop("value", "before", "after")


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, support: int
) -> DataFrame:
    """Build one edge per (pattern, instance), with its ``mentions`` count and the pattern's corpus ``occurrences``.

    A short string, such as a year, can appear next to a pattern by chance. ``is_telling`` therefore marks an edge as
    significant only if it covers enough of the candidate's mentions: all of them for a one-character candidate, with
    the required fraction halving for each additional character. Patterns with too few instances to be accepted, or
    with no significant edge, cannot discover anything and are pruned.
    """
    cooccurrences = mentions.select(
        "instance", "shape", "length", "is_seed", F.inline("patterns")
    )
    edges = cooccurrences.groupBy(*_PATTERN_KEY, "instance", "shape", "length")
    edges = edges.agg(F.count("*").alias("mentions"), F.max("is_seed").alias("is_seed"))
    instance_counts = (
        mentions.where(F.col("kind") == DISCOVERED_KIND)
        .groupBy("instance")
        .agg(F.count("*").alias("anywhere"))
    )
    is_significant = is_true(
        F.col("mentions") * F.pow(2, F.col("length") - 1) >= F.col("anywhere")
    )
    edges = join_dimension(edges, instance_counts, "instance", "left").withColumn(
        "is_telling", is_significant
    )
    edges = materialize(edges.drop("length", "anywhere"), "edges")

    is_eligible = (F.count("*") >= support) & F.max("is_telling")
    patterns = materialize(
        edges.groupBy(_PATTERN_KEY)
        .agg(is_eligible.alias("promising"))
        .where("promising"),
        "patterns",
    )
    shingles = apply_bloom_filter(
        explode_shingles(texts, PATTERN_WIDTHS).select("shingle"), patterns
    )
    pattern_counts = patterns.join(
        shingles.groupBy("shingle").agg(F.count("*").alias("occurrences")), "shingle"
    )
    return join_dimension(edges, pattern_counts.drop("promising"), _PATTERN_KEY)


def _bootstrap_instances(
    edges: DataFrame, seeds: Sequence[str], confidence: float, support: int
) -> DataFrame:
    """Return each ``instance`` that is in ``seeds`` or is discovered by an accepted pattern, with its ``trust``.

    An instance inherits the confidence of its best pattern, and a pattern's confidence never exceeds the trust of its
    instances. Trust therefore decays with distance from the seeds, which limits semantic drift and terminates the loop.
    """
    seeds_df = build_grid(
        edges.sparkSession, value=F.lit(sorted(set(seeds))).cast("array<string>")
    )
    trusted = seeds_df.select(
        F.xxhash64("value").alias("instance"), F.lit(1.0).alias("trust")
    )
    while True:
        scored_edges = join_dimension(edges, trusted, "instance", "left")
        accepted = _score_patterns(scored_edges).where(
            (F.round("confidence", 9) >= confidence) & (F.col("support") >= support)
        )
        matched = join_dimension(
            scored_edges.where(F.col("is_telling") & F.col("trust").isNull()),
            accepted,
            _PATTERN_KEY,
        )
        discovered = materialize(
            matched.groupBy("instance").agg(F.max("confidence").alias("trust")),
            "discovered",
        )
        if discovered.isEmpty():
            return trusted
        trusted = materialize(trusted.union(discovered), "trusted")


def _score_patterns(edges: DataFrame) -> DataFrame:
    """Compute each pattern's ``support`` and ``confidence`` (trust-weighted mentions over non-neutral occurrences)."""
    trust = F.when(F.col("is_seed"), 1.0).otherwise(F.col("trust"))
    mentions = F.col("mentions")
    shape_stats = edges.groupBy(*_PATTERN_KEY, "occurrences", "shape").agg(
        F.sum(trust * mentions).alias("vouching"),
        F.count(trust).alias("support"),
        F.sum(mentions).alias("mentions"),
        total(mentions, where=trust.isNull()).alias("unknown"),
    )
    neutral_count = F.sum(
        F.col("unknown")
        * F.when(F.col("support") > 0, 1.0).otherwise(1 - UNKNOWN_INSTANCE_PENALTY)
    )
    effective_count = F.greatest(F.max("occurrences"), F.sum(mentions)) - neutral_count
    confidence = F.sum("vouching") / (effective_count + 1)
    return shape_stats.groupBy(_PATTERN_KEY).agg(
        confidence.alias("confidence"), F.sum("support").alias("support")
    )
