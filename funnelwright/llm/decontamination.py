"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A document that
contains the window contains all of its shingles, so the prefix is a single token, the rarest shingle, which is used as
the join key. Its offset determines where the window would start and end, and candidates that fit inside their document
are verified word for word. Each match carries only its surrounding words, so the search never shuffles full texts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.llm.frames import build_join_key, unwrap_rows, join_results, wrap_rows
from funnelwright.llm.tokens import (
    BARE_WORD,
    ascii_lower,
    extract_bare_words,
    hash_words_ignore_case,
    count_matches,
    shingle_at,
    explode_shingles,
    apply_bloom_filter,
)
from funnelwright.operators.joins import join_dimension
from funnelwright.sources.workspace import materialize


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 10,
    shingle: int = 3,
) -> DataFrame:
    """Add the columns ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Text is split into words on non-alphanumeric ASCII
    characters, and A-Z is lowercased. A window is ``window`` consecutive words of an item, or the whole item if it is
    shorter. A document word is a hit if it falls within an occurrence of a window. ``hit_spans`` holds the zero-based,
    half-open ranges of hit words, and ``item_ids`` holds the sorted ids of the matched items as strings. ``shingle``
    is the number of words per join token and does not affect the result.

    All input rows are returned, including duplicates and rows with a null id. Null and blank texts have no words, and
    long texts are not truncated. Items without words match nothing, nor does an empty benchmark. Duplicate items count
    once, and an item with a null id produces hits but is not listed in ``item_ids``. Existing columns with the same
    names as the output columns are replaced.
    """
    join_key = build_join_key(id_col, text_col)
    wrapped_docs = wrap_rows(
        docs,
        **join_key,
        text=F.col(text_col),
        n_words=count_matches(F.col(text_col), BARE_WORD),
    )
    item_windows = materialize(_build_item_windows(benchmark, window), "windows")
    occurrences = materialize(
        _find_window_occurrences(
            wrapped_docs, list(join_key), item_windows, window, shingle
        ),
        "occurrences",
    )
    return unwrap_rows(
        join_results(
            wrapped_docs,
            _aggregate_hits(occurrences, item_windows, list(join_key)),
            join_key,
        ),
        n_words=F.col("n_words"),
        n_hit=F.coalesce("n_hit", F.lit(0)).cast("long"),
        hit_spans=F.coalesce("hit_spans", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=F.col("n_hit").isNotNull(),
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 10,
    shingle: int = 3,
) -> DataFrame:
    """Return the rows that ``find_contamination`` does not flag, with their original columns unchanged.

    Filtering depends only on the text, so duplicate rows are kept or dropped together. Null and blank texts are kept,
    and long texts are not truncated. Empty input returns an empty result, and an empty benchmark drops nothing.
    """
    join_key = build_join_key(id_col, text_col)
    wrapped_docs = wrap_rows(docs, **join_key, text=F.col(text_col))
    item_windows = materialize(_build_item_windows(benchmark, window), "windows")
    contaminated_keys = (
        _find_window_occurrences(
            wrapped_docs, list(join_key), item_windows, window, shingle
        )
        .select(*join_key)
        .distinct()
    )
    return unwrap_rows(
        join_results(wrapped_docs, contaminated_keys, join_key, "left_anti")
    )


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct windows as space-separated strings, with their ``length`` in words."""
    items = benchmark.select(
        F.col("item_id").cast("string"),
        extract_bare_words(ascii_lower(F.col("text"))).alias("words"),
    )
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window))).filter(
        F.col("length") > 0
    )
    window_starts = items.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    )
    window_text = F.array_join(F.slice("words", F.col("start"), F.col("length")), " ")
    return window_starts.select(
        "item_id", "length", window_text.alias("window")
    ).distinct()


def _select_rarest_shingles(
    item_windows: DataFrame, corpus_shingles: DataFrame, width: int
) -> DataFrame:
    """Return the rarest ``shingle`` of each distinct window and its ``offset``.

    Windows with a shingle that never occurs in the corpus are dropped.
    """
    windows = item_windows.select("window", "length").distinct()
    hashed_windows = windows.withColumn(
        "hashes", hash_words_ignore_case(F.split("window", " "))
    )
    max_offset = F.greatest(F.col("length") - width, F.lit(0))
    tokens = hashed_windows.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), max_offset))
    ).select(
        "window",
        "length",
        "offset",
        shingle_at(F.col("hashes"), F.col("offset"), width).alias("shingle"),
    )
    frequencies = (
        apply_bloom_filter(corpus_shingles.select("shingle"), tokens)
        .groupBy("shingle")
        .count()
    )
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("frequency"), "offset", "shingle"
    )
    token_counts = join_dimension(tokens, frequencies, "shingle", "left")
    rarest_tokens = token_counts.groupBy("window", "length").agg(
        F.min(sort_key).alias("token")
    )
    return rarest_tokens.filter(F.col("token.frequency") > 0).select(
        "window", "length", "token.offset", "token.shingle"
    )


def _find_window_occurrences(
    texts: DataFrame,
    key_cols: list[str],
    item_windows: DataFrame,
    window: int,
    shingle: int,
) -> DataFrame:
    """Return each occurrence of an item's ``window`` in a ``text``, with its ``start`` and ``length`` in words."""
    if not 1 <= shingle <= window:
        raise ValueError("a shingle must have at least one word and fit in a window")
    widths = [
        width
        for (width,) in item_windows.select(F.least("length", F.lit(shingle)))
        .distinct()
        .collect()
    ]
    corpus_shingles = explode_shingles(texts, sorted(widths), key_cols)
    prefixes = materialize(
        _select_rarest_shingles(item_windows, corpus_shingles, shingle), "prefixes"
    )

    max_offset = window - shingle
    context_start = F.greatest(F.col("position") - max_offset, F.lit(0))
    context_words = F.slice("words", context_start + 1, max_offset + window)
    matches = apply_bloom_filter(corpus_shingles, prefixes).select(
        *key_cols,
        "shingle",
        "position",
        context_start.alias("first"),
        context_words.alias("around"),
    )

    # Many windows can share a prefix token, but it has only a few distinct (offset, length) pairs, which bounds fan-out.
    alignments = materialize(
        prefixes.select("shingle", "offset", "length").distinct(), "placements"
    )
    aligned_matches = join_dimension(matches, alignments, "shingle").withColumn(
        "start", F.col("position") - F.col("offset")
    )
    relative_start = F.col("start") - F.col("first")
    length = F.col("length")
    in_bounds_matches = aligned_matches.filter(
        relative_start.between(0, F.size("around") - length)
    )
    window_text = ascii_lower(
        F.array_join(F.slice("around", relative_start + 1, length), " ")
    )
    candidates = in_bounds_matches.select(
        *key_cols, "start", length, window_text.alias("window")
    )
    return join_dimension(candidates, prefixes.select("window"), "window")


def _aggregate_hits(
    occurrences: DataFrame, item_windows: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return the hit count, hit spans and matched item ids for each text with at least one occurrence."""
    word_positions = occurrences.select(
        *key_cols,
        F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias(
            "word"
        ),
    )
    hits = word_positions.groupBy(*key_cols).agg(
        F.array_sort(F.collect_set("word")).alias("hit")
    )
    next_positions = F.transform("hit", lambda position: position + 1)
    spans = F.arrays_zip(
        F.array_except("hit", next_positions).alias("start"),
        F.array_except(next_positions, "hit").alias("end"),
    )

    matched_windows = join_dimension(
        occurrences.select(*key_cols, "window").distinct(), item_windows, "window"
    )
    matched_items = matched_windows.groupBy(*key_cols).agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    return hits.select(
        *key_cols, F.size("hit").alias("n_hit"), spans.alias("hit_spans")
    ).join(matched_items, key_cols)
