"""Remove passages that occur more than once in a corpus, using super-k-mer partitioning.

A window's minimiser is its lowest-ranked word n-gram, or phrase. Identical windows have the same minimiser, so it
serves as the partition key. Consecutive windows usually share a minimiser and are shuffled as one string, a
super-k-mer. This shuffles about three times the input text, instead of one copy of each word per window that contains
it (Li et al., "Memory efficient minimum substring partitioning", 2013).

Three measures limit bucket skew. Frequent phrases rank last. A heavily duplicated string is shuffled at most twice per
task. And if a minimiser still has too many distinct windows, as in tables made of a few numbers, those windows are
partitioned by their own hashes instead.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from funnelwright.llm.buckets import (
    compute_bucket_count,
    sort_by_bucket,
    find_hot_shingles,
    group_by_bucket,
    build_null_padded_batch,
    sightings,
)
from funnelwright.llm.frames import build_join_key, unwrap_rows, join_results, wrap_rows
from funnelwright.llm.words import (
    TokenizedTexts,
    split_batches,
    iter_chunk_slices,
    build_range_mask,
    lengths_to_offsets,
    find_repeated_windows,
    find_run_starts,
    mix_hashes,
    reduce_sliding_windows,
    window_hashes,
)
from funnelwright.sources.workspace import materialize, releasing

# Larger payloads compress better, so each payload combines several chunks of texts, and each bucket holds several
# parts that a task sorts one at a time.
CHUNKS_PER_PAYLOAD = 8
PARTS_PER_BUCKET = 8
WINDOWS_PER_BUCKET = PARTS_PER_BUCKET * 300_000

# Each task tracks the first two copies of at most this many of the most duplicated strings. Others are always shuffled.
MAX_DUPLICATED_STRINGS = 1 << 17

# The high bit of a rank, set so that frequent phrases sort last.
_FREQUENT_FLAG = np.uint64(1 << 63)

_PHRASE_STATS_SCHEMA = pa.schema(
    {"words": pa.int64(), "shingle": pa.int64(), "sightings": pa.int64()}
)
_LOAD_STATS_SCHEMA = pa.schema(
    dict.fromkeys(("shingle", "sightings", "route", "windows"), pa.int64())
)

# A super-k-mer's origin: source row key, offset of its first word in that text, window count, and bucket part.
_ORIGIN_DTYPE = np.dtype(
    [
        ("id_hash", "<i8"),
        ("text_hash", "<i8"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("part", "u1"),
    ]
)


class _SkewStats(NamedTuple):
    """Frequent phrases (``hot``), fingerprints of heavily duplicated strings (``copied``) and skewed minimisers (``heavy``).

    Each index is bounded in size and affects only load balancing, not the result.
    """

    hot: pd.Index
    copied: pd.Index = pd.Index([], np.uint64)
    heavy: pd.Index = pd.Index([], np.uint64)


class _SuperKmers(NamedTuple):
    """Parallel arrays of each super-k-mer's first word offset, window count, partition key and content fingerprint."""

    firsts: np.ndarray
    windows: np.ndarray
    routes: np.ndarray
    prints: np.ndarray


@releasing
def remove_repeated_passages(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 35,
    minimiser: int = 5,
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by single spaces.

    A word is removed if it is part of a sequence of ``window`` words that also occurs at another position, in the same
    text or any other. Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first. ``minimiser`` is the minimiser length in words and does not affect the result.

    Every input row is returned regardless of its id, and empty input gives an empty result. Null and blank texts have
    no words and an empty ``kept_text``. Texts shorter than a window keep all their words, and long texts are not
    truncated. Duplicate rows count as repeated text. Existing columns with the output names are overwritten.
    """
    if not 1 <= minimiser <= window:
        raise ValueError("a minimiser must have at least one word and fit in a window")
    join_key = build_join_key(id_col, text_col)
    rows = wrap_rows(docs, **join_key, text=F.col(text_col))

    skew_stats, buckets = _profile_skew(rows.select("text"), window, minimiser)
    pack = partial(_pack_super_kmers, window, minimiser, skew_stats, buckets)
    payloads = rows.select(*join_key, "text").mapInArrow(
        pack, "bucket long, strings binary, origins binary"
    )

    def find_bucket_repeats(
        bucket: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        strings, origins = _unpack_super_kmers(bucket)
        for part in np.unique(origins["part"]):
            yield _find_repeated_runs(
                window,
                strings[origins["part"] == part],
                origins[origins["part"] == part],
            )

    runs = group_by_bucket(payloads, buckets).applyInArrow(
        find_bucket_repeats, "id_hash long, text_hash long, start long, stop long"
    )

    # Runs of windows never overlap, so dropping offsets that are both a start and a stop merges adjacent runs.
    starts = F.collect_set("start")
    stops = F.collect_set("stop")
    passages = runs.groupBy(*join_key).agg(
        F.array_except(starts, stops).alias("starts"),
        F.array_except(stops, starts).alias("stops"),
    )

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def remove_passages(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_word_ranges(window, texts[chunk], starts[chunk], stops[chunk])
                for chunk in iter_chunk_slices(texts)
            ]
        )

    result = join_results(rows, passages, join_key).select(
        "row", remove_passages("text", "starts", "stops").alias("cut")
    )
    return unwrap_rows(
        result,
        **{name: F.col("cut")[name] for name in ("n_words", "n_removed", "kept_text")},
    )


def _profile_skew(
    texts: DataFrame, window: int, minimiser: int
) -> tuple[_SkewStats, int]:
    """Return the skew statistics and the bucket count. Only a hot phrase can be a heavy minimiser."""

    def compute_load_stats(crowds: _SkewStats) -> DataFrame:
        return texts.mapInArrow(
            partial(_count_hot_super_kmers, window, minimiser, crowds),
            from_arrow_schema(_LOAD_STATS_SCHEMA),
        )

    phrase_stats = materialize(
        texts.mapInArrow(
            partial(_collect_phrase_stats, minimiser),
            from_arrow_schema(_PHRASE_STATS_SCHEMA),
        ),
        "census",
    )
    skew_stats = _SkewStats(find_hot_shingles(phrase_stats).index)
    total_load = phrase_stats.agg(F.sum("words")).first()[0]
    if not skew_stats.hot.empty:
        load_stats = materialize(compute_load_stats(skew_stats), "loads")
        windows_per_key = (
            load_stats.drop("sightings")
            .distinct()
            .groupBy("route")
            .agg(F.sum("windows").alias("windows"))
        )
        if heavy_keys := windows_per_key.where(
            F.col("windows") > WINDOWS_PER_BUCKET / PARTS_PER_BUCKET
        ).toArrow():
            skew_stats = skew_stats._replace(
                heavy=pd.Index(heavy_keys["route"].to_numpy().view(np.uint64))
            )
            load_stats = compute_load_stats(skew_stats).where("sightings > 1")
            # A window shuffled on its own costs all of its words, rather than the usual three or so.
            total_load += int(heavy_keys["windows"].to_numpy().sum()) * window // 3
        skew_stats = skew_stats._replace(
            copied=find_hot_shingles(load_stats, MAX_DUPLICATED_STRINGS).index
        )
    return skew_stats, compute_bucket_count(texts, total_load, WINDOWS_PER_BUCKET)


def _collect_phrase_stats(
    minimiser: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's word count and the counts of its repeated candidate minimisers."""
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        yield build_null_padded_batch(
            _PHRASE_STATS_SCHEMA, {"words": [len(words.strings)]}
        )
        yield build_null_padded_batch(
            _PHRASE_STATS_SCHEMA,
            sightings(
                window_hashes(words.hashes(), minimiser)[words.window_starts(minimiser)]
            ),
        )


def _count_hot_super_kmers(
    window: int, minimiser: int, crowds: _SkewStats, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each super-k-mer whose minimiser is a hot phrase."""
    for batch in split_batches(batches):
        super_kmers = _build_super_kmers(
            TokenizedTexts(batch["text"]), window, minimiser, crowds
        )
        hot_indices = np.flatnonzero(super_kmers.routes >= _FREQUENT_FLAG)
        fingerprints, first_indices, counts = np.unique(
            super_kmers.prints[hot_indices], return_index=True, return_counts=True
        )
        partition_keys = super_kmers.routes[hot_indices[first_indices]].view(np.int64)
        window_counts = super_kmers.windows[hot_indices[first_indices]]
        yield pa.record_batch(
            [fingerprints.view(np.int64), counts, partition_keys, window_counts],
            schema=_LOAD_STATS_SCHEMA,
        )


def _build_super_kmers(
    words: TokenizedTexts, window: int, minimiser: int, crowds: _SkewStats
) -> _SuperKmers:
    """Group consecutive windows by partition key, which depends only on a window's words.

    Frequent phrases rank last, since otherwise every window containing one could land in the same bucket. A long run,
    such as a single word repeated many times, is split into segments that are duplicates of each other.
    """
    hashes = words.hashes()
    starts = words.window_starts(window)
    phrase_hashes = window_hashes(hashes, minimiser)
    full_window_hashes = window_hashes(hashes, window)[starts]
    ranks = phrase_hashes >> np.uint64(1)
    ranks[crowds.hot.get_indexer(phrase_hashes) >= 0] |= _FREQUENT_FLAG
    partition_keys = reduce_sliding_windows(ranks, window - minimiser + 1, np.minimum)[
        starts
    ]
    hot_indices = np.flatnonzero(partition_keys >= _FREQUENT_FLAG)
    heavy_indices = hot_indices[
        crowds.heavy.get_indexer(partition_keys[hot_indices]) >= 0
    ]
    partition_keys[heavy_indices] = full_window_hashes[heavy_indices] | _FREQUENT_FLAG
    run_starts = find_run_starts(partition_keys, words.owners[starts])
    segment_counts = -(-np.diff(run_starts, append=len(starts)) // window)
    segment_starts = np.repeat(
        run_starts - window * lengths_to_offsets(segment_counts)[:-1], segment_counts
    ) + window * np.arange(segment_counts.sum())
    window_counts = np.diff(segment_starts, append=len(starts))
    return _SuperKmers(
        starts[segment_starts],
        window_counts,
        partition_keys[segment_starts],
        np.add.reduceat(full_window_hashes, segment_starts),
    )


def _pack_super_kmers(
    window: int,
    minimiser: int,
    crowds: _SkewStats,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialise super-k-mers into per-bucket payloads of newline-delimited strings and origins, both compressed."""
    compress = zstandard.ZstdCompressor(level=1).compress
    sent_origins = {}
    routed_chunks = (
        _route_super_kmers(batch, window, minimiser, crowds, sent_origins)
        for batch in split_batches(batches)
    )
    while chunks := list(islice(routed_chunks, CHUNKS_PER_PAYLOAD)):
        strings, origins, partition_keys = map(np.concatenate, zip(*chunks))
        origins["part"] = (partition_keys >> np.uint64(56)) % PARTS_PER_BUCKET
        order, bucket_ids, bounds = sort_by_bucket(partition_keys, buckets)
        strings, origins = strings[order], origins[order]
        bucket_slices = [
            slice(start, stop) for start, stop in pairwise(bounds.tolist())
        ]
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "strings": pa.array(
                    (compress(b"\n".join(strings[rows])) for rows in bucket_slices),
                    pa.binary(),
                ),
                "origins": pa.array(
                    (compress(origins[rows].tobytes()) for rows in bucket_slices),
                    pa.binary(),
                ),
            }
        )
        del chunks, strings


def _route_super_kmers(
    batch: pa.RecordBatch,
    window: int,
    minimiser: int,
    crowds: _SkewStats,
    sent_origins: dict,
) -> tuple:
    """Return a chunk's super-k-mer strings, their origins and their partition keys.

    An empty string is a placeholder for a known duplicate. Placeholders are partitioned by origin, so that a heavily
    duplicated passage does not overload one task.
    """
    words = TokenizedTexts(batch["text"])
    starts, window_counts, partition_keys, fingerprints = _build_super_kmers(
        words, window, minimiser, crowds
    )
    text_indices = words.owners[starts]
    origins = np.zeros(len(starts), _ORIGIN_DTYPE)
    origins["id_hash"], origins["text_hash"] = (
        batch[name].to_numpy()[text_indices] for name in ("id_hash", "text_hash")
    )
    origins["start"], origins["windows"] = (
        starts - words.bounds[text_indices],
        window_counts,
    )
    strings = _join_word_ranges(words, starts, starts + window_counts + window - 1)

    redundant_rows, duplicate_origins = _deduplicate_frequent(
        strings,
        origins,
        np.flatnonzero(crowds.copied.get_indexer(fingerprints) >= 0),
        sent_origins,
    )
    return (
        np.append(
            np.delete(strings, redundant_rows),
            np.full(len(duplicate_origins), b"", object),
        ),
        np.append(np.delete(origins, redundant_rows), duplicate_origins),
        mix_hashes(
            np.append(
                np.delete(partition_keys, redundant_rows),
                (duplicate_origins["id_hash"] + duplicate_origins["start"]).view(
                    np.uint64
                ),
            )
        ),
    )


def _join_word_ranges(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return each range of words as a space-separated byte string."""
    all_words = pa.LargeListArray.from_arrays([0, len(words.strings)], words.strings)
    joined = (
        pc.binary_join(all_words, pa.scalar(" ", words.strings.type))[0]
        .as_buffer()
        .to_pybytes()
    )
    offsets = lengths_to_offsets(pc.binary_length(words.strings).to_numpy() + 1)
    return np.array(
        [
            joined[start : stop - 1]
            for start, stop in zip(offsets[starts].tolist(), offsets[stops].tolist())
        ],
        object,
    )


def _deduplicate_frequent(
    strings: np.ndarray,
    origins: np.ndarray,
    frequent_rows: np.ndarray,
    sent_origins: dict,
) -> tuple[list, np.ndarray]:
    """Return the frequent rows that can skip the shuffle, and the origins of those the task has seen at least twice.

    Two copies are enough for a bucket to detect a repeat. Those two are also reported as duplicates, so that a retried
    task reports the same origins even if it reads the copies in a different order.
    """
    redundant_rows, duplicate_origins = [], []
    for row, origin in zip(frequent_rows.tolist(), origins[frequent_rows].tolist()):
        first_origins = sent_origins.setdefault(strings[row], [])
        if len(first_origins) == 2:
            redundant_rows.append(row)
            duplicate_origins.append(origin)
        else:
            first_origins.append(origin)
            duplicate_origins += first_origins if len(first_origins) == 2 else []
    return redundant_rows, np.array(duplicate_origins, _ORIGIN_DTYPE)


def _unpack_super_kmers(
    bucket: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress a bucket's super-k-mers and origins, replacing copies after the second with empty strings on read."""
    decompress = zstandard.ZstdDecompressor().decompress
    line_counts = Counter()
    lines = []
    origins = []
    for payloads in bucket:
        origins += map(decompress, payloads["origins"].to_pylist())
        for compressed in payloads["strings"].to_pylist():
            for line in decompress(compressed).split(b"\n"):
                line_counts[line] += 1
                lines.append(line if line_counts[line] <= 2 else b"")
    return np.array(lines, object), np.frombuffer(b"".join(origins), _ORIGIN_DTYPE)


def _find_repeated_runs(
    window: int, strings: np.ndarray, origins: np.ndarray
) -> pa.RecordBatch:
    """Sort the strings' windows and return runs of repeated windows as half-open ranges of their start offsets."""
    words = TokenizedTexts(pa.array(strings, pa.large_binary()).view(pa.large_string()))
    repeated_starts = find_repeated_windows(words, window)
    run_starts = find_run_starts(
        repeated_starts - np.arange(len(repeated_starts)), words.owners[repeated_starts]
    )
    string_indices = words.owners[repeated_starts[run_starts]]
    detected_runs = origins[string_indices]
    detected_runs["start"] += repeated_starts[run_starts] - words.bounds[string_indices]
    detected_runs["windows"] = np.diff(run_starts, append=len(repeated_starts))

    runs = np.concatenate([detected_runs, origins[words.counts == 0]])
    starts = runs["start"].astype(np.int64)
    return pa.record_batch(
        {
            "id_hash": runs["id_hash"],
            "text_hash": runs["text_hash"],
            "start": starts,
            "stop": starts + runs["windows"],
        }
    )


def _remove_word_ranges(
    window: int, texts: pa.Array, starts: pa.ListArray, stops: pa.ListArray
) -> pa.StructArray:
    words = TokenizedTexts(texts)
    text_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(starts).fill_null(0).to_numpy()
    )
    is_removed = build_range_mask(
        len(words.strings),
        text_offsets + starts.flatten().to_numpy(),
        text_offsets + stops.flatten().to_numpy() + window - 1,
    )
    return pa.StructArray.from_arrays(
        [words.counts, words.sums(is_removed), words.joined(~is_removed)],
        ["n_words", "n_removed", "kept_text"],
    )
