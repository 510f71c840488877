"""Convert documents to word shingle sets for a set similarity join.

Documents with identical sets are deduplicated to one representative. Shingles are counted across all representatives,
and those that occur once are dropped, since they cannot be part of an intersection. The rest are encoded as integer
tokens that sort rare shingles before frequent ones.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from funnelwright.llm.buckets import (
    compute_bucket_count,
    pack_buckets,
    find_hot_shingles,
    group_by_bucket,
    build_null_padded_batch,
    sightings,
    flatten_array_column,
)
from funnelwright.llm.frames import join_results
from funnelwright.llm.words import (
    TokenizedTexts,
    split_batches,
    hash_strings,
    find_run_starts,
    mix_hashes,
    window_hashes,
)
from funnelwright.operators.joins import join_dimension
from funnelwright.sources.workspace import materialize

SHINGLES_PER_BUCKET = 1_000_000

# A token stores a serial number in its low bits and the log2 of its document frequency in its high bits.
SERIAL_BITS = 56

_SHINGLE_STATS_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in ("doc_id", "text_hash", "size", "route", "shingle", "sightings")
    }
    | {"fingerprint": pa.binary()}
)


@dataclass(frozen=True)
class ShingleSets:
    """Shingle set metadata collected in the first pass over a corpus.

    ``members`` has one row per ``doc_id`` with its set's ``size``, the smallest id with the same set as ``original``,
    and the number of documents with that set as ``copies``. ``originals`` holds the representatives' texts.
    """

    width: int
    members: DataFrame
    originals: DataFrame
    hot: pd.Series

    @classmethod
    def of(cls, texts: DataFrame, width: int) -> "ShingleSets":
        """Build from ``doc_id`` and ``text`` columns. If an id has several texts, use the one with the lowest hash."""
        texts = texts.withColumn("text_hash", F.xxhash64("text"))
        shingle_stats = materialize(
            texts.mapInArrow(
                partial(_collect_shingle_stats, width),
                from_arrow_schema(_SHINGLE_STATS_SCHEMA),
            ),
            "census",
        )
        doc_stats = shingle_stats.where(F.col("doc_id").isNotNull())

        min_by_text_hash = F.min(F.struct("text_hash", "size", "route", "fingerprint"))
        docs = (
            doc_stats.groupBy("doc_id")
            .agg(min_by_text_hash.alias("chosen"))
            .select("doc_id", "chosen.*")
        )
        by_fingerprint = docs.where(F.col("size") > 0).groupBy("fingerprint")
        duplicate_sets = by_fingerprint.agg(
            F.min("doc_id").alias("original"), F.count("*").alias("copies")
        ).where("copies > 1")
        members = join_dimension(
            docs, materialize(duplicate_sets, "copied"), "fingerprint", "left"
        ).withColumns(
            {
                "original": F.coalesce("original", "doc_id"),
                "copies": F.coalesce("copies", F.lit(1)),
            }
        )
        members = materialize(members.drop("fingerprint"), "members")

        join_key = ["doc_id", "text_hash"]
        selected_texts = join_results(
            texts,
            doc_stats.select(join_key).join(members, join_key, "left_anti"),
            join_key,
            "left_anti",
        )
        duplicate_ids = members.where("doc_id <> original").select("doc_id")
        originals = join_results(
            selected_texts, duplicate_ids, ["doc_id"], "left_anti"
        ).select("doc_id", "text")
        return cls(width, members, originals, find_hot_shingles(shingle_stats))

    def with_tokens(
        self, transform: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``transform`` to each bucket of representative documents that share at least one shingle.

        Its input table has ``doc_id``, ``size``, ``copies`` and the sorted ``tokens`` of the shared shingles.
        """
        originals = self.members.where("doc_id = original")
        hot = self.hot
        buckets = compute_bucket_count(
            originals, originals.agg(F.sum("size")).first()[0], SHINGLES_PER_BUCKET
        )
        postings = self.originals.mapInArrow(
            partial(_route_shingles, self.width, hot.index, buckets),
            "bucket long, shingles array<long>, docs array<long>",
        )
        shared_tokens = group_by_bucket(postings, buckets).applyInArrow(
            lambda bucket: _emit_shared_tokens(hot, buckets, bucket),
            "bucket long, tokens array<long>, docs array<long>",
        )
        bucketed_docs = originals.select(
            (F.col("route") % buckets).alias("bucket"), "doc_id", "size", "copies"
        )
        return (
            group_by_bucket(shared_tokens, buckets)
            .cogroup(group_by_bucket(bucketed_docs, buckets))
            .applyInArrow(
                lambda token_postings, docs: transform(
                    _gather_document_tokens(token_postings, docs)
                ),
                schema,
            )
        )


def get_document_frequencies(tokens: np.ndarray) -> np.ndarray:
    """Return the approximate document frequency of each token."""
    return np.exp2(tokens >> SERIAL_BITS)


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A non-blank text under ``width`` words is one shingle."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    hashes = window_hashes(words.hashes(), width)
    short_text_hashes = hash_strings(words.joined((words.counts < width)[words.owners]))
    shingle_sets = []
    for index, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
        if stop - start < width:
            shingle_sets.append(short_text_hashes[index : index + (stop > start)])
        else:
            sorted_hashes = np.sort(hashes[start : stop - width + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return shingle_sets


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    """Hash ids for even bucketing, clearing the sign bit so that Spark reads the result as non-negative."""
    return mix_hashes(doc_ids) >> np.uint64(1)


def _collect_shingle_stats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row of set statistics per text, plus counts of shingles found in several distinct sets of a chunk."""
    for batch in split_batches(batches):
        shingle_sets = _build_shingle_sets(batch["text"], width)
        fingerprints = [xxh3_128_digest(shingles) for shingles in shingle_sets]
        doc_stats = {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "size": [len(shingles) for shingles in shingle_sets],
            "route": _hash_doc_ids(batch["doc_id"].to_numpy()).view(np.int64),
            "fingerprint": fingerprints,
        }
        yield build_null_padded_batch(_SHINGLE_STATS_SCHEMA, doc_stats)
        yield build_null_padded_batch(
            _SHINGLE_STATS_SCHEMA,
            sightings(
                np.concatenate(list(dict(zip(fingerprints, shingle_sets)).values()))
            ),
        )


def _route_shingles(
    width: int, hot: pd.Index, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket shingles by hash for counting. Hot shingles need no counting and are bucketed by document to avoid skew."""
    for batch in split_batches(batches):
        shingle_sets = _build_shingle_sets(batch["text"], width)
        shingles = np.concatenate(shingle_sets)
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), [len(shingles) for shingles in shingle_sets]
        )
        partition_keys = np.where(
            hot.get_indexer(shingles) >= 0, _hash_doc_ids(doc_ids), shingles
        )
        yield pack_buckets(
            partition_keys,
            buckets,
            {"shingles": shingles.view(np.int64), "docs": doc_ids},
        )


def _emit_shared_tokens(hot: pd.Series, buckets: int, bucket: pa.Table) -> pa.Table:
    """Count one bucket's shingles and return the tokens of the shared ones, rebucketed by document."""
    shingles, inverse, counts = np.unique(
        flatten_array_column(bucket, "shingles"),
        return_inverse=True,
        return_counts=True,
    )
    serials = len(hot) + np.cumsum(counts > 1) * buckets + bucket["bucket"][0].as_py()
    hot_indices = hot.index.get_indexer(shingles.view(np.uint64))
    is_hot = hot_indices >= 0
    serials[is_hot], counts[is_hot] = (
        hot_indices[is_hot],
        hot.to_numpy()[hot_indices[is_hot]],
    )

    is_shared = (counts > 1)[inverse]
    inverse = inverse[is_shared]
    doc_ids = flatten_array_column(bucket, "docs")[is_shared]
    tokens = np.log2(counts[inverse]).astype(np.int64) << SERIAL_BITS | serials[inverse]
    return pa.table(
        pack_buckets(
            _hash_doc_ids(doc_ids), buckets, {"tokens": tokens, "docs": doc_ids}
        )
    )


def _gather_document_tokens(token_postings: pa.Table, docs: pa.Table) -> pa.Table:
    tokens = flatten_array_column(token_postings, "tokens")
    doc_ids = flatten_array_column(token_postings, "docs")
    order = np.lexsort((tokens, doc_ids))
    order = order[find_run_starts(doc_ids[order], tokens[order])]
    tokens, doc_ids = tokens[order], doc_ids[order]
    starts = find_run_starts(doc_ids)
    matched_docs = docs.select(["doc_id", "size", "copies"]).take(
        pc.index_in(doc_ids[starts], docs["doc_id"])
    )
    return matched_docs.append_column(
        "tokens", pa.ListArray.from_arrays(np.append(starts, len(tokens)), tokens)
    )
