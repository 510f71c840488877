"""Adaptive prefix filtering (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).

If a set must share ``overlap`` tokens with another, the first ``k`` shared tokens lie in the prefix that excludes its
last ``overlap - k`` tokens. A longer prefix joins with more documents but passes fewer candidates to verification,
because each needs ``k`` matches. ``k`` is chosen per document, and a pair must reach the smaller of its two values.
"""

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa

from funnelwright.llm.shingle_sets import SERIAL_BITS, get_document_frequencies

PREFIXED_SETS_SCHEMA = "doc_id long, size long, copies long, tokens array<long>, matches long, probed long, indexed long, family long"

# Cost of verifying one token of a candidate, relative to joining one prefix token with one document.
VERIFICATION_COST = 0.02

# Maximum number of entries in the incidence matrices that are multiplied to count intersections.
_MAX_TABLE_ENTRIES = 1 << 22


def choose_required_matches(tokens: np.ndarray, overlap: int) -> int:
    """Return the number of prefix matches that minimizes the estimated join and verification cost for this set.

    The join produces one row per prefix token and other document containing it. Each candidate needs one such row
    per required match, which bounds the number of candidates.
    """
    join_rows = np.cumsum(get_document_frequencies(tokens) - 1)[len(tokens) - overlap :]
    max_candidates = join_rows / np.arange(1, overlap + 1)
    return (
        int(np.argmin(join_rows + max_candidates * VERIFICATION_COST * len(tokens))) + 1
    )


def with_prefixes(threshold: Fraction, sets: pa.Table) -> pa.Table:
    """Keep the sets with enough shared shingles to reach the threshold, and add their prefix columns.

    A set probes for smaller sets with its first ``probed`` tokens. Its first ``indexed`` tokens are indexed for larger
    sets, which require a greater overlap. ``family`` is the first token with the highest document frequency in the
    set's shortest prefix; near-duplicates usually have the same value.
    """
    row_indices, prefix_params = [], []
    for row, (size, tokens) in enumerate(
        zip(sets["size"].to_pylist(), _token_arrays(sets))
    ):
        overlap = ceil(threshold * size)
        overlap_with_larger = ceil(2 * threshold / (1 + threshold) * size)
        if len(tokens) < overlap:
            continue
        matches = choose_required_matches(tokens, overlap)
        indexed = (
            len(tokens) - overlap_with_larger + matches
            if len(tokens) >= overlap_with_larger
            else 0
        )
        family = tokens[
            np.searchsorted(tokens, tokens[-overlap] >> SERIAL_BITS << SERIAL_BITS)
        ]
        row_indices.append(row)
        prefix_params.append(
            (matches, len(tokens) - overlap + matches, indexed, family)
        )

    result = sets.take(np.array(row_indices, np.int64))
    for name, values in zip(
        ("matches", "probed", "indexed", "family"),
        np.array(prefix_params, np.int64).reshape(-1, 4).T,
    ):
        result = result.append_column(name, pa.array(values))
    return result


def find_similar_pairs(
    threshold: Fraction, left: pa.Table, right: pa.Table
) -> np.ndarray:
    """Return a boolean matrix of the (left, right) pairs that reach the Jaccard threshold. Self-pairs always match."""
    numerator, denominator = threshold.as_integer_ratio()
    sizes = left["size"].to_numpy()[:, None], right["size"].to_numpy()
    tokens = _token_arrays(left), _token_arrays(right)
    prefixes = (
        [
            set_tokens[:length]
            for set_tokens, length in zip(arrays, side["probed"].to_numpy())
        ]
        for arrays, side in zip(tokens, (left, right))
    )
    candidates = _count_intersections(*prefixes) >= np.minimum.outer(
        left["matches"].to_numpy(), right["matches"].to_numpy()
    )
    candidates &= denominator * np.minimum(*sizes) >= numerator * np.maximum(*sizes)

    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    overlaps = np.zeros(candidates.shape, np.int64)
    overlaps[np.ix_(row_mask, column_mask)] = _count_intersections(
        list(tokens[0][row_mask]), list(tokens[1][column_mask])
    )
    verified = candidates & (
        denominator * overlaps >= numerator * (sizes[0] + sizes[1] - overlaps)
    )
    return verified | np.equal.outer(
        left["doc_id"].to_numpy(), right["doc_id"].to_numpy()
    )


def _token_arrays(sets: pa.Table) -> np.ndarray:
    return sets["tokens"].combine_chunks().to_numpy(zero_copy_only=False)


def _count_intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    counts = np.zeros((len(left), len(right)), np.int64)
    if not counts.size:
        return counts
    sets = left + right
    vocabulary, columns = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
    block_size = max(1, min(len(vocabulary), _MAX_TABLE_ENTRIES // len(sets)))
    for start in range(0, len(vocabulary), block_size):
        in_block = (columns >= start) & (columns < start + block_size)
        incidence = np.zeros((len(sets), block_size), np.float32)
        incidence[rows[in_block], columns[in_block] - start] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return counts
