"""Gap-weighted subsequence kernel for words (Lodhi et al., "Text classification using string kernels", 2002).

A word's features are its three-character subsequences, after padding it with a space on each side. A feature's weight
decays with every skipped character, which makes the similarity robust to insertions and deletions.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from funnelwright.llm.words import lengths_to_offsets, find_run_starts, mix_hashes

# Subsequence length, maximum number of skipped characters, and decay factor per skipped character.
SUBSEQUENCE_LENGTH = 3
MAX_SKIPS = 2
DECAY = 0.7

# The normalised kernel is raised to this power, so that words sharing only a syllable or two score close to zero.
KERNEL_DEGREE = 4

# Each subsequence is packed into one sort key: its word's index in the block, 50 hash bits, and its skip count.
MAX_LANDMARKS = 1 << 12
_WORD_SHIFT = np.uint64(52)
_HASH_MASK = np.uint64((1 << 52) - 4)
_SKIPPED_MASK = np.uint64(3)
_DECAY_WEIGHTS = (DECAY ** np.arange(MAX_SKIPS + 1)).astype(np.float32)

# These sizes keep the working arrays in the CPU cache.
_WORDS_PER_BLOCK = 1024
_ROWS_PER_GATHER = 512


@dataclass(frozen=True)
class Landmarks:
    """Landmark ``words``, their ``subsequences``, and the subsequence-by-word matrix of ``weights``."""

    words: tuple[str, ...]
    subsequences: pd.Index
    weights: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> "Landmarks":
        if len(words) > MAX_LANDMARKS:
            raise ValueError(f"there can be at most {MAX_LANDMARKS} landmarks")
        word_indices, hashes, weights = _extract_subsequence_features(
            pa.array(words, pa.string())
        )
        subsequences, rows = np.unique(hashes, return_inverse=True)
        weight_matrix = np.zeros((len(subsequences), len(words)), np.float32)
        weight_matrix[rows, word_indices] = weights
        return cls(tuple(words), pd.Index(subsequences), weight_matrix)

    def kernel(self, words: pa.Array, coefs: np.ndarray | None = None) -> np.ndarray:
        """Return the word-by-landmark kernel matrix, with values in [0, 1], or its product with ``coefs`` if given."""
        blocks = (
            self._block(words[start : start + _WORDS_PER_BLOCK])
            for start in range(0, len(words) + 1, _WORDS_PER_BLOCK)
        )
        return np.concatenate(
            [
                block if coefs is None else np.einsum("ij,j->i", block, coefs)
                for block in blocks
            ]
        )

    def _block(self, words: pa.Array) -> np.ndarray:
        """Compute one block of the kernel matrix, batching words by how many landmark subsequences they contain."""
        word_indices, hashes, weights = _extract_subsequence_features(words)
        rows = self.subsequences.get_indexer(hashes)
        matched = np.flatnonzero(rows >= 0)
        counts = np.bincount(word_indices[matched], minlength=len(words))
        rows = rows[matched]
        weights = weights[matched]
        starts = lengths_to_offsets(counts)
        cosines = np.zeros((len(words), len(self.words)), np.float32)
        for count in np.unique(counts[counts > 0]):
            group, batch_size = (
                np.flatnonzero(counts == count),
                _ROWS_PER_GATHER // count + 1,
            )
            for batch in (
                group[start : start + batch_size]
                for start in range(0, len(group), batch_size)
            ):
                feature_indices = starts[batch, None] + np.arange(count)
                cosines[batch] = (
                    weights[feature_indices][:, None]
                    @ self.weights.take(rows[feature_indices], axis=0)
                )[:, 0]
        kernel_values = cosines.copy()
        for _ in range(KERNEL_DEGREE - 1):
            kernel_values *= cosines
        return kernel_values


def _extract_subsequence_features(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, hash and weight of each word's distinct subsequences, L2-normalised per word."""
    padded = "".join(f" {word} " for word in words.to_pylist())
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    word_indices = np.repeat(
        np.arange(len(words), dtype=np.uint64), pc.utf8_length(words).to_numpy() + 2
    )
    keys, prefixes = [], word_indices << _WORD_SHIFT
    positional_hashes = [
        mix_hashes(mix_hashes(code_points + np.uint64(position << 32))) & _HASH_MASK
        for position in range(SUBSEQUENCE_LENGTH)
    ]
    for offsets in combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_SKIPS), SUBSEQUENCE_LENGTH - 1
    ):
        is_same_word = word_indices[: -offsets[-1]] == word_indices[offsets[-1] :]
        key = prefixes[: len(is_same_word)] | np.uint64(
            offsets[-1] + 1 - SUBSEQUENCE_LENGTH
        )
        for hashes, offset in zip(positional_hashes, (0, *offsets)):
            key ^= hashes[offset : offset + len(key)]
        keys.append(key[is_same_word])
    keys = np.sort(np.concatenate(keys))
    weights = _DECAY_WEIGHTS.take((keys & _SKIPPED_MASK).view(np.int64))
    keys &= ~_SKIPPED_MASK
    run_starts = find_run_starts(keys)
    keys = keys[run_starts]
    weights = np.add.reduceat(weights, run_starts)
    word_indices = (keys >> _WORD_SHIFT).view(np.int64)
    norms = np.sqrt(np.bincount(word_indices, weights**2)).astype(np.float32)
    return word_indices, keys & _HASH_MASK, weights / norms[word_indices]
