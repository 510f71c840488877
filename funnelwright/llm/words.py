"""The words of many texts as flat arrays, for the steps that run inside tasks."""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Working arrays take some twenty times the space of their text, so a batch is handled this many bytes at a time.
CHUNK_BYTES = 2 << 20


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive runs of whole texts that cover the array, at least one."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
    )


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with a bounded amount of ``text``."""
    return (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    )


class TokenizedTexts:
    """The runs without ASCII white space of some texts, in order. A null text has none."""

    def __init__(self, texts: pa.Array) -> None:
        trimmed = pc.ascii_trim_whitespace(texts)
        split = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.strings = split.flatten()
        self.counts = (
            pc.list_value_length(split).fill_null(0).to_numpy().astype(np.int64)
        )
        self.bounds = lengths_to_offsets(self.counts)
        self.owners = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """Each word's place in the vocabulary."""
        return self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that is the same in every task."""
        return hash_strings(self.vocabulary)[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """The positions from which ``width`` words lie within one text."""
        last = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(last)] == last)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """A value per word, added up per text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text's kept words with one space between them."""
        kept = pa.LargeListArray.from_arrays(
            lengths_to_offsets(keep)[self.bounds], self.strings.filter(keep)
        )
        return pc.binary_join(kept, pa.scalar(" ", self.strings.type))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows that differ from the row before in any column, the first row included."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(differs)


def build_range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, by multiplying with the golden ratio and folding the halves."""
    mixed = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """One value for every ``width`` consecutive values, made by combining two parts that may overlap."""
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        values = combine(values[:-step], values[step:])
        reached += step
    return values


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` words from each position on."""
    return reduce_sliding_windows(
        word_hashes, width, lambda first, second: mix_hashes(first) + second
    )


def find_repeated_windows(
    words: TokenizedTexts, width: int, within_text: bool = False
) -> np.ndarray:
    """The sorted positions of the windows that occur twice or more, in all the texts or else within their own.

    Sorting by fingerprint brings equal windows together, and neighbours are then compared word by word, so the
    answer is exact. Windows that share a fingerprint without being equal are sorted by their words instead.
    """
    ids = words.ids
    starts = words.window_starts(width)
    scope = words.owners if within_text else np.zeros_like(words.owners)
    prints = window_hashes(mix_hashes(ids.astype(np.uint64)), width)[starts] + scope[
        starts
    ].astype(np.uint64)
    order = np.argsort(prints)
    starts, prints = starts[order], prints[order]

    pairs = np.flatnonzero(prints[1:] == prints[:-1])
    first, second = starts[pairs], starts[pairs + 1]
    equal = scope[first] == scope[second]
    for offset in range(width):
        equal &= ids[offset:][first] == ids[offset:][second]
    repeated = np.zeros(len(ids), bool)
    repeated[first[equal]] = repeated[second[equal]] = True

    if not equal.all():
        unclear = starts[np.isin(prints, prints[pairs[~equal]])]
        spelled = np.column_stack(
            [scope[unclear], ids[unclear[:, None] + np.arange(width)]]
        )
        _, which, counts = np.unique(
            spelled, axis=0, return_inverse=True, return_counts=True
        )
        repeated[unclear] = counts[which] > 1
    return np.flatnonzero(repeated)
