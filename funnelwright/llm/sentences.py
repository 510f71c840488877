"""Sentence splitting, with each sentence represented as a set of words normalized to undo obfuscation."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelwright.llm.words import TokenizedTexts, lengths_to_offsets, find_run_starts

# Text without sentence terminators is split into sentences of this many words.
MAX_SENTENCE_WORDS = 32

# Minimum number of consecutive single letters that are merged into one word.
MIN_SPELLED_LETTERS = 3

# Word separators, and sentence terminators that apply at any position. Other punctuation is stripped from its word.
_PARTING, _ENDING = b',;:/()[]{}<>"=', b"!?"
_DELIMITER_TABLE = bytes.maketrans(
    _PARTING + _ENDING, b" " * len(_PARTING) + b"\n" * len(_ENDING)
)


class Sentences(NamedTuple):
    """The distinct ``words`` of each sentence, as a flat array of ``vocabulary`` indices with offsets in ``starts``.

    ``owners`` is the index of each sentence's source text and ``lengths`` is its word count, including duplicates.
    """

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts into sentences of lowercase, letter-only words, so ``I.d.i.o.t``, ``id*iot`` and ``i d i o t`` match."""
        encoded = (
            texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        delimited = pa.array(
            [
                text.translate(_DELIMITER_TABLE).replace(b"\n", b". ")
                for text in encoded
            ],
            pa.large_binary(),
        )
        tokens = TokenizedTexts(delimited.view(pa.large_string()))
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM]+", ""
        ).dictionary_encode()
        vocabulary, words = _merge_spelled_words(
            normalized.dictionary,
            normalized.indices.to_numpy()[tokens.ids],
            tokens.owners,
        )

        is_end = pc.ends_with(tokens.vocabulary, ".").to_numpy(zero_copy_only=False)[
            tokens.ids
        ]
        run_starts = find_run_starts(np.cumsum(is_end) - is_end, tokens.owners)
        positions = np.arange(len(words)) - np.repeat(
            run_starts, np.diff(run_starts, append=len(words))
        )
        is_start = positions % MAX_SENTENCE_WORDS == 0
        packed_ids = np.sort(np.cumsum(is_start) << 32 | words)
        packed_ids = packed_ids[find_run_starts(packed_ids)]
        lengths = np.diff(np.flatnonzero(is_start), append=len(words))
        return cls(
            vocabulary,
            packed_ids & (1 << 32) - 1,
            find_run_starts(packed_ids >> 32),
            tokens.owners[is_start],
            lengths,
        )

    def take(self, indices: np.ndarray) -> "Sentences":
        """Return the selected sentences, with the vocabulary reduced to the words they use."""
        sizes = np.diff(self.starts, append=len(self.words))[indices]
        starts = lengths_to_offsets(sizes)[:-1]
        positions = np.repeat(self.starts[indices] - starts, sizes) + np.arange(
            sizes.sum()
        )
        used_ids, words = np.unique(self.words[positions], return_inverse=True)
        return Sentences(
            self.vocabulary.take(used_ids),
            words,
            starts,
            self.owners[indices],
            self.lengths[indices],
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one scalar or row per vocabulary word, over the distinct words of each sentence."""
        sizes = np.diff(self.starts, append=len(self.words))
        sums = values[self.words[self.starts]]
        for offset in range(1, sizes.max(initial=0)):
            active = np.flatnonzero(sizes > offset)
            sums[active] += values[self.words[self.starts[active] + offset]]
        return sums


def _merge_spelled_words(
    vocabulary: pa.Array, words: np.ndarray, text_indices: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Replace the first letter in each run of single letters with the word that the run spells."""
    is_single_letter = (pc.utf8_length(vocabulary).to_numpy() == 1)[words]
    starts = find_run_starts(is_single_letter, text_indices)
    sizes = np.diff(starts, append=len(words))
    is_spelled = is_single_letter[starts] & (sizes >= MIN_SPELLED_LETTERS)
    letters = vocabulary.take(words[np.repeat(is_spelled, sizes)])
    runs = pa.LargeListArray.from_arrays(
        np.append(0, np.cumsum(sizes[is_spelled])), letters
    )
    words[starts[is_spelled]] = len(vocabulary) + np.arange(len(runs))
    return (
        pa.concat_arrays(
            [vocabulary, pc.binary_join(runs, pa.scalar("", vocabulary.type))]
        ),
        words,
    )
