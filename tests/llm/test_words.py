"""Tests comparing the word array helpers with pure Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelwright.llm import words as word_arrays
from funnelwright.llm.words import (
    TokenizedTexts,
    iter_chunk_slices,
    find_repeated_windows,
    reduce_sliding_windows,
)
from tests.llm.corpus import spaced_words

TEXTS = st.lists(st.none() | st.text("ab é\n\t\x0b\xa0", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenizer_splits_on_ascii_whitespace(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    keep_mask = np.ones(len(tokenized.strings), bool)
    assert tokenized.joined(keep_mask).to_pylist() == [
        " ".join(spaced_words(text)) for text in texts
    ]


@pytest.mark.parametrize("fingerprints", [2**63, 2])
@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_repeated_windows_are_exact_despite_hash_collisions(
    fingerprints, texts, width, within_text
):
    windows, offset = {}, 0
    for text_index, words in enumerate(map(spaced_words, texts)):
        for start in range(len(words) - width + 1):
            windows[offset + start] = (
                text_index * within_text,
                *words[start : start + width],
            )
        offset += len(words)
    counts = Counter(windows.values())
    original_hash_fn = word_arrays.window_hashes
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            word_arrays,
            "window_hashes",
            lambda *args: original_hash_fn(*args) % np.uint64(fingerprints),
        )
        actual = find_repeated_windows(
            TokenizedTexts(pa.array(texts, pa.string())), width, within_text
        )
    assert actual.tolist() == [
        start for start, window in windows.items() if counts[window] > 1
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 99), max_size=50), st.integers(1, 40))
def test_sliding_window_minimum_matches_brute_force(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert (
        reduce_sliding_windows(np.array(values), width, np.minimum).tolist() == expected
    )


def test_chunks_cover_every_text_once(monkeypatch):
    monkeypatch.setattr(word_arrays, "CHUNK_BYTES", 10)
    texts = ["a" * 25, None, "b" * 4, "c" * 4, "", "d" * 9]
    chunks = [texts[chunk_slice] for chunk_slice in iter_chunk_slices(pa.array(texts))]
    assert sum(chunks, []) == texts and len(chunks) == 3
