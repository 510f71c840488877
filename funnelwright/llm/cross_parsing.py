"""Cross-parsing: count the phrases needed to split a text into substrings of a sample text.

Parsing is greedy: each phrase is the longest match found anywhere in the sample. The sample's suffix automaton finds
it with one transition table lookup per byte, and the lookups are vectorized across many texts.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelwright.llm.words import lengths_to_offsets

# Texts are split into lanes of LANE bytes, so the cost per byte does not grow with text length. Each lane's
# start state is first predicted from the preceding RUN_UP bytes. Neither value affects the phrase counts.
LANE = 256
RUN_UP = 48

_PADDING = 0
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


class Lanes(NamedTuple):
    """Normalized texts split into fixed-length lanes, one per column of ``steps``.

    Texts are lowercased, and each run of non-letter ASCII characters becomes a single space.
    """

    steps: np.ndarray
    bounds: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lanes":
        normalized = normalize_texts(texts)
        lengths = np.array([len(text) for text in normalized], np.int64)
        padded = b"".join(
            text + bytes([_PADDING]) * (-len(text) % LANE) for text in normalized
        )
        steps = np.ascontiguousarray(
            np.frombuffer(padded, np.uint8).reshape(-1, LANE).T
        )
        return cls(steps, lengths_to_offsets(-(-lengths // LANE)), lengths)


@dataclass(frozen=True)
class Parser:
    """A suffix automaton as a flat transition table. A byte that cannot extend the current phrase starts a new one.

    ``columns`` maps each byte to a table column. A state is the offset of its row in ``moves``, and states at or above
    ``fresh`` are entered on the first byte of a phrase. Only the automaton's own transitions (``cells`` to ``targets``)
    are stored and sent to executors; every other cell defaults to its column's entry in ``restarts``.
    """

    columns: np.ndarray
    restarts: np.ndarray
    cells: np.ndarray
    targets: np.ndarray
    fresh: int

    @classmethod
    def of(cls, sample: bytes) -> "Parser":
        alphabet = sorted(set(sample))
        unknown_column, width = 1, len(alphabet) + 2
        columns = np.full(256, unknown_column, np.uint8)
        columns[_PADDING], columns[alphabet] = 0, np.arange(2, width)

        states = build_suffix_automaton(sample)
        restart_states = [{}, *(states[states[0][byte]] for byte in alphabet)]
        restarts = np.array(
            [0, *range(len(states), len(states) + len(restart_states))], np.int32
        )
        edges = [
            (state, *edge)
            for state, outgoing in enumerate([*states[1:], *restart_states], start=1)
            for edge in outgoing.items()
        ]
        sources, labels, targets = np.array(edges, np.int32).reshape(-1, 3).T
        return cls(
            columns,
            restarts * width,
            sources * width + columns[labels],
            targets * width,
            len(states) * width,
        )

    @cached_property
    def moves(self) -> np.ndarray:
        transitions = np.tile(
            self.restarts, self.restarts[-1] // len(self.restarts) + 1
        )
        transitions[self.cells] = self.targets
        return transitions

    def phrases(self, lanes: Lanes) -> np.ndarray:
        """Return the total phrase count for each text.

        Parses that start at different offsets converge quickly, so a lane's predicted start state almost always equals
        the previous lane's end state. After a misprediction, lanes are reparsed until the two states agree.
        """
        is_continuation = np.ones(lanes.steps.shape[1] + 1, bool)
        is_continuation[lanes.bounds] = False
        predicted_states, _ = self._run(
            lanes.steps[-RUN_UP:], np.zeros(len(is_continuation) - 1, np.int32)
        )
        start_states = np.roll(predicted_states, 1) * is_continuation[:-1]
        end_states, counts = self._run(lanes.steps, start_states)
        for lane in np.flatnonzero(
            is_continuation[:-1] & (start_states != np.roll(end_states, 1))
        ).tolist():
            while is_continuation[lane] and start_states[lane] != end_states[lane - 1]:
                start_states[lane] = end_states[lane - 1]
                end_states[lane], counts[lane] = self._walk(
                    lanes.steps[:, lane], int(start_states[lane])
                )
                lane += 1
        return np.diff(lengths_to_offsets(counts)[lanes.bounds])

    def _run(
        self, steps: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each lane's end state and the number of phrases that start in that lane."""
        counts = np.zeros(len(states), np.int16)
        for step in steps:
            states = self.moves.take(states + self.columns.take(step))
            counts += states >= self.fresh
        return states, counts

    def _walk(self, lane: np.ndarray, state: int) -> tuple[int, int]:
        """Scalar version of ``_run`` for a single lane, where vectorization would only add overhead."""
        transitions = memoryview(self.moves)
        first_restart_state = self.fresh
        count = 0
        for column in self.columns.take(lane).tobytes():
            state = transitions[state + column]
            count += state >= first_restart_state
        return state, count


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text, split it on non-letter ASCII characters and rejoin it with a space around each word."""
    lowercased = (
        pc.utf8_lower(texts.fill_null(""))
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    return [
        b" ".join([b"", *text.translate(_LETTERS_ONLY).split(), b""])
        for text in lowercased
    ]


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return the suffix automaton's transitions. Paths from state 0 are the substrings of ``text`` (Blumer, 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        max_lengths.append(max_lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state][byte] == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions
