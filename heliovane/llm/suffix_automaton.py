"""Suffix automata compiled to transition tables for vectorised cross-parsing of many texts."""

from dataclasses import dataclass

import numpy as np

PADDING = 0xFF
"""Pads a window past the end of its text. This byte never occurs in UTF-8 and is not parsed."""


def suffix_automaton(reference: bytes) -> np.ndarray:
    """Build (state, byte, next state) transitions that accept exactly the substrings of ``reference`` from state 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last_state = [-1], [0], 0

    def add_state(state_transitions: dict[int, int], link: int, length: int) -> int:
        transitions.append(state_transitions)
        suffix_link.append(link)
        max_length.append(length)
        return len(transitions) - 1

    for byte in reference:
        state, last_state = last_state, add_state({}, 0, max_length[last_state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last_state
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last_state] = target
            continue
        clone = add_state(
            dict(transitions[target]), suffix_link[target], max_length[state] + 1
        )
        suffix_link[target] = suffix_link[last_state] = clone
        while state >= 0 and transitions[state][byte] == target:
            transitions[state][byte] = clone
            state = suffix_link[state]
    rows = (
        (state, byte, target)
        for state, outgoing in enumerate(transitions)
        for byte, target in outgoing.items()
    )
    return np.fromiter(rows, (np.int32, 3))


@dataclass(frozen=True)
class CrossParser:
    """Greedily parses texts into the longest phrases that occur in a reference (Ziv and Merhav, 1993).

    ``moves`` is the transition table, with one row per state and one column per distinct reference byte,
    plus one for unseen bytes and one for padding. Each entry is twice the next row's offset, plus one if
    the byte starts a new phrase. An unseen byte forms its own phrase. Row 0 is the state between phrases.
    """

    columns: np.ndarray
    moves: np.ndarray

    @classmethod
    def of(cls, automaton: np.ndarray) -> "CrossParser":
        """Compile a :func:`suffix_automaton` into a dense transition table about ten times its size."""
        state, byte, target = automaton.T
        alphabet = np.unique(byte)
        width = len(alphabet) + 2
        columns = np.full(256, width - 2, np.int32)
        columns[alphabet] = np.arange(len(alphabet))
        columns[PADDING] = width - 1

        starts_phrase = state == 0
        entries = 2 * width * target + starts_phrase
        restart_entries = np.array([1] * (width - 1) + [0], np.int32)
        restart_entries[columns[byte[starts_phrase]]] = entries[starts_phrase]
        transitions = np.tile(restart_entries, (target.max(initial=0) + 1, 1))
        transitions[state, columns[byte]] = entries
        return cls(columns, transitions.ravel())

    def count_phrases(self, windows: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix."""
        state_offsets = np.zeros(windows.shape[1], np.int32)
        phrase_counts = np.zeros(windows.shape[1], np.int32)
        for next_bytes in windows:
            entries = self.moves.take(state_offsets + self.columns.take(next_bytes))
            phrase_counts += entries & 1
            state_offsets = entries >> 1
        return phrase_counts
