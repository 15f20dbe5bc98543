"""Cross-parsing (Ziv and Merhav 1993): greedily split a text into the longest phrases found in a reference text.

Texts are compared as the UTF-8 bytes of their lower-cased letters, with a single space between words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spark_valuation.llm import arrays

# Texts are split into chunks of this many bytes and parsed in lockstep. Phrases never cross a chunk boundary.
CHUNK_BYTES = 512
_PADDING, _BLANK = 0, 0x20


def normalize_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised bytes and the text offsets. Non-letter ASCII characters count as spaces."""
    data, offsets = arrays.flatten_texts(pc.utf8_lower(texts))
    # Pad each text with a space on both sides so that its first and last words are delimited like the rest.
    data = np.insert(data, np.repeat(offsets, 2)[1:-1], _BLANK)
    offsets = offsets + 2 * np.arange(len(offsets))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    dropped_indices = np.flatnonzero(~keep_mask)
    return np.where(is_letter, data, _BLANK).compress(
        keep_mask
    ), offsets - np.searchsorted(dropped_indices, offsets)


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Return the (state, byte, next state) transitions of an automaton that accepts a text's substrings from state 0.

    Uses the online construction of Blumer et al. (1985), with under two states and three transitions per byte.
    """
    next_states = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for byte in text:
        state, last = last, len(next_states)
        next_states.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in next_states[state]:
            next_states[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = next_states[state][byte]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(next_states)
        next_states.append(next_states[target].copy())
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and next_states[state].get(byte) == target:
            next_states[state][byte] = clone
            state = suffix_link[state]
    transitions = [
        (state, byte, target)
        for state, edges in enumerate(next_states)
        for byte, target in edges.items()
    ]
    return np.array(transitions, dtype=np.int32).reshape(-1, 3)


class ChunkMatrix:
    """Texts stored with one chunk per column, so that one vectorized operation advances every chunk by a byte."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._text_bounds = arrays.lengths_to_offsets(
            -(-np.diff(offsets) // CHUNK_BYTES)
        )
        padded = np.full(self._text_bounds[-1] * CHUNK_BYTES, _PADDING, dtype=np.uint8)
        for dest, start, end in zip(
            (CHUNK_BYTES * self._text_bounds).tolist(),
            offsets.tolist(),
            offsets[1:].tolist(),
        ):
            padded[dest : dest + end - start] = data[start:end]
        self._steps = np.ascontiguousarray(padded.reshape(-1, CHUNK_BYTES).T)

    def count_phrases(self, transitions: np.ndarray) -> np.ndarray:
        """Count the phrases in each text. A byte outside the automaton's alphabet counts as its own phrase."""
        table, byte_to_symbol, reset_state = _build_transition_table(transitions)
        packed_states = np.full(self._steps.shape[1], reset_state, dtype=np.int32)
        n_phrases = np.zeros_like(packed_states)
        for step in self._steps:
            packed_states = table.take((packed_states >> 1) + byte_to_symbol.take(step))
            n_phrases += packed_states & 1
        return arrays.segment_sums(n_phrases, self._text_bounds)


def _build_transition_table(
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the dense transition table, the byte-to-column mapping, and the packed state that extends no match.

    Each entry packs the next state's row offset, shifted left by one, with a low bit that is set when the match
    ends and the byte starts a new phrase. Column 0 is for unknown bytes and column 1 for padding.
    """
    states, labels, targets = transitions.T
    in_alphabet = np.bincount(labels, minlength=256) > 0
    byte_to_symbol = np.where(in_alphabet, 1 + np.cumsum(in_alphabet), 0)
    byte_to_symbol[_PADDING] = 1
    width = int(byte_to_symbol.max()) + 1
    n_states = int(targets.max(initial=0)) + 1
    reset_state = 2 * width * n_states

    restart_row = np.full(width, reset_state + 1, dtype=np.int32)
    restart_row[byte_to_symbol[labels[states == 0]]] = (
        2 * width * targets[states == 0] + 1
    )
    restart_row[byte_to_symbol[_PADDING]] = reset_state
    table = np.tile(restart_row, n_states + 1)
    table[width * states + byte_to_symbol[labels]] = 2 * width * targets
    return table, byte_to_symbol, reset_state
