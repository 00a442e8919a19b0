"""Suffix automaton construction for a reference text, and vectorized greedy parsing of texts against it."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Pads the end of a lane without changing the automaton's state. Never occurs in a reference text.
PADDING = 0


class SuffixAutomaton(NamedTuple):
    """Edge list of the minimal automaton whose paths from state 0 are exactly the reference's substrings.

    A reference of ``n`` bytes has fewer than ``2n`` states and ``3n`` edges.
    """

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the greedy longest-match phrases in each lane. Row ``i`` of ``lanes`` holds byte ``i`` of every lane.

        A byte that does not occur in the reference counts as one phrase.
        """
        byte_to_column, transitions, start_offset = self._moves()
        state_offsets = np.full(lanes.shape[1], start_offset, np.int32)
        phrase_counts = np.zeros(lanes.shape[1], np.int32)
        for symbols in lanes:
            transition = transitions.take(state_offsets + byte_to_column.take(symbols))
            phrase_counts += transition & 1
            state_offsets = transition >> 1
        return phrase_counts

    def _moves(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the byte-to-column map, the flattened transition table and the phrase-boundary state's row offset.

        Each entry is twice the next state's row offset, plus 1 if the transition starts a new phrase.
        Mismatch transitions are precomputed, so each parsing step is a single lookup.
        """
        alphabet = np.unique(self.symbols)
        unknown_column = len(alphabet)
        padding_column = len(alphabet) + 1
        width = len(alphabet) + 2
        byte_to_column = np.full(256, unknown_column, np.int32)
        byte_to_column[alphabet] = np.arange(len(alphabet))
        byte_to_column[PADDING] = padding_column
        boundary_state = int(self.targets.max(initial=0)) + 1
        restart_states = np.full(width, boundary_state, np.int32)
        restart_states[byte_to_column[self.symbols[self.sources == 0]]] = self.targets[
            self.sources == 0
        ]
        transitions = np.tile(restart_states * 2 * width + 1, (boundary_state + 1, 1))
        transitions[self.sources, byte_to_column[self.symbols]] = (
            self.targets * 2 * width
        )
        transitions[:, padding_column] = np.arange(boundary_state + 1) * 2 * width
        return byte_to_column, transitions.ravel(), boundary_state * width


def build_automaton(reference: bytes) -> SuffixAutomaton:
    """Build the suffix automaton online, one byte at a time (Blumer et al., 1985)."""
    edges: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0

    def add_state(out_edges: dict[int, int], suffix_link: int, max_length: int) -> int:
        edges.append(out_edges)
        suffix_links.append(suffix_link)
        max_lengths.append(max_length)
        return len(edges) - 1

    for symbol in reference:
        state, last = last, add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = edges[state][symbol]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = add_state(
            dict(edges[target]), suffix_links[target], max_lengths[state] + 1
        )
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = suffix_links[state]
        suffix_links[target] = suffix_links[last] = clone
    edge_list = [
        (state, symbol, target)
        for state, out_edges in enumerate(edges)
        for symbol, target in out_edges.items()
    ]
    return SuffixAutomaton(*np.array(edge_list, np.int32).reshape(-1, 3).T)
