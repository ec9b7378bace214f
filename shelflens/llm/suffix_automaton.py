"""Greedy longest-match parsing of texts against a reference text, using the reference's suffix automaton."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Texts are parsed in blocks of this many bytes so that state transitions can be vectorized across blocks.
BLOCK_BYTES = 512
_PADDING = b"\xff"  # never occurs in valid UTF-8

# A byte-to-symbol lookup (0 for bytes not in the reference) and a transition table indexed by state and symbol.
Parser = tuple[np.ndarray, np.ndarray]


def build_suffix_automaton(symbols: Sequence[int]) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 are exactly the input's substrings (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        max_lengths.append(max_length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = suffix_links[last] = suffix_links[target] = add_state(
                dict(transitions[target]), suffix_links[target], max_lengths[state] + 1
            )
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def build_parser(reference: bytes) -> Parser:
    """Build a parser with a dense transition table, where a symbol that can't extend the match starts a new phrase.

    The first ``n_symbols`` states are reserved: state ``s`` means that symbol ``s`` has just started a phrase.
    """
    alphabet = sorted(set(reference))
    n_symbols = len(alphabet) + 1
    byte_to_symbol = np.zeros(256, np.uint8)
    byte_to_symbol[alphabet] = np.arange(1, n_symbols)
    transitions = build_suffix_automaton(reference.translate(byte_to_symbol.tobytes()))
    n_states = n_symbols + len(transitions)
    table = np.tile(
        np.arange(n_symbols, dtype=np.min_scalar_type(n_states)), (n_states, 1)
    )
    for state, state_transitions in enumerate(transitions, n_symbols):
        for symbol, target in state_transitions.items():
            table[state, symbol] = n_symbols + target
    table[1:n_symbols] = table[table[n_symbols, 1:]]
    return byte_to_symbol, table


def count_phrases(texts: Sequence[bytes], parsers: Sequence[Parser]) -> np.ndarray:
    """Count the phrases (greedy longest matches) for each text and parser, summed over the text's blocks.

    A byte that is not in the reference counts as its own phrase.
    """
    lengths = np.array([len(text) for text in texts])
    n_blocks = -(-lengths // BLOCK_BYTES)
    padded = b"".join(
        text.ljust(n * BLOCK_BYTES, _PADDING) for text, n in zip(texts, n_blocks)
    )
    transposed = np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES).T.tobytes()
    block_to_text = np.repeat(np.arange(len(texts)), n_blocks)
    counts = np.empty((len(texts), len(parsers)), np.int64)
    for parser_index, (byte_to_symbol, table) in enumerate(parsers):
        n_symbols = np.intp(table.shape[1])
        states = np.zeros(len(block_to_text), table.dtype)
        n_phrases = np.zeros(len(block_to_text), np.uint16)
        for symbols in np.frombuffer(
            transposed.translate(byte_to_symbol.tobytes()), np.uint8
        ).reshape(BLOCK_BYTES, -1):
            states = table.take(states * n_symbols + symbols)
            n_phrases += states < table.shape[1]
        counts[:, parser_index] = np.bincount(block_to_text, n_phrases, len(texts)) - (
            n_blocks * BLOCK_BYTES - lengths
        )
    return counts
