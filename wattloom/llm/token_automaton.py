"""A deterministic automaton that accepts exactly the token sequences that byte-pair encoding produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts with one state that has an arc for every base symbol. Each merge of (left, right) then
adds an arc for the merged token alongside every ``left`` arc, and redirects ``left`` to a copy of its
target state that has no ``right`` arc.

All arcs of a token lead to the same state, and nearly every state has nearly every arc. So a state is
stored as its gaps: the sorted boundaries of the label ranges for which it has no arc.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from wattloom.llm.batches import sizes_to_offsets

NONE = -1
START_STATE = 0

# The ids of the left token, the right token and the merged token.
Merge = tuple[int, int, int]


@dataclass(frozen=True)
class TokenAutomaton:
    """The DFA transition tables. Tokens are indexed by id, and pairs are encoded as first * ``radix`` + second."""

    radix: int
    label: np.ndarray
    target: np.ndarray
    # (state, boundary) pairs in ascending order; a label is in a gap if an odd number of them precede it.
    gaps: np.ndarray
    # A trie of the tokens' symbol sequences: the (parent, symbol) pair of each non-root node, and each node's token.
    trie_arcs: pd.Index
    trie_tokens: np.ndarray
    # Per token, its length in symbols and the longest token that is a proper prefix of it.
    length: np.ndarray
    shorter: np.ndarray

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an arc for the corresponding token."""
        return (
            np.searchsorted(
                self.gaps, states * self.radix + self.label[tokens], side="right"
            )
            % 2
            == 0
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, given as base symbols and offsets, into tokens and offsets.

        The traversal is vectorized across words. Each word tries the longest token matching its next symbols,
        then shorter ones, and backtracks if none has an arc. Every prefix of a word has exactly one path, so
        no position is reached twice.
        """
        longest_match = self._longest_tokens(
            symbols, np.repeat(offsets[1:], np.diff(offsets))
        )
        outgoing, incoming = np.full((2, len(symbols)), NONE)
        position, end = offsets[:-1].copy(), offsets[1:]
        token = longest_match[position]
        while len(position):
            backtracking = np.flatnonzero(token == NONE)
            reverted_token = incoming[position[backtracking]]
            position[backtracking] -= self.length[reverted_token]
            outgoing[position[backtracking]], token[backtracking] = NONE, reverted_token

            prev_token = incoming[position]
            can_advance = self.has_arc(
                np.where(prev_token == NONE, START_STATE, self.target[prev_token]),
                token,
            )
            can_advance[backtracking] = False
            outgoing[position[can_advance]] = token[can_advance]
            position += can_advance * self.length[token]

            active = position < end
            position = position[active]
            end = end[active]
            token = token[active]
            can_advance = can_advance[active]
            incoming[position[can_advance]] = token[can_advance]
            token = np.where(can_advance, longest_match[position], self.shorter[token])
        return outgoing[outgoing != NONE], sizes_to_offsets(outgoing != NONE)[offsets]

    def _longest_tokens(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Find the longest matching token at each position, without crossing a word boundary."""
        longest_match = np.full(len(symbols), NONE)
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(starts):
            # A missing arc maps to the root, which has no token.
            nodes = (
                self.trie_arcs.get_indexer(nodes * self.radix + symbols[starts + depth])
                + 1
            )
            depth = depth + 1
            tokens = self.trie_tokens[nodes]
            matched = np.flatnonzero(tokens != NONE)
            longest_match[starts[matched]] = tokens[matched]
            active = np.flatnonzero((nodes > 0) & (starts + depth < ends[starts]))
            starts, nodes = starts[active], nodes[active]
        return longest_match


def compile_merges(n_tokens: int, merges: Sequence[Merge]) -> TokenAutomaton:
    """Build the automaton from merges in priority order. Ids that no merge produces are the base symbols."""
    merged_tokens = {merged for _, _, merged in merges}
    token_symbols = {
        token: (token,) for token in range(n_tokens) if token not in merged_tokens
    }
    known_tokens = set(token_symbols)
    for left, right, merged in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError("each merge must join two earlier tokens into a new one")
        known_tokens.add(merged)

    # A merged token inherits the arcs of its left part. Each token therefore reserves a range of labels, allocates them
    # to its descendants in ascending order and keeps the last: a gap over its free labels covers all later descendants.
    n_descendants = [0] * n_tokens
    for left, _, merged in reversed(merges):
        n_descendants[left] += n_descendants[merged] + 1
    next_free = [0] * n_tokens
    label = [0] * n_tokens
    n_reserved = 0
    for token in token_symbols:
        next_free[token], label[token] = n_reserved, n_reserved + n_descendants[token]
        n_reserved = label[token] + 1

    gaps_after: list[tuple[int, ...]] = [()] * n_tokens
    for left, right, merged in merges:
        # If an earlier merge prevents the two parts from being adjacent, the merged token gets no arcs.
        if (
            left in token_symbols
            and right in token_symbols
            and bisect_right(gaps_after[left], label[right]) % 2 == 0
        ):
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
            gaps_after[merged] = gaps_after[right]
            gaps_after[left] = _add_gap(
                gaps_after[left], next_free[right], label[right] + 1
            )
        next_free[merged], label[merged] = (
            next_free[left],
            next_free[left] + n_descendants[merged],
        )
        next_free[left] = label[merged] + 1

    radix, states = n_tokens + 1, {(): START_STATE}
    target = [states.setdefault(gaps, len(states)) for gaps in gaps_after]
    gaps = np.concatenate(
        [
            np.array(boundaries, np.int64) + state * radix
            for boundaries, state in states.items()
        ]
    )
    return TokenAutomaton(
        radix,
        np.array(label),
        np.array(target),
        gaps,
        *_build_trie(token_symbols, radix),
    )


def _add_gap(boundaries: tuple[int, ...], low: int, high: int) -> tuple[int, ...]:
    """Merge the half-open range ``[low, high)`` into a state's gaps."""
    first = bisect_left(boundaries, low)
    last = bisect_right(boundaries, high)
    return (
        boundaries[:first]
        + (low,) * (first % 2 == 0)
        + (high,) * (last % 2 == 0)
        + boundaries[last:]
    )


def _build_trie(token_symbols: dict[int, tuple[int, ...]], radix: int) -> tuple:
    """Build the ``trie_arcs``, ``trie_tokens``, ``length`` and ``shorter`` tables of ``TokenAutomaton``."""
    children: dict[int, int] = {}
    node_to_token: dict[int, int] = {}
    length = np.zeros(radix, np.int64)
    longest_prefix = np.full(radix, NONE)
    for token in sorted(token_symbols, key=lambda token: len(token_symbols[token])):
        node, prefix = 0, NONE
        for symbol in token_symbols[token]:
            prefix = node_to_token.get(node, prefix)
            node = children.setdefault(node * radix + symbol, len(children) + 1)
        node_to_token[node], length[token], longest_prefix[token] = (
            token,
            len(token_symbols[token]),
            prefix,
        )
    trie_tokens = np.array(
        [node_to_token.get(node, NONE) for node in range(len(children) + 1)]
    )
    return pd.Index(list(children)), trie_tokens, length, longest_prefix
