"""Levenshtein automaton for fuzzy matching against a lexicon (based on Schulz and Mihov, 2002)."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from runledger.llm.batches import sizes_to_offsets
from runledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Leetspeak substitutions, which do not count towards the edit distance.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
# Wildcard that matches any single letter, also at no edit cost.
MASK = "*"
_MAX_TABLE_CELLS = 1 << 24
_DEAD, _START, _UNBUILT = 0, 1, -1
_OTHER = _NO_SWAP = 0


class LexiconAutomaton:
    """Find the nearest term within its maximum edit distance, using one transition per character.

    A state is a set of trie nodes, each with the minimum edits needed to reach it: the product of
    the Levenshtein automaton and the trie. A branch is pruned once its edits exceed the limit of
    every term below it. States and transitions are built lazily, and matching is vectorised across
    words. An edit is an insertion, deletion, substitution or adjacent transposition.
    """

    def __init__(self, max_edits: Mapping[str, int]) -> None:
        self.terms = list(max_edits)
        self.budgets = list(max_edits.values())
        normalised_terms = [
            term.translate(str.maketrans(LEET_SUBSTITUTIONS)) for term in self.terms
        ]
        alphabet = sorted(set("".join(normalised_terms)))
        self.symbols = np.full(0x110000, _OTHER, np.int32)
        self.symbols[list(map(ord, alphabet))] = np.arange(1, len(alphabet) + 1)
        for leet_char, letter in LEET_SUBSTITUTIONS.items():
            self.symbols[ord(leet_char)] = self.symbols[ord(letter)]
        self.mask = self.symbols[ord(MASK)] = len(alphabet) + 1
        self.width = self.mask + 1

        self.children: list[dict[int, int]] = [{}]
        self.affordable = [max(self.budgets, default=0)]
        self.term_at: dict[int, int] = {}
        for term_index, normalised_term in enumerate(normalised_terms):
            node = 0
            for symbol in self.symbols[list(map(ord, normalised_term))].tolist():
                node = self.children[node].setdefault(symbol, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.affordable.append(0)
                self.affordable[node] = max(
                    self.affordable[node], self.budgets[term_index]
                )
            self.term_at.setdefault(node, term_index)
        self._forget()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index (lowest on ties, -1 if none) and edit distance."""
        if self.moves.size > _MAX_TABLE_CELLS:
            self._forget()
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        symbols = self.symbols[
            np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
        ]
        states = np.full(len(words), _START)
        cursors = offsets[:-1].copy()
        active = np.flatnonzero(cursors < offsets[1:])
        while len(active):
            cells = states[active] * self.width + symbols[cursors[active]]
            for cell in set(cells[self.moves[cells] == _UNBUILT].tolist()):
                next_state = self._advance(*divmod(cell, self.width))
                self.moves[cell] = next_state
            states[active] = self.moves[cells]
            cursors[active] += 1
            active = active[
                (states[active] != _DEAD) & (cursors[active] < offsets[active + 1])
            ]
        return tuple(self.accepted[states].T)

    def _forget(self) -> None:
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.moves = np.full(self.width, _UNBUILT, np.int32)
        self.accepted = np.zeros((1, 2), np.int32)
        self._state([])
        self._state([(0, _NO_SWAP, 0)])

    def _advance(self, state: int, symbol: int) -> int:
        """Compute the next state for an input symbol.

        Each position in a state holds a trie node, the symbol required next to complete a pending
        transposition, and an edit count.
        """
        positions = []
        for node, pending_symbol, edits in self.states[state]:
            if pending_symbol:
                positions += [(node, _NO_SWAP, edits)] * (symbol == pending_symbol)
                continue
            if symbol == self.mask:
                positions += [
                    (child, _NO_SWAP, edits) for child in self.children[node].values()
                ]
            elif symbol in self.children[node]:
                positions.append((self.children[node][symbol], _NO_SWAP, edits))
            if edits < self.affordable[node]:
                positions.append((node, _NO_SWAP, edits + 1))
                for child_symbol, child in self.children[node].items():
                    positions.append((child, _NO_SWAP, edits + 1))
                    if symbol in self.children[child]:
                        positions.append(
                            (self.children[child][symbol], child_symbol, edits + 1)
                        )
        return self._state(positions)

    def _state(self, positions: list[tuple[int, int, int]]) -> int:
        min_edits: dict[tuple[int, int], int] = {}
        while positions:
            node, pending_symbol, edits = positions.pop()
            if edits < min_edits.get((node, pending_symbol), self.affordable[node] + 1):
                min_edits[node, pending_symbol] = edits
                if not pending_symbol and edits < self.affordable[node]:
                    positions += [
                        (child, _NO_SWAP, edits + 1)
                        for child in self.children[node].values()
                    ]
        state = tuple(sorted((*key, edits) for key, edits in min_edits.items()))
        if state not in self.numbers:
            if len(self.states) == len(self.accepted):
                self.moves = np.concatenate(
                    [self.moves, np.full_like(self.moves, _UNBUILT)]
                )
                self.accepted = np.concatenate([self.accepted, self.accepted])
            candidates = (
                (edits, self.term_at.get(node))
                for node, pending_symbol, edits in state
                if not pending_symbol
            )
            matches = (
                c for c in candidates if c[1] is not None and c[0] <= self.budgets[c[1]]
            )
            self.accepted[len(self.states)] = min(matches, default=(0, -1))[::-1]
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]
