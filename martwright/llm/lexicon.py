"""Fuzzy matching of words against a lexicon by edit distance."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

# The automaton is reset once it caches more transitions than this, to bound memory usage.
_MAX_TRANSITIONS = 200_000


class Match(NamedTuple):
    """The closest term and its edit distance (insertions, deletions and substitutions)."""

    edits: int
    term: str


def max_edit_distance(term: str) -> int:
    """Return the allowed edit distance. Short terms must match exactly to avoid false positives."""
    return 0 if len(term) < 4 else 1 if len(term) < 8 else 2


class _TrieNode:
    """A trie node. ``budget`` is the maximum edit distance allowed by any term in its subtree."""

    def __init__(self) -> None:
        self.children: dict[str, _TrieNode] = {}
        self.term: str | None = None
        self.budget = 0


class _AutomatonState(NamedTuple):
    edits: dict[_TrieNode, int]
    match: Match | None
    moves: dict[str, _AutomatonState | None]


class FuzzyLexicon:
    """A fuzzy matcher that intersects a Levenshtein automaton with a trie of terms.

    Each state maps the reachable trie nodes to their edit distance from the input read so far.
    States are built lazily and cached, so matching costs one lookup per character regardless of
    lexicon size, and most words are rejected after three or four characters.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        self._root = _TrieNode()
        for term in terms:
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].term = term
            for node in path:
                node.budget = max(node.budget, max_edit_distance(term))
        self._forget()

    def __getstate__(self) -> _TrieNode:
        return self._root

    def __setstate__(self, root: _TrieNode) -> None:
        self._root = root
        self._forget()

    def match(self, word: str) -> Match | None:
        """Return the closest matching term, breaking ties lexicographically, or None."""
        state = self._start
        for char in word:
            try:
                state = state.moves[char]
            except KeyError:
                state = self._add_move(state, char)
            if state is None:
                return None
        return state.match

    def _forget(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._transitions = 0
        self._start = self._state([(self._root, 0)])

    def _add_move(self, state: _AutomatonState, char: str) -> _AutomatonState | None:
        self._transitions += 1
        if self._transitions > _MAX_TRANSITIONS:
            self._forget()
        insertions = [(node, edits + 1) for node, edits in state.edits.items()]
        matches_or_substitutions = [
            (child, edits + (expected != char))
            for node, edits in state.edits.items()
            for expected, child in node.children.items()
        ]
        state.moves[char] = self._state(insertions + matches_or_substitutions)
        return state.moves[char]

    def _state(self, frontier: list[tuple[_TrieNode, int]]) -> _AutomatonState | None:
        """Return the state for the ``frontier`` nodes and all nodes reachable through deletions."""
        min_edits: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                frontier.extend((child, edits + 1) for child in node.children.values())
        if not min_edits:
            return None
        matches = [
            Match(edits, node.term)
            for node, edits in min_edits.items()
            if node.term and edits <= max_edit_distance(node.term)
        ]
        state = _AutomatonState(min_edits, min(matches, default=None), {})
        return self._states.setdefault(frozenset(min_edits.items()), state)
