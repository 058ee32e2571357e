"""Compile text templates into word-level finite automata.

In a template, ``[...]`` is optional, ``(...|...)`` is an alternation, and ``<name:n>`` is a
wildcard matching up to ``n`` words. Groups may be nested. All other words are required and
must match exactly, ignoring case, punctuation and line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tiffin.llm.arrays import mark_run_starts
from tiffin.llm.texts import ALPHANUMERIC

UNKNOWN, TEXT_END = -1, -2
_NO_WORD, _ANY_WORD = -3, -4
_MARKUP = re.compile(r"([\[\]()|]|<[^<>]*>)")
_CLOSING_BRACKETS = {"[": "]", "(": ")"}


class Edge(NamedTuple):
    source: int
    word: int


class Automaton:
    """An acyclic NFA. States are in topological order and each stores its incoming edges.

    ``vocabulary`` maps words to ids. It is extended in place and may be shared between templates.
    """

    def __init__(self, template: str, vocabulary: dict[bytes, int]) -> None:
        self._vocabulary = vocabulary
        self._edges: list[list[Edge]] = [[]]
        self._region(iter(_MARKUP.split(template)), 0, None)
        self._openers = self._first_words()

    def matches(
        self, word_ids: np.ndarray, known_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return match start and end positions, keeping the earliest start for each end.

        ``word_ids`` holds vocabulary ids or ``UNKNOWN``, with ``TEXT_END`` after each text.
        ``known_positions`` indexes the in-vocabulary words. All runs advance together and are
        deduplicated when they converge, so the work per state is linear in the number of words.
        """
        starts = known_positions[np.isin(word_ids[known_positions], self._openers)]
        runs = {0: np.stack([starts, starts])}
        for state, edges in enumerate(self._edges):
            incoming = [
                _advance_runs(runs[source], word_id, word_ids)
                for source, word_id in edges
                if source in runs
            ]
            if any(part.size for part in incoming):
                runs[state] = (
                    _deduplicate_runs(np.hstack(incoming))
                    if len(incoming) > 1
                    else incoming[0]
                )
        return tuple(runs.get(len(self._edges) - 1, np.zeros((2, 0), np.int64)))

    def _region(
        self, parts: Iterator[str], entry_state: int, closing_bracket: str | None
    ) -> int:
        """Compile a group up to its closing bracket and return its exit state."""
        state, branch_ends = entry_state, (
            [entry_state] if closing_bracket == "]" else []
        )
        for part in parts:
            if part == closing_bracket:
                break
            if part in _CLOSING_BRACKETS:
                state = self._region(parts, state, _CLOSING_BRACKETS[part])
            elif part == "|":
                branch_ends.append(state)
                state = entry_state
            elif wildcard := re.fullmatch(r"<[\w ]+:(\d+)>", part):
                for _ in range(int(wildcard[1])):
                    state = self._add(Edge(state, _NO_WORD), Edge(state, _ANY_WORD))
            elif _MARKUP.fullmatch(part):
                raise ValueError(f"unexpected {part!r} in a template")
            else:
                for word in part.encode().translate(ALPHANUMERIC).split():
                    word_id = self._vocabulary.setdefault(word, len(self._vocabulary))
                    state = self._add(Edge(state, word_id))
        else:
            if closing_bracket:
                raise ValueError(f"a template lacks its {closing_bracket!r}")
        return self._add(*(Edge(end, _NO_WORD) for end in (*branch_ends, state)))

    def _add(self, *edges: Edge) -> int:
        self._edges.append(list(edges))
        return len(self._edges) - 1

    def _first_words(self) -> list[int]:
        """Return the ids of the words that can start a match."""
        start_closure, word_ids = {0}, set()
        for state, edges in enumerate(self._edges):
            edge_labels = {
                word_id for source, word_id in edges if source in start_closure
            }
            start_closure |= {state} if _NO_WORD in edge_labels else set()
            word_ids |= edge_labels - {_NO_WORD}
        if _ANY_WORD in word_ids or len(self._edges) - 1 in start_closure:
            raise ValueError(
                "a template must start with wording and have a mandatory word"
            )
        return sorted(word_ids)


def _advance_runs(
    runs: np.ndarray, edge_label: int, word_ids: np.ndarray
) -> np.ndarray:
    """Advance the runs that match an edge. Each run is a (start, current position) column."""
    if edge_label == _NO_WORD:
        return runs
    next_ids = word_ids[runs[1]]
    return runs[
        :, next_ids != TEXT_END if edge_label == _ANY_WORD else next_ids == edge_label
    ] + [[0], [1]]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    runs = runs[:, np.lexsort(runs)]
    return runs[:, mark_run_starts(runs[1])]
