"""Byte-pair encoding compiled into a deterministic transducer that emits token counts.

A piece sequence is a valid encoding if and only if each adjacent pair is the encoding of its own
characters; see Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
A state therefore only tracks the piece that would be last if the input ended here, and the partial
tokens that are still valid. The full automaton has far more states than any corpus visits, so
transitions are compiled lazily on first use and cached in a lookup table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tiffin.llm.arrays import sizes_to_offsets, sizes_to_group_ids

# A prime, so that the chunks of a periodic text start at every offset within the period.
CHUNK_SIZE = 61
MAX_STATES = 50_000
_NO_MERGE_RANK = np.iinfo(np.int32).max
# Symbols 1 to 4 represent characters that never merge; the symbol value is their token count.
_END, _FIRST_LETTER = 0, 5
_END_SENTINEL = "\ud800"  # Decoded text never contains a lone surrogate.
_COUNT_BITS = 8
_UTF8_LENGTH_BOUNDARIES = (
    0,
    0x80,
    0x800,
    0x10000,
    0x110000,
)  # Code point ranges encoded in 1 to 4 bytes.


def _merge_history(
    piece: str, ranks: Mapping[str, int]
) -> Iterator[tuple[str, str, int]]:
    """Yield (first part, last part, next merge rank) at each BPE merge step of a piece."""
    parts = list(piece)
    while True:
        pair_ranks = [
            ranks.get(left + right, _NO_MERGE_RANK) for left, right in pairwise(parts)
        ]
        min_rank = min(pair_ranks, default=_NO_MERGE_RANK)
        yield parts[0], parts[-1], min_rank
        if min_rank == _NO_MERGE_RANK:
            return
        index = pair_ranks.index(min_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]


class MergeTable:
    """Adjacency rules for BPE pieces. Lower ranks merge first, with ties broken left to right.

    Attributes:
        pieces: The sorted pieces reachable by merging. Subsets are represented as bitmasks.
        prefixes: Maps each prefix to the index of its first matching piece and the match count.
    """

    def __init__(self, ranks: Mapping[str, int]) -> None:
        histories = {
            piece: list(_merge_history(piece, ranks)) for piece in sorted(ranks)
        }
        self.pieces = [
            piece for piece, steps in histories.items() if steps[-1][0] == piece
        ]
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        steps = [
            (piece_ids[first], piece_ids[last], rank)
            for piece in self.pieces
            for first, last, rank in histories[piece]
        ]
        self._first, self._last, self._rank = np.array(steps).T.copy()
        self._offsets = sizes_to_offsets([len(piece) for piece in self.pieces])
        self.prefixes: dict[str, list[int]] = {}
        self._joins = defaultdict(dict)
        for piece_id, piece in enumerate(self.pieces):
            for split in range(len(piece) + 1):
                left, right = piece[:split], piece[split:]
                self.prefixes.setdefault(left, [piece_id, 0])[1] += 1
                if left in piece_ids and right in piece_ids:
                    self._joins[piece_ids[left]][piece_ids[right]] = ranks[piece]

    def followers(self, piece_id: int) -> int:
        """Return a bitmask of pieces that can follow this one with no merge across the boundary.

        Replays this piece's merges in lockstep with those of every piece it might merge with.
        """
        steps = range(self._offsets[piece_id], self._offsets[piece_id + 1])
        may_merge = np.zeros(len(self.pieces), bool)
        for step in steps:
            for right, rank in self._joins[self._last[step]].items():
                if rank < self._rank[step]:
                    may_merge[right : right + self.prefixes[self.pieces[right]][1]] = (
                        True
                    )
        allowed = np.ones(len(self.pieces), bool)
        candidates = np.flatnonzero(may_merge)
        cursors = self._offsets[candidates]
        for step in steps:
            left_rank = self._rank[step]
            merges = self._joins[self._last[step]]
            merge_ranks = np.full(len(self.pieces), _NO_MERGE_RANK, np.int32)
            merge_ranks[list(merges)] = list(merges.values())
            active = np.flatnonzero(allowed[candidates])
            while len(active):
                right_steps = cursors[active]
                cross_ranks = merge_ranks[self._first[right_steps]]
                right_ranks = self._rank[right_steps]
                allowed[
                    candidates[
                        active[(cross_ranks < left_rank) & (cross_ranks <= right_ranks)]
                    ]
                ] = False
                active = active[right_ranks < np.minimum(cross_ranks, left_rank)]
                cursors[active] += 1
        return int.from_bytes(
            np.packbits(allowed, bitorder="little").tobytes(), "little"
        )


class PartialToken(NamedTuple):
    """A consumed prefix, a bitmask of valid completions, and the pending token count before it."""

    prefix: str
    allowed: int
    held: int


class TransducerState(NamedTuple):
    """The last piece and pending token count if the input ends here, plus any partial tokens."""

    last: int | None = None
    held: int = 0
    begun: tuple[PartialToken, ...] = ()


class Transducer:
    """Counts tokens in normalised texts. Unknown characters fall back to one token per byte."""

    def __init__(self, ranks: Mapping[str, int]) -> None:
        self._letters = sorted(
            {char for piece in ranks if len(piece) > 1 for char in piece}
        )
        if not set(self._letters) <= set(ranks):
            raise ValueError("every character of a piece must be a piece itself")
        alphabet = set(self._letters)
        self._merges = MergeTable(
            {piece: rank for piece, rank in ranks.items() if piece[0] in alphabet}
        )
        self._symbols = np.repeat(
            np.int32([1, 2, 3, 4]), np.diff(_UTF8_LENGTH_BOUNDARIES)
        )
        self._symbols[[ord(piece) for piece in ranks if len(piece) == 1]] = 1
        self._width = _FIRST_LETTER + len(self._letters)
        self._symbols[list(map(ord, self._letters))] = range(_FIRST_LETTER, self._width)
        self._symbols[ord(_END_SENTINEL)] = _END
        self._forget()

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Count tokens per text by running all chunks in lockstep and composing the state maps."""
        if len(self._states) > MAX_STATES:
            self._forget()
        chunk_counts = [len(text) // CHUNK_SIZE + 1 for text in texts]
        padded = "".join(
            text.ljust(count * CHUNK_SIZE, _END_SENTINEL)
            for text, count in zip(texts, chunk_counts)
        )
        code_points = np.array([padded]).view(np.uint32)[: len(padded)]
        chunks = self._symbols[code_points].reshape(-1, CHUNK_SIZE)
        text_ids = sizes_to_group_ids(chunk_counts)
        totals = prefix_scan(*self._state_maps(chunks), text_ids)
        return totals[sizes_to_offsets(chunk_counts)[1:] - 1]

    def _state_maps(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each (chunk, entry slot) to the next chunk's entry slot and the emitted token count.

        Slot 0 is the start state, to which a text's last chunk also returns. Each chunk gets an
        extra slot for every other state in which the previous chunk can end.
        """
        entry_states = np.zeros((len(chunks) + 1, 1), np.int64)
        exit_slots, counts = np.zeros_like(entry_states), np.zeros_like(entry_states)
        num_slots = np.ones(len(entry_states), np.int64)
        chunk_ids = np.arange(len(chunks))
        while len(chunk_ids):
            slot = num_slots[chunk_ids] - 1
            states, counts[chunk_ids, slot] = self._run(
                chunks[chunk_ids], entry_states[chunk_ids, slot]
            )
            matches = entry_states[chunk_ids + 1] == states[:, None]
            is_new = ~matches.any(axis=1)
            exit_slots[chunk_ids, slot] = np.where(
                is_new, num_slots[chunk_ids + 1], matches.argmax(axis=1)
            )
            chunk_ids = chunk_ids[is_new] + 1
            if num_slots[chunk_ids].max(initial=0) == entry_states.shape[1]:
                entry_states, exit_slots, counts = (
                    np.pad(table, ((0, 0), (0, 1)))
                    for table in (entry_states, exit_slots, counts)
                )
            entry_states[chunk_ids, num_slots[chunk_ids]] = states[is_new]
            num_slots[chunk_ids] += 1
        return exit_slots[:-1], counts[:-1]

    def _run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from its entry state and return the final states and token counts."""
        emitted = np.zeros(len(chunks), np.int64)
        for symbols in chunks.T.copy():
            table_indices = states * self._width + symbols
            transitions = self._table.take(table_indices)
            if transitions.min() < 0:
                for table_index in set(table_indices[transitions < 0].tolist()):
                    self._compile(table_index)
                transitions = self._table.take(table_indices)
            states = transitions >> _COUNT_BITS
            emitted += transitions & ((1 << _COUNT_BITS) - 1)
        return states, emitted

    def _compile(self, table_index: int) -> None:
        source, symbol = divmod(table_index, self._width)
        state, emitted = self._advance(self._states[source], symbol)
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            if len(self._states) * self._width > len(self._table):
                self._table = np.concatenate(
                    [self._table, np.full_like(self._table, -1)]
                )
        self._table[table_index] = self._numbers[state] << _COUNT_BITS | emitted

    def _advance(
        self, state: TransducerState, symbol: int
    ) -> tuple[TransducerState, int]:
        """Consume one symbol and emit the minimum pending count of all candidate tokenisations."""
        if symbol < _FIRST_LETTER:
            return TransducerState(), state.held + symbol
        if state.last not in self._followers:
            self._followers[state.last] = self._merges.followers(state.last)
        char = self._letters[symbol - _FIRST_LETTER]
        prefixes = self._merges.prefixes
        partials, completed = [], []
        for prefix, allowed, pending in (
            *state.begun,
            ("", self._followers[state.last], state.held),
        ):
            if prefix + char not in prefixes:
                continue
            first, size = prefixes[prefix + char]
            allowed = allowed >> (first - prefixes[prefix][0]) & ((1 << size) - 1)
            if allowed & 1 and self._merges.pieces[first] == prefix + char:
                completed.append((first, pending + 1))
                allowed -= 1
            if allowed:
                partials.append((prefix + char, allowed, pending))
        [(last, total)] = completed
        emitted = min([total, *(pending for _, _, pending in partials)])
        partials = tuple(
            PartialToken(prefix, allowed, pending - emitted)
            for prefix, allowed, pending in partials
        )
        return TransducerState(last, total - emitted, partials), emitted

    def _forget(self) -> None:
        """Clear the transition cache to bound memory use. Results are unaffected."""
        self._states, self._numbers = [TransducerState()], {TransducerState(): 0}
        self._followers = {None: (1 << len(self._merges.pieces)) - 1}
        self._table = np.full(self._width, -1, np.int32)


def prefix_scan(
    exit_slots: np.ndarray, counts: np.ndarray, text: np.ndarray
) -> np.ndarray:
    """Return each chunk's cumulative token count within its text, in O(log n) steps.

    Each step composes every chunk's state map with that of the preceding span (Hillis-Steele scan).
    """
    stride = 1
    while len(left := np.flatnonzero(text[:-stride] == text[stride:])):
        right = left + stride
        entry_slots = exit_slots[left]
        counts[right] = counts[left] + counts[right[:, None], entry_slots]
        exit_slots[right] = exit_slots[right[:, None], entry_slots]
        stride *= 2
    return counts[:, 0]
