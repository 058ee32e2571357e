"""Suffix array construction by induced sorting (SA-IS), and the permuted LCP array.

See Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction"
(2011), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). The
induction scans are vectorised: each contiguous run of filled slots is processed in one NumPy step.
"""

from __future__ import annotations

import numpy as np

from tiffin.llm.arrays import (
    sliding_uint64_view,
    sizes_to_offsets,
    concat_ranges,
    mark_run_starts,
)

_EMPTY = -1
_LOOK_AHEAD = 1024


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a sequence of small non-negative integers."""
    if len(text) < 2:
        return np.arange(len(text))
    is_s_type = _classify_suffix_types(text)
    is_lms = np.zeros(len(text), bool)
    is_lms[1:] = is_s_type[1:] & ~is_s_type[:-1]
    lms_positions = np.flatnonzero(is_lms)
    sorter = _InducedSorter(text, is_s_type)

    initial_sa = sorter.induce(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    if len(lms_positions) < 2:
        return initial_sa
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[initial_sa[is_lms[initial_sa]]]
    reduced_text = _rank_lms_substrings(text, lms_positions, order)
    if reduced_text[order[-1]] < len(lms_positions) - 1:
        order = build_suffix_array(reduced_text)
    return sorter.induce(lms_positions[order])


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). The last is always L-type."""
    starts = np.flatnonzero(mark_run_starts(text))
    symbols = text[starts]
    return np.append(symbols[:-1] < symbols[1:], False).repeat(
        np.diff(starts, append=len(text))
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, given their sort order."""
    sizes = np.append(np.diff(lms_positions) + 1, 0)[
        order
    ]  # The last ends the text, so is unique.
    starts = lms_positions[order]
    differs = mark_run_starts(sizes)
    pairs = np.flatnonzero(~differs)
    if len(pairs):
        sizes = sizes[pairs]
        indices = concat_ranges(starts[pairs], sizes)
        unequal = (
            text[indices]
            != text[indices + (starts[pairs - 1] - starts[pairs]).repeat(sizes)]
        )
        differs[pairs] = np.logical_or.reduceat(unequal, sizes_to_offsets(sizes)[:-1])
    ranks = np.cumsum(differs) - 1
    reduced_text = np.empty(len(lms_positions), np.min_scalar_type(ranks[-1]))
    reduced_text[order] = ranks
    return reduced_text


class _InducedSorter:
    """Induced sorter with one bucket per symbol, holding L-type then S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        self._text = text
        counts = np.bincount(text)
        s_type_counts = np.bincount(text[is_s_type], minlength=len(counts))
        self._edges = sizes_to_offsets(counts)
        sub_bucket_sizes = np.column_stack(
            [counts - s_type_counts, s_type_counts]
        ).ravel()
        self._holds_smaller = np.tile([False, True], len(counts)).repeat(
            sub_bucket_sizes
        )
        self._after_smaller = np.concatenate([[False], is_s_type[:-1]])
        self._after_larger = np.concatenate([[False], ~is_s_type[:-1]])
        self._counting = np.arange(len(text))

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of L-type and then S-type suffixes from sorted LMS suffixes."""
        # Slots not filled by the first scan hold suffix 0, which has no predecessor to induce.
        slots = np.where(self._holds_smaller, 0, _EMPTY)
        reverse_heads = len(slots) - self._edges[1:]
        self._append(
            slots[::-1],
            reverse_heads.copy(),
            sorted_lms[::-1],
            self._text[sorted_lms[::-1]],
        )
        heads = self._edges[:-1].copy()
        self._append(
            slots, heads, self._counting[-1:], self._text[-1:]
        )  # From the empty suffix.
        self._scan(slots, heads, self._after_larger)
        slots = np.where(self._holds_smaller, _EMPTY, slots)[::-1].copy()
        self._scan(slots, reverse_heads, self._after_smaller)
        return slots[::-1]

    def _scan(
        self, slots: np.ndarray, heads: np.ndarray, can_induce: np.ndarray
    ) -> None:
        """Scan the slots once, appending each eligible suffix's predecessor to its bucket."""
        cursor, lookahead = 0, _LOOK_AHEAD
        while cursor < len(slots):
            filled = slots[cursor : cursor + lookahead]
            gap = filled.argmin()
            if filled[gap] == _EMPTY:
                filled = filled[:gap]
            cursor = cursor + len(filled)
            lookahead = _LOOK_AHEAD + 2 * len(filled)
            predecessors = filled[can_induce[filled]] - 1
            if len(predecessors):
                symbols = self._text[predecessors]
                order = symbols.argsort(kind="stable")
                self._append(slots, heads, predecessors[order], symbols[order])

    def _append(
        self,
        slots: np.ndarray,
        heads: np.ndarray,
        suffixes: np.ndarray,
        symbols: np.ndarray,
    ) -> None:
        """Insert suffixes at their bucket heads. They must already be grouped by first symbol."""
        boundaries = np.ones(len(symbols) + 1, bool)
        np.not_equal(symbols[1:], symbols[:-1], out=boundaries[1:-1])
        [boundaries] = boundaries.nonzero()
        starts = boundaries[:-1]
        buckets = symbols[starts].astype(np.intp)
        sizes = boundaries[1:] - starts
        next_free = heads[buckets]
        slots[(next_free - starts).repeat(sizes) + self._counting[: len(symbols)]] = (
            suffixes
        )
        heads[buckets] = next_free + sizes


def permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its sorted predecessor, in text order.

    Only irreducible values need byte comparisons; every other value is the previous one minus one.
    """
    size = len(text)
    if not size:
        return np.zeros(0, np.int64)
    phi = np.empty(size, np.int64)
    phi[suffix_array[1:]], phi[suffix_array[0]] = suffix_array[:-1], size
    irreducible = np.ones(size, bool)
    irreducible[1:] = (phi[1:] != phi[:-1] + 1) | (text[:-1] != text[phi[1:] - 1])

    words = sliding_uint64_view(text)
    match_ends = np.zeros(size, np.int64)
    starts = np.flatnonzero(irreducible)
    pos, prev_pos = starts, phi[starts]
    while len(starts):
        difference = words[pos] ^ words[prev_pos]
        matched_bytes = np.bitwise_count((difference - 1) & ~difference) >> 3
        matched_bytes = np.minimum(matched_bytes, size - np.maximum(pos, prev_pos))
        match_ends[starts] = pos + matched_bytes
        [active] = (matched_bytes == 8).nonzero()
        starts = starts[active]
        pos = pos[active] + 8
        prev_pos = prev_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)
