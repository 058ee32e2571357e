"""A positional inverted index segment that supports phrase and proximity search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tiffin.llm.arrays import (
    distinct,
    sizes_to_offsets,
    sizes_to_group_ids,
    iter_batch_slices,
    concat_ranges,
)
from tiffin.llm.texts import WordBatch, lookup_indices

_CANDIDATE_BATCH_SIZE = 1 << 19
_POSITION_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class Phrases:
    """The distinct word n-grams (windows) of a set of benchmark items.

    Attributes:
        terms: The vocabulary of distinct words.
        windows: One row of term ids per window, padded with -1 if the item is shorter.
        items, offsets: ``items[offsets[i]:offsets[i + 1]]`` lists the items containing window i.
    """

    terms: pa.Array
    windows: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Phrases:
        """Extract all n-grams of ``width`` words. A shorter text gives one n-gram of all its words."""
        words = WordBatch.of(texts)
        term_ids, terms = words.encode()
        window_counts = np.maximum(words.counts - width + 1, words.counts > 0)
        item_ids = sizes_to_group_ids(window_counts)
        positions = concat_ranges(words.offsets[:-1], window_counts)[
            :, None
        ] + np.arange(width)
        padded = np.where(
            positions < words.offsets[item_ids + 1, None],
            term_ids.take(positions, mode="clip"),
            -1,
        )
        windows, window_ids = np.unique(
            padded.astype(np.int32), axis=0, return_inverse=True
        )
        pairs = distinct(window_ids << 32 | item_ids)
        return cls(
            terms,
            windows,
            pairs & _POSITION_MASK,
            sizes_to_offsets(np.bincount(pairs >> 32)),
        )


@dataclass(frozen=True)
class Segment:
    """Posting lists for a batch of whole documents, with positions numbered across the batch.

    Attributes:
        terms: The vocabulary of distinct words.
        frequencies: The length of each term's posting list.
        postings: The concatenated posting lists, ordered by term and then by position.
        word_counts: The number of words in each document.
    """

    terms: pa.Array
    frequencies: np.ndarray
    postings: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Segment:
        """Build a segment that indexes every word in ``texts``."""
        words = WordBatch.of(texts)
        term_ids, terms = words.encode()
        postings = np.sort(term_ids << 32 | np.arange(len(term_ids))) & _POSITION_MASK
        return cls(terms, np.bincount(term_ids), postings, words.counts)

    def search(self, phrases: Phrases, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the document, item, start, stop and gap of each match, in bounded batches.

        A match starts at a window's first word and greedily takes the next occurrence of each
        following word in the document. Its gap is the number of intervening words, at most ``slop``.
        """
        terms = np.append(lookup_indices(phrases.terms, self.terms), -1)[
            phrases.windows
        ]
        widths = (phrases.windows >= 0).sum(axis=1)
        candidates = np.flatnonzero((terms >= 0).sum(axis=1) == widths)
        frequencies = np.append(self.frequencies, len(self.postings) + 1)[
            terms[candidates]
        ]
        frequency_order = frequencies.argsort(axis=1)
        item_counts = np.diff(phrases.offsets)
        doc_offsets = sizes_to_offsets(self.word_counts)
        costs = frequencies.min(axis=1) * (item_counts[candidates] + slop)
        for batch_slice in iter_batch_slices(costs, _CANDIDATE_BATCH_SIZE):
            rows, starts = self._intersect(
                terms[candidates[batch_slice]], frequency_order[batch_slice], slop
            )
            window_ids = candidates[batch_slice][rows]
            stops = self._follow(terms[window_ids], starts)
            doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
            gaps = stops - starts - widths[window_ids]
            hits = np.flatnonzero((gaps <= slop) & (stops <= doc_offsets[doc_idx + 1]))
            items = phrases.items[
                concat_ranges(
                    phrases.offsets[window_ids[hits]], item_counts[window_ids[hits]]
                )
            ]
            hits = hits.repeat(item_counts[window_ids[hits]])
            doc_starts = doc_offsets[doc_idx[hits]]
            yield doc_idx[hits], items, starts[hits] - doc_starts, stops[
                hits
            ] - doc_starts, gaps[hits]

    def _intersect(
        self, terms: np.ndarray, frequency_order: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect posting lists, shifted by word offset, and return candidate rows and starts.

        Each posting of the rarest term (the pivot) sets the latest possible start. Intervening
        words shift the terms before the pivot to the left and those after it to the right.
        """
        pivots = frequency_order[:, 0]
        rarest_terms = terms[np.arange(len(terms)), pivots]
        sizes = self.frequencies[rarest_terms]
        rows = sizes_to_group_ids(sizes)
        latest_starts = (
            self.postings[concat_ranges(self._list_starts[rarest_terms], sizes)]
            - pivots[rows]
        )
        for offsets in frequency_order.T[1:]:
            term = terms[rows, offsets[rows]]
            min_positions = latest_starts + (offsets - slop * (offsets < pivots))[rows]
            in_range = (term < 0) | (
                self._seek(term, np.maximum(min_positions, 0)) <= min_positions + slop
            )
            rows = rows[in_range]
            latest_starts = latest_starts[in_range]
        starts = latest_starts[:, None] - np.arange(slop + 1)
        candidates = distinct((rows[:, None] << 32 | starts)[starts >= 0])
        rows = candidates >> 32
        starts = candidates & _POSITION_MASK
        first_term_matches = self._seek(terms[rows, 0], starts) == starts
        return rows[first_term_matches], starts[first_term_matches]

    def _follow(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Greedily match each term in order and return the exclusive end positions."""
        stops = starts
        for term in terms.T:
            stops = np.where(term < 0, stops, self._seek(term, stops) + 1)
        return stops

    def _seek(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first posting at or after a position, or the segment length if none."""
        base_keys = terms.astype(np.int64) << 32
        next_positions = (
            self._keys[np.searchsorted(self._keys, base_keys + positions)] - base_keys
        )
        return np.minimum(next_positions, len(self.postings))

    @cached_property
    def _list_starts(self) -> np.ndarray:
        return sizes_to_offsets(self.frequencies)

    @cached_property
    def _keys(self) -> np.ndarray:
        return np.append(
            sizes_to_group_ids(self.frequencies) << 32 | self.postings,
            len(self.terms) << 32,
        )
