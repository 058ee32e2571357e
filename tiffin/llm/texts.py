"""Text batches stored as flat NumPy arrays, so tasks avoid Python loops over bytes or words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiffin.llm.arrays import iter_batch_slices

BLOCK_BYTES = 1 << 20
SPACE = ord(" ")


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps separators to spaces."""
    separator_set = set(separators)
    return bytes(
        SPACE if byte in separator_set else byte for byte in range(256)
    ).lower()


# Tokenisation tables: split on non-alphanumeric ASCII characters, or on whitespace only.
ALPHANUMERIC = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
NON_BLANK = _build_translation_table(b" \t\n\v\f\r")


def iter_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of at most ``limit`` bytes of ``body``. A longer text gets its own block."""
    for batch in batches:
        for rows in iter_batch_slices(
            pc.binary_length(batch["body"]).to_numpy(), limit
        ):
            yield batch[rows]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TextBatch:
    """Texts in a flat byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Create a view of a binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class WordBatch:
    """A batch of texts tokenised into lower-case words.

    Attributes:
        data: The bytes of all words, each followed by one space.
        bounds: The byte offset of each word in ``data``, followed by the length of ``data``.
        offsets: The index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, translation_table: bytes = ALPHANUMERIC) -> WordBatch:
        """Tokenise a binary column, which must not contain nulls."""
        texts = TextBatch.of(column)
        delimited = np.insert(texts.data, texts.offsets[1:], SPACE)
        data = np.frombuffer(delimited.tobytes().translate(translation_table), np.uint8)
        keep_mask = data != SPACE
        ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
        keep_mask[ends] = True
        data = data[keep_mask]
        bounds = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(
            data,
            bounds,
            np.searchsorted(ends, texts.offsets + np.arange(len(column) + 1)),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def array(self) -> pa.Array:
        """Return all words, in order, as an Arrow binary array."""
        word_bytes = self.data[self.data != SPACE]
        return to_binary_array(word_bytes, self.bounds - np.arange(len(self.bounds)))

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.array().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def lookup_indices(values: pa.Array, dictionary: pa.Array) -> np.ndarray:
    """Return the index of each value in ``dictionary``, or -1 if it is missing."""
    return (
        pc.index_in(values, value_set=dictionary.cast(values.type))
        .fill_null(-1)
        .to_numpy()
    )
