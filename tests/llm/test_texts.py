"""Tests for batched word tokenisation."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_lowercase_bytes, words
from tiffin.llm.texts import ALPHANUMERIC, NON_BLANK, WordBatch, iter_blocks


@settings(deadline=None)
@given(st.lists(st.text("aZ9 _\t\n\x00\x1c\x85é😀.")))
def test_word_batch_matches_reference_tokenisation(texts):
    column = pa.array([b"skipped", *(text.encode() for text in texts)])[1:]
    for rule, split in (ALPHANUMERIC, words), (
        NON_BLANK,
        lambda text: to_lowercase_bytes(text).split(),
    ):
        batch = WordBatch.of(column, rule)
        words_per_text = pa.ListArray.from_arrays(batch.offsets, batch.array())
        assert words_per_text.to_pylist() == [split(text) for text in texts]


def test_blocks_respect_size_limit_without_splitting_texts():
    batch = pa.record_batch({"body": [b"ab", b"", b"cd", b"too long", b"e"]})
    blocks = [block["body"].to_pylist() for block in iter_blocks([batch], limit=4)]
    assert blocks == [[b"ab", b"", b"cd"], [b"too long"], [b"e"]]
