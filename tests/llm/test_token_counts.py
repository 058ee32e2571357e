"""Tests comparing the compiled transducer's token counts with SentencePiece."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import documents, make_edge_case_rows
from tests.support.compare import assert_rows
from tiffin.llm import transducer
from tiffin.llm.jobs import TOKENIZER
from tiffin.llm.token_counts import count_tokens, normalise, read_merge_ranks


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@pytest.fixture(scope="module")
def agree(model_file):
    tokenizer = SentencePieceProcessor(model_file=model_file)
    compiled_transducer = transducer.Transducer(read_merge_ranks(model_file))

    def assert_counts_match(texts):
        counts = compiled_transducer.count([normalise(text) for text in texts])
        assert counts.tolist() == [len(tokens) for tokens in tokenizer.encode(texts)]

    return assert_counts_match


@settings(deadline=None)
@given(st.lists(st.text() | st.text("  ▁aelst=-.\n\r\0", max_size=200), min_size=1))
def test_counts_match_for_arbitrary_text(agree, texts):
    agree(texts)


def test_counts_match_for_concatenated_pieces(agree, model_file):
    rng = random.Random(6)
    pieces = sorted(read_merge_ranks(model_file))
    agree(["".join(rng.choices(pieces, k=6)).replace("▁", "", 3) for _ in range(300)])


def test_counts_match_for_long_periodic_texts_that_never_synchronise(agree):
    patterns = ["a", " ", "-", "=-", "ab", "😀", "<s>", "</s> "]
    agree(
        [prefix + pattern * 3001 for pattern in patterns for prefix in ("", "x", "xy ")]
    )


def test_transition_cache_eviction_does_not_affect_counts(agree, monkeypatch):
    monkeypatch.setattr(transducer, "MAX_STATES", 5)
    for size in range(transducer.CHUNK_SIZE - 3, transducer.CHUNK_SIZE + 2):
        agree([("unbelievable " * 9)[:size], ""])


def test_counts_match_for_edge_case_rows(spark, model_file):
    tokenizer = SentencePieceProcessor(model_file=model_file)
    rows = [(n, text or "") for n, text in make_edge_case_rows()]
    expected = [
        (n, len(text.encode()), len(tokenizer.encode(text))) for n, text in rows
    ]
    assert_rows(
        count_tokens(documents(spark, make_edge_case_rows()), model_file).drop(
            "row_key"
        ),
        expected,
    )
