"""Tests for induced suffix sorting and substring deduplication, against brute-force references."""

import random
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support.compare import assert_rows
from tiffin.llm import frames
from tiffin.llm.substring_dedup import SHARD_BYTES, remove_repeats
from tiffin.llm.suffix_array import permuted_lcp, build_suffix_array

PATTERNS = st.lists(st.sampled_from([b"\0", b"a", b"b", b"ab", b"abaab", b"\xff"])).map(
    b"".join
)


@settings(deadline=None, max_examples=300)
@given(st.binary() | PATTERNS, st.integers(1, 6))
def test_suffix_array_and_lcp_match_brute_force(pattern, repeats):
    text = pattern * repeats
    suffixes = build_suffix_array(np.frombuffer(text, np.uint8))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    plcp = permuted_lcp(np.frombuffer(text, np.uint8), suffixes)
    for prev_start, start in pairwise([len(text), *suffixes]):
        assert plcp[start] == len(commonprefix([text[prev_start:], text[start:]]))


def compute_expected_dedup(rows, length):
    """Return each row's expected id, size in bytes, removed span count and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(is_removed for is_removed, _ in groupby(removal_mask)),
            kept_bytes,
        )
    return [results[row] for row in rows]


def assert_repeats_removed(spark, rows, length, shard_bytes=SHARD_BYTES):
    actual_df = remove_repeats(documents(spark, rows), length, shard_bytes)
    actual_df = actual_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept")
    assert_rows(actual_df, compute_expected_dedup(rows, length))


def test_keeps_only_first_occurrence_of_each_passage(spark):
    rng = random.Random(7)
    passage = prose(rng, 120)
    digits = "".join(rng.choices("0123456789", k=400))
    texts = [
        prose(rng, 10)
        + passage[rng.randrange(300) :][: rng.randint(80, 400)]
        + prose(rng, 9)
        for _ in range(40)
    ]
    texts += [passage, passage, passage * 2, "short", "short"]
    texts += [digits[:300], f"a{digits[:99]}b", f"a{digits[100:200]}b", digits[200:300]]
    texts += [f"{'x' * 60}{digits[300:350]}", f"{digits[350:]}{'y' * 60}", digits[300:]]
    assert_repeats_removed(
        spark, [*enumerate(texts), *[(99, passage)] * 2, *make_edge_case_rows()], 100
    )


def test_deduplicates_short_runs_of_a_repeated_word(spark):
    rng = random.Random(9)
    runs = [(f"{rng.randbytes(3).hex()} " * 40)[:size] for size in range(100, 260, 3)]
    assert_repeats_removed(
        spark, [(n, f"{prose(rng, 9)}{run}") for n, run in enumerate(runs)], 100
    )


@pytest.mark.parametrize("length", [1, 7, 40])
def test_skewed_anchors_and_small_shards_do_not_affect_results(spark, length):
    rng = random.Random(length)
    parts = ["a", "b", "é", "ab" * 9, "a line that very many documents have"]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(25)))) for n in range(60)]
    assert_repeats_removed(spark, rng.sample(rows, len(rows)), length, shard_bytes=600)


@pytest.mark.parametrize("rows_per_block", [1, 3])
def test_deduplicates_across_blocks_despite_hash_collisions(
    spark, settings, monkeypatch, rows_per_block
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_block)})
    colliding_key_expr = "struct(doc_id, bigint(length(text)) as text_hash)"
    monkeypatch.setattr(frames, "row_key", lambda: expr(colliding_key_expr))
    rng = random.Random(rows_per_block)
    passages = [rng.randbytes(60 + 5 * n).hex() for n in range(12)]
    texts = [
        passage + rng.choice(["a", "a", "b", "cc"])
        for passage in passages
        for _ in range(4)
    ]
    assert_repeats_removed(spark, [*zip(rng.sample(range(48), 48), texts)], 100)
