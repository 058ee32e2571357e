"""Tests for the toxicity classifier and quality ranker, evaluated on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    INSULTS,
    documents,
    insulting,
    junk,
    labels,
    make_edge_case_rows,
    prose,
)
from tiffin.llm import gru
from tiffin.llm.labelled import Fold, SampleSize, sample_training_data
from tiffin.llm.quality import (
    QUALITY_THRESHOLD,
    Ranker,
    score_quality,
    extract_text_features,
)
from tiffin.llm.texts import WordBatch
from tiffin.llm.toxicity import (
    STRIDE,
    TOXICITY_THRESHOLD,
    WINDOW,
    TextWindows,
    fit_toxicity,
    score_toxicity,
)


def make_labelled_corpus(text_generator, size=500):
    """Return (id, text) rows, using ``text_generator`` for every fourth text and prose otherwise."""
    rng = random.Random(2)
    generators = [prose if n % 4 else text_generator for n in range(size)]
    return [
        (n, generate(rng, rng.randint(20, 150)))
        for n, generate in enumerate(generators)
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float) + 0.1 for name, w in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_logits = rng.normal(size=4)
    gradients, d_inputs = gru.ForwardPass(weights, inputs, mask).backward(d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in 1e-6, -2e-6, 1e-6:
                values[index] += delta
                losses.append(gru.ForwardPass(weights, inputs, mask).logits @ d_logits)
            assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
                gradient[index], abs=1e-6
            )


def test_windows_overlap_and_cover_every_word():
    counts = [0, 1, WINDOW, WINDOW + 1, WINDOW + STRIDE, WINDOW + STRIDE + 1]
    windows = TextWindows.over(
        WordBatch.of(pa.array([b"w " * count for count in counts]))
    )
    assert np.bincount(windows.text).tolist() == [0, 1, 1, 2, 2, 3]
    covered = {
        pos for span in zip(windows.starts, windows.stops) for pos in range(*span)
    }
    assert covered == set(range(sum(counts)))


def test_toxicity_detects_single_insult_at_any_position(spark):
    rows = make_labelled_corpus(insulting)
    long_text = prose(random.Random(3), 20_000)
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(300)])
    model = fit_toxicity(documents(spark, rows), labels_df)
    long_rows = [
        (600, f"{INSULTS[0]} {long_text}"),
        (604, f"{long_text} {INSULTS[1].upper()}!"),
        (601, long_text),
    ]
    scored = score_toxicity(documents(spark, rows[300:] + long_rows), model).collect()
    assert [
        row.doc_id for row in scored if row.predicted != (row.doc_id % 4 == 0)
    ] == []
    assert all(row.predicted == (row.score >= TOXICITY_THRESHOLD) for row in scored)

    edge_cases = score_toxicity(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    assert len(edge_cases) == len(make_edge_case_rows()) and all(
        0 <= row.score < TOXICITY_THRESHOLD for row in edge_cases
    )


def test_quality_rejects_junk_and_keeps_prose(spark):
    rows = make_labelled_corpus(junk) + make_edge_case_rows()
    labels_df = labels(
        spark, [(n, int(n % 4 > 0)) for n in range(300)] + [(None, 1), (400, None)]
    )
    scored = score_quality(documents(spark, rows), labels_df).collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= QUALITY_THRESHOLD)
        for row in scored
    )
    held_out = [row for row in scored if row.doc_id in range(300, 500)]
    assert [
        row.doc_id for row in held_out if row.predicted != (row.doc_id % 4 > 0)
    ] == []


def test_quantile_cutoff_does_not_split_ties(spark):
    rows = make_labelled_corpus(junk, 400)
    rows += [(1000 + n, text) for n, text in rows]
    labels_df = labels(spark, [(n, int(n % 4 > 0)) for n in range(100)])
    scored_df = score_quality(documents(spark, rows), labels_df, reject_share=0.6)
    rejected_ids = {row.doc_id for row in scored_df.collect() if not row.predicted}
    assert 0.57 * 800 <= len(rejected_ids) <= 0.6 * 800
    assert {n + 1000 for n in rejected_ids if n < 1000} == {
        n for n in rejected_ids if n >= 1000
    }


def test_ranker_learns_transitive_order_from_pairwise_preferences():
    texts = pa.array(
        [b"some words " * 9 + b"#" * n_symbols for n_symbols in (0, 5, 20, 60)]
    )
    ranker = Ranker.from_preferences(texts, np.array([0, 1, 2]), np.array([1, 2, 3]))
    assert (np.diff(extract_text_features(texts) @ ranker.weights) < 0).all()


@pytest.mark.parametrize("marks", [[], [(-5, 1)], [(-5, 0)]])
def test_flags_nothing_when_a_label_class_is_missing(spark, marks):
    docs = documents(spark, make_edge_case_rows())
    marks = labels(spark, marks)
    assert (
        score_toxicity(docs, fit_toxicity(docs, marks))
        .filter("predicted = 1")
        .isEmpty()
    )
    assert score_quality(docs, marks).filter("predicted = 0").isEmpty()


def test_training_sample_is_bounded_and_skips_conflicting_labels(spark):
    docs = documents(spark, [(n, f"{n:010d}") for n in range(100)] * 2)
    labels_df = labels(
        spark, [(n, int(n < 4)) for n in range(200)] + [(0, 0), (1, 1), (2, 7)]
    )
    for size, expected in (SampleSize(20, 999), [20, 3]), (SampleSize(20, 55), [5, 3]):
        assert (
            np.bincount(sample_training_data(docs, labels_df, size)[1]).tolist()
            == expected
        )


def test_fold_is_assigned_by_crc32_of_doc_id(spark):
    docs = documents(spark, [(n, "") for n in (*range(-9, 30), None)])
    expected = [n for n in range(-9, 30) if zlib.crc32(str(n).encode()) % 3 == 1]
    assert (
        sorted(row.doc_id for row in docs.filter(Fold(3, 1).contains()).collect())
        == expected
    )
