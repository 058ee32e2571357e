"""Document quality ranking with a Bradley-Terry model.

A document's *strength* is a linear function of its text features, and one document is preferred to
another with probability ``sigmoid(difference of strengths)``. The weights minimise the logistic
loss over preference pairs. Strengths are only relative, so the threshold is a corpus quantile.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, count_if, exp, floor, lit

from tiffin.llm.arrays import distinct, sizes_to_group_ids
from tiffin.llm.frames import compute_text_metrics
from tiffin.llm.labelled import SampleSize, clean_labels, sample_training_data
from tiffin.llm.texts import NON_BLANK, TextBatch, WordBatch, iter_blocks
from tiffin.runtime.scratch import keep

QUALITY_THRESHOLD = 0.3
_PROSE_MARKS = ".,;:?'\"()-"
_SYMBOLS = [ord(char) for char in string.punctuation if char not in _PROSE_MARKS]
_BYTE_CLASSES = [
    list(string.ascii_uppercase.encode()),
    list(string.digits.encode()),
    list(_PROSE_MARKS.encode()),
    _SYMBOLS,
    list(b" \t"),
    list(b"\n"),
    list(range(128, 256)),
]
# Strengths are binned on an asinh scale, which gives a few thousand bins for any corpus.
_STEPS_PER_UNIT = 512


def extract_text_features(column: pa.Array) -> np.ndarray:
    """Return one feature row per text: byte class, word length and repetition ratios, and size."""
    texts = TextBatch.of(column)
    words = WordBatch.of(column, NON_BLANK)
    num_texts = len(column)
    histogram = np.bincount(
        sizes_to_group_ids(texts.sizes) * 256 + texts.data, minlength=num_texts * 256
    )
    histogram = histogram.reshape(num_texts, 256)
    byte_features = [
        histogram[:, byte_class].sum(axis=1) for byte_class in _BYTE_CLASSES
    ]

    term_ids, _ = words.encode()
    text_idx = sizes_to_group_ids(words.counts)
    word_lengths = np.diff(words.bounds) - 1
    bigram_starts = np.flatnonzero(text_idx[1:] == text_idx[:-1])
    bigram_ids = (
        pa.array(term_ids[bigram_starts] << 32 | term_ids[bigram_starts + 1])
        .dictionary_encode()
        .indices
    )

    def count_duplicates(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        distinct_counts = np.bincount(
            distinct(group_ids << 32 | values) >> 32, minlength=num_texts
        )
        return np.bincount(group_ids, minlength=num_texts) - distinct_counts

    word_features = [
        np.bincount(text_idx[word_lengths <= 3], minlength=num_texts),
        np.bincount(text_idx[word_lengths > 20], minlength=num_texts),
        np.bincount(
            text_idx[
                bigram_starts[term_ids[bigram_starts] == term_ids[bigram_starts + 1]]
            ],
            minlength=num_texts,
        ),
        count_duplicates(text_idx, term_ids),
        count_duplicates(text_idx[bigram_starts], bigram_ids.to_numpy()),
    ]
    ratios = np.column_stack(
        [counts / np.maximum(texts.sizes, 1) for counts in byte_features]
        + [counts / np.maximum(words.counts, 1) for counts in word_features]
    )
    return np.column_stack(
        [ratios, np.sqrt(ratios), np.log1p(words.counts), np.log1p(texts.sizes)]
    )


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per feature from ``extract_text_features``."""

    weights: np.ndarray

    @classmethod
    def from_preferences(
        cls,
        texts: pa.Array,
        winners: np.ndarray,
        losers: np.ndarray,
        ridge: float = 1e-4,
    ) -> Ranker:
        """Fit on pairs of indices into ``texts`` by Newton's method. Weights are 0 without pairs."""
        batches = [
            block["body"] for block in iter_blocks([pa.record_batch({"body": texts})])
        ]
        features = np.concatenate(
            [extract_text_features(batch) for batch in batches or [texts]]
        )
        weights = np.zeros(features.shape[1])
        if not len(winners):
            return cls(weights)
        scale = features.std(axis=0) + 0.02
        diffs = (features[winners] - features[losers]) / scale
        for _ in range(50):
            error_prob = 0.5 - 0.5 * np.tanh(diffs @ weights / 2)
            gradient = ridge * weights - error_prob @ diffs / len(diffs)
            hessian = (diffs.T * error_prob * (1 - error_prob)) @ diffs / len(diffs)
            step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
            weights -= step
            if np.abs(step).max() < 1e-8:
                break
        return cls(weights / scale)

    @classmethod
    def from_labels(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_size: SampleSize = SampleSize(),
        pairs_per_document: int = 16,
    ) -> Ranker:
        """Fit on random pairs from a bounded sample, preferring label 1 to label 0."""
        texts, targets = sample_training_data(documents, labels, sample_size)
        positives = np.flatnonzero(targets == 1)
        negatives = np.flatnonzero(targets == 0)
        num_pairs = (
            pairs_per_document * len(targets)
            if len(positives) and len(negatives)
            else 0
        )
        rng = np.random.default_rng(0)
        return cls.from_preferences(
            texts, rng.choice(positives, num_pairs), rng.choice(negatives, num_pairs)
        )

    def strengths(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``strength`` and ``row_key`` for each row."""
        weights = self.weights
        return compute_text_metrics(
            documents,
            lambda texts: [(extract_text_features(texts) * weights).sum(axis=1)],
            "strength double",
        )


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    sample_size: SampleSize = SampleSize(),
) -> DataFrame:
    """Score all documents and mark those below a corpus-wide quantile as rejected.

    ``labels`` has ``doc_id`` and ``label`` (1 for high quality). The quantile is ``reject_share``,
    or by default the one that misclassifies the fewest labelled rows. Returns, per input row:
    ``doc_id``; ``score``, from 0 to 1 and equal to ``QUALITY_THRESHOLD`` at the cutoff;
    ``predicted``, 1 at or above it; ``strength``; the applied ``cut_quantile``; and ``row_key``.

    Null text is treated as empty, and long texts are not truncated. Identical texts get the same
    score regardless of id, and ties at the cutoff all pass. Unless both classes are present, there
    are no training pairs and every row passes. Extra columns are ignored, and empty input gives
    empty output.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must lie between 0 and 1")
    ranked = keep(
        Ranker.from_labels(documents, labels, sample_size).strengths(documents)
    )
    threshold, quantile = _compute_threshold(ranked, clean_labels(labels), reject_share)
    odds_against = (
        (1 - QUALITY_THRESHOLD) / QUALITY_THRESHOLD * exp(threshold - col("strength"))
    )
    score = 1 / (1 + odds_against)
    return ranked.select(
        "doc_id",
        score.alias("score"),
        (score >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "strength",
        lit(quantile).alias("cut_quantile"),
        "row_key",
    )


def _compute_threshold(
    ranked: DataFrame, labels: DataFrame, reject_share: float | None
) -> tuple[float, float]:
    """Return the strength threshold at the chosen quantile and the fraction of rows below it."""
    histogram = (
        ranked.join(labels, "doc_id", "left")
        .groupBy(floor(asinh("strength") * _STEPS_PER_UNIT))
        .agg(F.count("*"), count_if(col("label") == 1), count_if(col("label") == 0))
        .collect()
    )
    if not histogram:
        return 0.0, 0.0
    bins, *counts = np.array(sorted(map(tuple, histogram))).T
    cum_rows, cum_positives, cum_negatives = (
        np.concatenate([[0], np.cumsum(count)]) for count in counts
    )
    quantiles = cum_rows / cum_rows[-1]
    if reject_share is not None:
        threshold_idx = np.searchsorted(quantiles, reject_share, "right") - 1
    elif cum_positives[-1] and cum_negatives[-1]:
        errors = cum_positives + cum_negatives[-1] - cum_negatives
        best_idx = np.flatnonzero(errors == errors.min())
        # Break ties by choosing the quantile in the widest gap between strengths.
        threshold_idx = best_idx[
            np.argmax(np.diff(bins, prepend=bins[0], append=bins[-1])[best_idx])
        ]
    else:
        threshold_idx = 0
    edges = np.concatenate(
        [[bins[0] - 1], (bins[:-1] + 1 + bins[1:]) / 2, [bins[-1] + 2]]
    )
    return math.sinh(edges[threshold_idx] / _STEPS_PER_UNIT), float(
        quantiles[threshold_idx]
    )
