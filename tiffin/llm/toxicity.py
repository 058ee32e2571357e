"""Toxicity scoring using a bidirectional GRU with attention over word and character features.

Each text is split into overlapping word windows, and its score is the maximum window score.

Labels are per document, but the toxic content may be one word in thousands. Two techniques help
locate it. Besides its embedding, each word and character 4-gram has an *evidence* feature: how much
more often it occurs in toxic training documents. Also, each toxic document contributes only its
highest-scoring window, which is reselected as training proceeds (multiple-instance learning).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tiffin.llm import gru
from tiffin.llm.arrays import (
    distinct,
    sliding_uint64_view,
    sizes_to_offsets,
    sizes_to_group_ids,
    iter_batch_slices,
    concat_ranges,
)
from tiffin.llm.frames import compute_text_metrics
from tiffin.llm.labelled import SampleSize, sample_training_data
from tiffin.llm.texts import TextBatch, WordBatch, lookup_indices

TOXICITY_THRESHOLD = 0.7
WINDOW, STRIDE = 32, 24
HIDDEN, VECTOR = 8, 4
_NUM_EVIDENCE_FEATURES = (
    3  # Word evidence, maximum 4-gram evidence and mean 4-gram evidence.
)
_WINDOW_BATCH_SIZE = 512
_MININGS, _STEPS, _BATCH = 2, 200, 64
_RATE = 0.02
_VECTOR_RATE = 0.05
_INPUT_NOISE = 0.15
# Evidence has three variants. Clean (0) and toxic (1) training documents use leave-one-out counts
# to avoid target leakage; unseen documents (2) use the full counts.
_UNSEEN = 2


@dataclass(frozen=True)
class TextWindows:
    """Sliding windows over a batch of texts, each with a text index and start and stop offsets."""

    text: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def over(cls, words: WordBatch) -> TextWindows:
        """Build windows that cover every word. Texts without words get no windows."""
        remaining_words = np.maximum(words.counts - WINDOW, 0)
        counts = (words.counts > 0) + (remaining_words + STRIDE - 1) // STRIDE
        text_ids = sizes_to_group_ids(counts)
        starts = words.offsets[text_ids] + STRIDE * concat_ranges(0, counts)
        return cls(
            text_ids, starts, np.minimum(starts + WINDOW, words.offsets[text_ids + 1])
        )

    def grid(
        self, word_ids: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' word ids, shaped (step, window), and a mask that excludes padding."""
        positions = self.starts[window_ids] + np.arange(WINDOW)[:, None]
        return word_ids.take(positions, mode="clip"), positions < self.stops[window_ids]

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        return np.lexsort((scores, self.text))[np.diff(self.text, append=-1) != 0]


@dataclass(frozen=True)
class Vocabulary:
    """Known words or 4-grams. Each table ends with a zero entry for out-of-vocabulary keys."""

    keys: pa.Array
    evidence: np.ndarray
    vectors: np.ndarray

    @classmethod
    def counted(
        cls, keys: pa.Array, clean: np.ndarray, toxic: np.ndarray
    ) -> Vocabulary:
        """Build from per-label document frequencies, keeping keys in at least two documents."""
        prior = (toxic.sum() + 1) / (clean.sum() + toxic.sum() + 2)
        is_frequent = clean + toxic >= 2
        clean = clean[is_frequent]
        toxic = toxic[is_frequent]
        evidence = np.zeros((3, len(clean) + 1), np.float32)
        for variant, counts in enumerate(
            [(clean - 1, toxic), (clean, toxic - 1), (clean, toxic)]
        ):
            negatives, positives = np.maximum(counts, 0)
            log_odds = np.log1p(positives / (4 * prior)) - np.log1p(
                negatives / (4 - 4 * prior)
            )
            toxic_rate = positives / np.maximum(positives + negatives, 1)
            evidence[variant, :-1] = np.maximum(log_odds, 0) * toxic_rate**2
        return cls(
            keys.filter(is_frequent),
            evidence,
            np.zeros((len(clean) + 1, VECTOR), np.float32),
        )

    def learn(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Apply one SGD step to the embeddings of in-vocabulary keys."""
        np.subtract.at(self.vectors, rows, _VECTOR_RATE * gradients)
        self.vectors[-1] = 0


@dataclass(frozen=True)
class WordEncoding:
    """Vocabulary indices of distinct words and their 4-grams, grouped per word by ``offsets``."""

    words: np.ndarray
    grams: np.ndarray
    offsets: np.ndarray

    def take(self, word_ids: np.ndarray) -> WordEncoding:
        """Return the encoding of the selected words."""
        sizes = self.offsets[word_ids + 1] - self.offsets[word_ids]
        grams = self.grams[concat_ranges(self.offsets[word_ids], sizes)]
        return WordEncoding(self.words[word_ids], grams, sizes_to_offsets(sizes))


@dataclass(frozen=True)
class ToxicityModel:
    """Vocabularies and network weights. Model size is bounded by the training sample size."""

    words: Vocabulary
    grams: Vocabulary
    weights: gru.Weights

    def spell(self, terms: pa.Array) -> WordEncoding:
        """Encode distinct words and their 4-grams as vocabulary indices."""
        grams, offsets = _four_grams(terms)
        rows = lookup_indices(terms, self.words.keys), lookup_indices(
            grams, self.grams.keys
        )
        return WordEncoding(*rows, offsets)

    def inputs(self, encoding: WordEncoding, variant: int = _UNSEEN) -> np.ndarray:
        """Build the input feature vector for each word."""
        starts = encoding.offsets[:-1]
        sizes = np.diff(encoding.offsets).astype(np.float32)
        evidence = self.grams.evidence[variant][encoding.grams]
        gram_embeddings = self.grams.vectors.take(encoding.grams, axis=0)
        return np.column_stack(
            [
                self.words.evidence[variant][encoding.words],
                np.maximum.reduceat(evidence, starts),
                np.add.reduceat(evidence, starts) / sizes,
                self.words.vectors.take(encoding.words, axis=0),
                np.add.reduceat(gram_embeddings, starts) / sizes[:, None],
            ]
        )

    def logits(
        self,
        inputs: np.ndarray,
        word_ids: np.ndarray,
        windows: TextWindows,
        window_ids: np.ndarray,
    ) -> np.ndarray:
        """Compute the logit of each selected window from the features of the distinct words."""
        logits = np.empty(len(window_ids))
        for start in range(0, len(window_ids), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            grid, mask = windows.grid(word_ids, window_ids[batch])
            logits[batch] = self.run(inputs.take(grid, axis=0), mask).logits
        return logits

    def run(self, inputs: np.ndarray, mask: np.ndarray) -> gru.ForwardPass:
        """Run a forward pass on (step, window, feature) inputs, zeroing the padding in place."""
        inputs[~mask] = 0
        return gru.ForwardPass(self.weights, np.ascontiguousarray(inputs.mT), mask)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability over windows, or 0 if it has no words."""
        words = WordBatch.of(texts)
        word_ids, terms = words.encode()
        windows = TextWindows.over(words)
        inputs = self.inputs(self.spell(terms))
        logits = self.logits(inputs, word_ids, windows, np.arange(len(windows.text)))
        scores = np.zeros(len(texts))
        np.maximum.at(scores, windows.text, gru.sigmoid(logits))
        return scores


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit a model to labelled texts (1 = toxic). It flags nothing if either class has no words."""
    rng = np.random.default_rng(seed)
    words = WordBatch.of(texts)
    word_ids, terms = words.encode()
    weights = gru.init_weights(_NUM_EVIDENCE_FEATURES + 2 * VECTOR, HIDDEN, rng)
    model = ToxicityModel(*_build_vocabularies(words, word_ids, terms, labels), weights)
    windows = TextWindows.over(words)
    encoding = model.spell(terms)
    window_labels = labels[windows.text]
    windows_by_label = [np.flatnonzero(window_labels == label) for label in (0, 1)]
    if not all(map(len, windows_by_label)):
        weights["output"][:] = 0
        return model

    optimiser = gru.Adam(weights)
    window_scores = np.empty(len(window_labels))
    negatives = rng.choice(windows_by_label[0], len(labels) // 4 + 1)
    for mining_round in range(_MININGS):
        for label, window_ids in enumerate(windows_by_label):
            inputs = model.inputs(encoding, label)
            if mining_round:
                window_scores[window_ids] = model.logits(
                    inputs, word_ids, windows, window_ids
                )
            else:
                grid, mask = windows.grid(word_ids, window_ids)
                window_scores[window_ids] = (
                    inputs[:, :_NUM_EVIDENCE_FEATURES].sum(axis=1)[grid] * mask
                ).max(axis=0)
        top_windows = windows.worst(window_scores)
        negatives = np.concatenate(
            [negatives, top_windows[window_labels[top_windows] == 0]]
        )
        positives = top_windows[window_labels[top_windows] == 1]
        for step in range(_STEPS):
            batch = [
                windows.grid(word_ids, rng.choice(pool, _BATCH // 2))
                for pool in (negatives, positives)
            ]
            gradients = _train_step(model, encoding, batch, rng)
            optimiser.step(gradients, _RATE * (1 - step / _STEPS))
    return model


def _train_step(
    model: ToxicityModel,
    encoding: WordEncoding,
    batch: list[tuple[np.ndarray, np.ndarray]],
    rng: np.random.Generator,
) -> gru.Weights:
    """Update the embeddings on clean and toxic windows, and return the network's gradients."""
    grids, masks = zip(*batch)
    inputs_by_label = [
        model.inputs(encoding.take(grid.ravel()), label).reshape(*grid.shape, -1)
        for label, grid in enumerate(grids)
    ]
    inputs = np.hstack(inputs_by_label)
    mask = np.hstack(masks)
    inputs += _INPUT_NOISE * rng.standard_normal(inputs.shape, np.float32)
    forward = model.run(inputs, mask)
    errors = gru.sigmoid(forward.logits) - np.repeat(np.float32([0, 1]), _BATCH // 2)
    gradients, d_inputs = forward.backward(errors / _BATCH)

    batch_encoding = encoding.take(np.hstack(grids)[mask])
    d_words, d_grams = np.hsplit(d_inputs.mT[mask][:, _NUM_EVIDENCE_FEATURES:], 2)
    sizes = np.diff(batch_encoding.offsets)
    model.words.learn(batch_encoding.words, d_words)
    model.grams.learn(
        batch_encoding.grams,
        np.repeat(d_grams / np.float32(sizes)[:, None], sizes, axis=0),
    )
    return gradients


def _four_grams(terms: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the byte 4-grams of each space-padded word, one per word byte, and their offsets."""
    padding = [pa.scalar(pad, terms.type) for pad in (b" ", b"  ", b"")]
    padded = TextBatch.of(pc.binary_join_element_wise(padding[0], terms, *padding[1:]))
    sizes = padded.sizes - 3
    grams = sliding_uint64_view(padded.data)[
        concat_ranges(padded.offsets[:-1], sizes)
    ].astype(np.uint32)
    return pa.array(grams), sizes_to_offsets(sizes)


def _build_vocabularies(
    words: WordBatch, word_ids: np.ndarray, terms: pa.Array, labels: np.ndarray
) -> tuple[Vocabulary, Vocabulary]:
    """Build the word and 4-gram vocabularies from per-label document frequencies."""
    grams, offsets = _four_grams(terms)
    grams = grams.dictionary_encode()
    encoding = WordEncoding(np.arange(len(terms)), grams.indices.to_numpy(), offsets)
    word_freqs = np.zeros((2, len(terms)))
    gram_freqs = np.zeros((2, len(grams.dictionary)))
    for batch in iter_batch_slices(words.counts, 1 << 17):
        text_ids = batch.start + sizes_to_group_ids(words.counts[batch])
        text_word_pairs = distinct(
            text_ids << 32
            | word_ids[words.offsets[batch.start] : words.offsets[batch.stop]]
        )
        batch_encoding = encoding.take(text_word_pairs & 0xFFFFFFFF)
        text_gram_pairs = distinct(
            np.repeat(text_word_pairs >> 32, np.diff(batch_encoding.offsets)) << 32
            | batch_encoding.grams
        )
        for freqs, pairs in (word_freqs, text_word_pairs), (
            gram_freqs,
            text_gram_pairs,
        ):
            flat_indices = labels[pairs >> 32] * freqs.shape[1] + (pairs & 0xFFFFFFFF)
            freqs += np.bincount(flat_indices, minlength=freqs.size).reshape(
                freqs.shape
            )
    return Vocabulary.counted(terms, *word_freqs), Vocabulary.counted(
        grams.dictionary, *gram_freqs
    )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, sample_size: SampleSize = SampleSize()
) -> ToxicityModel:
    """Train on a bounded sample. ``labels`` has columns ``doc_id`` and ``label`` (1 = toxic)."""
    return train(*sample_training_data(documents, labels, sample_size))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and ``row_key`` for each input row.

    ``predicted`` is 1 if the score is at least ``TOXICITY_THRESHOLD``. Only the text is scored, so
    null or duplicate ids have no effect. Texts that are null or have no words score 0, and long
    texts are not truncated. Extra columns are ignored, and empty input gives empty output.
    """
    scored = compute_text_metrics(
        documents, lambda texts: [model.score(texts)], "score double"
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select("doc_id", "score", predicted.alias("predicted"), "row_key")
