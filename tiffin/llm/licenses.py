"""Detect license names and standard license text in documents."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.llm.arrays import sizes_to_offsets, sizes_to_group_ids
from tiffin.llm.frames import Columns, compute_text_metrics
from tiffin.llm.license_wording import MENTIONS, STATEMENTS
from tiffin.llm.templates import TEXT_END, Automaton
from tiffin.llm.texts import WordBatch, lookup_indices

_MATCHES_TYPE = "array<struct<label: string, start: bigint, stop: bigint>>"


def scan_licenses(
    documents: DataFrame,
    mentions: Mapping[str, str] = MENTIONS,
    statements: Mapping[str, str] = STATEMENTS,
) -> DataFrame:
    """Match each labelled template against every text using token automata, without a shuffle.

    Returns, per input row: ``doc_id``; ``n_words``; the matched ``mentions`` and ``statements``,
    each with a ``label`` and a ``[start, stop)`` word range; ``row_key``; and a ``score`` of 1 if a
    statement matched, 0.5 if only a mention matched, and 0 otherwise.

    Null or empty text has zero words, and long texts are not truncated. Ids are passed through, so
    they may be null or duplicated. Extra columns are ignored, and empty input produces empty output.
    """
    vocabulary: dict[bytes, int] = {}
    automata_groups = [
        {
            label: Automaton(template, vocabulary)
            for label, template in templates.items()
        }
        for templates in (mentions, statements)
    ]
    terms = pa.array(list(vocabulary), pa.binary())

    def scan_texts(texts: pa.Array) -> Columns:
        words = WordBatch.of(texts)
        word_ids = np.insert(
            lookup_indices(words.array(), terms), words.offsets[1:], TEXT_END
        )
        offsets = sizes_to_offsets(words.counts + 1)
        return [
            words.counts,
            *(
                _find_matches(automata, word_ids, offsets)
                for automata in automata_groups
            ),
        ]

    schema = f"n_words bigint, mentions {_MATCHES_TYPE}, statements {_MATCHES_TYPE}"
    return compute_text_metrics(documents, scan_texts, schema).selectExpr(
        "*", "if(size(statements) > 0, 1D, if(size(mentions) > 0, 0.5D, 0D)) as score"
    )


def _find_matches(
    automata: Mapping[str, Automaton], word_ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return each text's matches from all automata, sorted by start position."""
    in_vocab_positions = np.flatnonzero(word_ids >= 0)
    label_spans = [
        np.stack(automaton.matches(word_ids, in_vocab_positions))
        for automaton in automata.values()
    ]
    starts, stops = np.hstack([np.zeros((2, 0), np.int64), *label_spans])
    labels = pa.array(list(automata), pa.string()).take(
        sizes_to_group_ids([len(spans[0]) for spans in label_spans])
    )
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    columns = [labels, starts - offsets[text_indices], stops - offsets[text_indices]]
    matches = pa.StructArray.from_arrays(columns, ["label", "start", "stop"])
    match_offsets = sizes_to_offsets(
        np.bincount(text_indices, minlength=len(offsets) - 1)
    )
    return pa.ListArray.from_arrays(
        match_offsets, matches.take(np.argsort(starts, kind="stable"))
    )
