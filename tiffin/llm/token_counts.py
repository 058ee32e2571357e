"""Count SentencePiece BPE tokens using a transducer compiled from the model's vocabulary."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tiffin.llm.frames import Columns, compute_text_metrics
from tiffin.llm.texts import TextBatch
from tiffin.llm.transducer import Transducer

WORD_BOUNDARY_MARKER = "▁"
# Spaces, a ligature, a full-width letter and a private-use character show how a model normalises.
_PROBE_TEXT = " Unbelievably  irregular\tﬁ Ａ \U000f0000 "


def normalise(text: str) -> str:
    """Prepend the word boundary marker and replace spaces with it, as SentencePiece does."""
    return (
        WORD_BOUNDARY_MARKER + text.replace(" ", WORD_BOUNDARY_MARKER) if text else ""
    )


def read_merge_ranks(model_file: str) -> dict[str, int]:
    """Return each normal piece's merge rank, rejecting models the transducer would miscount."""
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = model.is_byte, model.is_control, model.is_unknown, model.is_unused
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    is_bpe = all(score.is_integer() for score in scores.values())
    has_byte_fallback = model.unk_id() not in model.encode(_PROBE_TEXT)
    if not (
        is_bpe
        and has_byte_fallback
        and model.normalize(_PROBE_TEXT) == normalise(_PROBE_TEXT)
    ):
        raise ValueError(
            f"{model_file} must be a BPE model with byte fallback and no normaliser"
        )
    return {piece: -int(score) for piece, score in scores.items()}


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``row_key`` per row, without a shuffle.

    BOS and EOS tokens are not counted, and special token strings are treated as plain text. Null
    or empty texts have zero tokens, and long texts are not truncated. Ids are passed through, so
    they may be null or duplicated. Extra columns are ignored, and empty input gives empty output.
    """
    ranks_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"ranks": read_merge_ranks(model_file)}
    )

    def count_batch(column: pa.Array) -> Columns:
        # Workers reuse broadcast values across tasks, so cache the compiled transducer there.
        cache = ranks_broadcast.value
        if "transducer" not in cache:
            cache["transducer"] = Transducer(cache["ranks"])
        texts = [
            normalise(text.decode(errors="replace")) for text in column.to_pylist()
        ]
        return TextBatch.of(column).sizes, cache["transducer"].count(texts)

    return compute_text_metrics(
        documents, count_batch, "n_bytes bigint, n_tokens bigint"
    )
