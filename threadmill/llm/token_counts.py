"""Compute unigram tokenizer token counts without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text. The Viterbi algorithm then tracks
only the best score and token count at each position where a piece can still start, so no lattice
or backtracking is needed.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from sentencepiece import SentencePieceProcessor

from threadmill.llm.frames import text_or_empty, with_struct_fields
from threadmill.llm.text_arrays import WordCache, iter_batch_slices

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest score.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
# Protobuf fields appended to a serialized model to stop it from adding or removing spaces.
_KEEP_SPACES_PROTO = b"\x1a\x04\x18\x00\x20\x00"
_NORMALIZE_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece scores and an optional SentencePiece ``model`` for text normalization.

    Without a model, texts are not normalized. With ``byte_fallback``, an unknown character counts
    as one token per UTF-8 byte; otherwise each run of unknown characters is one token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    model: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load a model file's non-special pieces. Control symbols in a text count as plain text."""
        model = Path(path).read_bytes()
        sp = SentencePieceProcessor(model_proto=model)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        normal_ids = (
            i for i in range(len(sp)) if not any(check(i) for check in special_checks)
        )
        scores = {sp.id_to_piece(i): sp.get_score(i) for i in normal_ids}
        return cls(scores, any(map(sp.is_byte, range(len(sp)))), model)


def count_tokens(
    docs: DataFrame,
    vocabulary: UnigramVocabulary,
    text_col: str = "text",
    audit: bool = False,
) -> DataFrame:
    """Add ``n_tokens``, the length of each full text's best segmentation, without a shuffle.

    Scores are summed in double precision. Ties are broken by the longest final piece, as in the
    SentencePiece and Hugging Face unigram models. Null and empty texts have 0 tokens, duplicate
    rows are counted separately, empty input gives empty output, and existing columns with the
    output names are replaced.

    ``audit`` also adds ``model_tokens``, the reference count from the vocabulary's model. The two
    differ if that model merges pieces (BPE) instead of choosing the best segmentation.
    """
    if not vocabulary.scores or audit and not vocabulary.model:
        raise ValueError("the vocabulary has no pieces, or no model to audit them with")
    scores = {
        piece.replace(_SPACE_MARK, " "): score
        for piece, score in vocabulary.scores.items()
    }
    pieces_span_words = any(" " in piece.lstrip(" ") for piece in scores)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (scores, vocabulary.byte_fallback, vocabulary.model)
    )
    output_cols = ["n_tokens", "model_tokens"][: 1 + audit]
    counts_type = pa.struct(dict.fromkeys(output_cols, pa.int64()))

    @F.arrow_udf(from_arrow_type(counts_type))
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores, byte_fallback, model = broadcast_vocab.value
        normalize = (
            SentencePieceProcessor(model_proto=model).normalize if model else str
        )
        count_pieces = _PieceCounter(scores, byte_fallback).count
        encode = audit and _build_reference_encoder(model)

        def compute_counts(texts: list[str]) -> pa.Array:
            counts = [
                map(count_pieces, texts),
                *([map(len, encode(texts))] if audit else []),
            ]
            return pa.StructArray.from_arrays(
                [np.fromiter(n, np.int64) for n in counts], output_cols
            )

        cache = WordCache(
            lambda words: compute_counts(words.to_numpy(zero_copy_only=False).tolist())
        )
        for batch in batches:
            for batch_slice in iter_batch_slices(batch, _NORMALIZE_BATCH_BYTES):
                texts = [
                    normalize(t).replace(_SPACE_MARK, " ")
                    for t in batch[batch_slice].to_pylist()
                ]
                if pieces_span_words:
                    yield compute_counts(texts)
                    continue
                for counts, offsets in cache.apply(pa.array(texts, pa.large_string())):
                    sums = (
                        np.diff(np.append(0, np.cumsum(n))[offsets])
                        for n in counts.flatten()
                    )
                    yield pa.StructArray.from_arrays(list(sums), output_cols)

    return with_struct_fields(docs, count_tokens_udf(text_or_empty(text_col)))


def _build_reference_encoder(model: bytes) -> Callable[[list[str]], list[list[int]]]:
    """Return the model's encoder, configured for already normalized text."""
    return SentencePieceProcessor(
        model_proto=model + _KEEP_SPACES_PROTO, num_threads=1
    ).encode


class _PieceCounter:
    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._byte_fallback = byte_fallback
        self._unknown = (1, min(scores.values()) - _UNKNOWN_PENALTY, True)
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._longest = max(map(len, scores))
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, False))
        self._automaton.make_automaton()

    def count(self, text: str) -> int:
        # Matches are ordered by end position, longest first, so a strict comparison breaks ties.
        # Scores and counts are ring buffers whose last slot starts with the empty-prefix state.
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            unknowns = (
                (i, self._unknown)
                for i, c in enumerate(text)
                if c not in self._characters
            )
            matches = heapq.merge(matches, unknowns, key=itemgetter(0))
        size = self._longest + 1
        best_scores = [0.0] * size
        counts = [0] * size
        last_end = -1
        last_unknown = None
        for end, (length, score, is_unknown) in matches:
            prev_slot = (end - length) % size
            slot = end % size
            score += best_scores[prev_slot]
            if end > last_end or score > best_scores[slot]:
                num_tokens, last_end = 1, end
                if is_unknown:
                    is_new_run = last_unknown != end - 1
                    last_unknown = end
                    num_tokens = (
                        len(text[end].encode())
                        if self._byte_fallback
                        else int(is_new_run)
                    )
                best_scores[slot], counts[slot] = score, counts[prev_slot] + num_tokens
        return counts[last_end % size]
