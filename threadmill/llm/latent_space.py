"""Latent semantic analysis of short passages, using randomised SVD of their TF-IDF matrix.

The matrix ``A`` has one row for every ``STRIDE`` words of the corpus and one column per hashed
term. It is never materialized. Each task computes its rows' contribution to ``A'AG``, where ``G``
is a random matrix, and the right singular vectors are derived from that fixed-size product (Halko,
Martinsson and Tropp, 2011). ``G`` holds random signs, scaled so that ``AG`` is exact in int8.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threadmill.llm.frames import text_or_empty
from threadmill.llm.text_arrays import (
    SPACE,
    hash_words,
    iter_batch_slices,
    to_utf8_buffers,
)
from threadmill.llm.totals import sum_batches

STRIDE = 8
PASSAGE_WORDS = 2 * STRIDE

_TERM_BITS = 15
# An extra zero-weight term pads the last segment of each text.
_PADDING = 2**_TERM_BITS
_EMBED_BATCH_ROWS = 512
_SUM_BATCH_ROWS = 64
_MULTIPLIED_BYTES = 2**23
_MULTIPLIED_ROWS = 3 * 2**15
_WORD_BYTE_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else SPACE for b in range(256)
)


@dataclass(frozen=True)
class HashedSegments:
    """Tokenized texts, stored as hashed ``words`` and as rows of ``STRIDE`` term IDs.

    ``first_words`` and ``first_rows`` hold each text's start offset, plus a final end offset.
    A passage is two consecutive rows of the same text.
    """

    words: np.ndarray
    first_words: np.ndarray
    terms: np.ndarray
    first_rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedSegments:
        """Tokenize and hash texts, ignoring case and punctuation. Each CJK character is a word."""
        data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
        data = np.frombuffer(bytearray(data).translate(_WORD_BYTE_TABLE), np.uint8)
        # Find Latin-1 symbols, general and CJK punctuation, and CJK characters by UTF-8 prefix.
        symbols = np.flatnonzero(data == 0xC2)
        wide = np.flatnonzero(data - 0xE2 < 8)
        punct = wide[(data[wide] <= 0xE3) & (data[wide + 1] == 0x80)]
        data[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = (
            SPACE
        )
        words, starts = hash_words(data, np.concatenate([offsets, wide, wide + 3]))

        word_offsets = np.searchsorted(starts, offsets)
        lengths = np.diff(word_offsets)
        row_offsets = np.append(0, np.cumsum(-(-lengths // STRIDE)))
        padding_before = np.repeat((row_offsets * STRIDE - word_offsets)[:-1], lengths)
        terms = np.full(row_offsets[-1] * STRIDE, _PADDING)
        terms[np.arange(len(words)) + padding_before] = words >> (64 - _TERM_BITS)
        return cls(words, word_offsets, terms.reshape(-1, STRIDE), row_offsets)

    def words_of(self, text_id: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.words[self.first_words[text_id] : self.first_words[text_id + 1]]

    def excerpt(self, text_id: int, start: int, end: int) -> HashedSegments:
        """Return words ``start`` to ``end`` of a text as a new text, expanded to row boundaries."""
        start_row = start // STRIDE
        end_row = -(-end // STRIDE)
        words = self.words_of(text_id)[start_row * STRIDE : end_row * STRIDE]
        terms = self.terms[
            self.first_rows[text_id] + start_row : self.first_rows[text_id] + end_row
        ]
        return HashedSegments(
            words, np.array([0, len(words)]), terms, np.array([0, len(terms)])
        )

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's text index and its word offset within that text."""
        text_ids = np.searchsorted(self.first_rows, rows, side="right") - 1
        return text_ids, (rows - self.first_rows[text_ids]) * STRIDE

    def passages(self, space: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start rows and unit-length embeddings of all passages, in bounded batches."""
        is_first = np.zeros(len(self.terms) + 1, bool)
        is_first[self.first_rows] = True
        for start in range(0, len(self.terms), _EMBED_BATCH_ROWS):
            sums = _row_sums(space, self.terms[start : start + _EMBED_BATCH_ROWS + 1])
            rows = np.arange(start, min(start + _EMBED_BATCH_ROWS, len(self.terms)))
            rows = rows[is_first[rows] | ~is_first[rows + 1]]
            # A single-row text is added to itself, which leaves its normalized vector unchanged.
            vectors = sums.take(rows - start, axis=0)
            vectors += sums.take(rows - start + ~is_first[rows + 1], axis=0)
            yield rows, _l2_normalize(vectors)


def fit_latent_space(
    docs: DataFrame, rank: int = 112, skip_components: int = 8, text: str = "text"
) -> np.ndarray:
    """Fit a ``rank``-dimensional embedding for each term, in two passes over the full corpus.

    The top ``skip_components`` singular vectors only capture language and word frequency, so they
    are dropped. Each embedding's norm is the term's IDF, so distinctive words dominate a passage's
    embedding. Dimensions beyond the rank of a small corpus are random.
    """
    texts = docs.select(text_or_empty(text).alias("text"))
    idf = _compute_idf(texts)
    gaussian = np.random.default_rng(0).standard_normal(
        (_PADDING + 1, rank + skip_components), np.float32
    )
    quantized_idf = np.ceil(idf / idf.max() * (127 // STRIDE))
    weighted_signs = np.copysign(quantized_idf[:, None], gaussian).astype(np.int8)
    projection_broadcast = docs.sparkSession.sparkContext.broadcast(weighted_signs)

    def accumulate_product(product: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in (
            batch["text"][part]
            for part in iter_batch_slices(batch["text"], _MULTIPLIED_BYTES)
        ):
            rows = np.vstack(
                [
                    HashedSegments.of(chunk[part]).terms
                    for part in iter_batch_slices(chunk)
                ]
            )
            for terms in np.split(
                rows, range(_MULTIPLIED_ROWS, len(rows), _MULTIPLIED_ROWS)
            ):
                accumulate_term_vectors(
                    product, terms, _row_sums(projection_broadcast.value, terms)
                )

    product = sum_batches(texts, accumulate_product, gaussian.shape, np.float32)
    product *= idf[:, None]
    projection_broadcast.destroy()
    signs = weighted_signs / np.append(idf[:-1], np.float32(1))[:, None]
    components = right_singular_vectors(product, signs)[:, skip_components:]
    # Unseen terms, and dimensions beyond the rank of the corpus, keep their random coordinates.
    space = gaussian[:, :rank]
    n_components = components.shape[1]
    is_seen = product.any(axis=1, keepdims=True)
    np.copyto(
        space[:, :n_components],
        _l2_normalize(components) * n_components**0.5,
        where=is_seen,
    )
    return _l2_normalize(space) * idf[:, None]


def get_idf_weights(space: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the inverse document frequency of each hashed word."""
    return np.linalg.norm(space[words >> (64 - _TERM_BITS)], axis=1)


def accumulate_term_vectors(
    product: np.ndarray, terms: np.ndarray, vectors: np.ndarray
) -> None:
    """Add ``vectors[i]`` to ``product[t]`` in place, for every term ``t`` in ``terms[i]``.

    Terms with the same frequency are summed in one step, which is far faster than a scatter-add.
    """
    flat_terms = terms.ravel().astype(np.uint16)
    rows = np.argsort(flat_terms, kind="stable") // STRIDE
    counts = np.bincount(flat_terms, None, 1)
    starts = np.cumsum(counts) - counts
    by_count = np.argsort(counts, kind="stable")
    for term_group in np.split(by_count, np.flatnonzero(np.diff(counts[by_count])) + 1):
        if count := counts[term_group[0]]:
            gathered = vectors.take(
                rows[starts[term_group] + np.arange(count)[:, None]], axis=0
            )
            product[term_group] += gathered.sum(
                axis=0, dtype=np.min_scalar_type(-128 * count)
            )


def right_singular_vectors(
    product: np.ndarray, random_matrix: np.ndarray
) -> np.ndarray:
    """Compute the leading right singular vectors of ``A``, as columns, from ``A'AG`` and ``G``.

    ``G'A'AG`` gives the ``W`` that makes ``Q = AGW`` orthonormal, and then ``A'Q = A'AGW``.
    """
    projected = product @ _whitening_matrix(random_matrix.T @ product)
    return projected @ _whitening_matrix(projected.T @ projected)


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh((gram + gram.T) / 2)
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[::-1]
    return eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices])


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_doc_freqs(doc_freqs: np.ndarray, batch: pa.RecordBatch) -> None:
        for part in iter_batch_slices(batch["text"]):
            terms = np.sort(HashedSegments.of(batch["text"][part]).terms, axis=1)
            np.add.at(doc_freqs, terms[np.diff(terms, prepend=-1) > 0], 1)
            doc_freqs[-1] += len(terms)

    *doc_freqs, _, n_rows = sum_batches(
        texts, count_doc_freqs, (_PADDING + 2,), np.int64
    )
    return np.append(np.log1p((1 + n_rows) / (1 + np.array(doc_freqs))), 0).astype(
        np.float32
    )


def _row_sums(vectors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    sums = np.empty((len(terms), vectors.shape[1]), vectors.dtype)
    for start in range(0, len(terms), _SUM_BATCH_ROWS):
        part = slice(start, start + _SUM_BATCH_ROWS)
        np.add.reduce(vectors.take(terms[part].T, axis=0), out=sums[part])
    return sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors * (1 / np.maximum(norms, 1e-30))[:, None]
