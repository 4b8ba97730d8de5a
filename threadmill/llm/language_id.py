"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in a single pass. The model is a log-probability matrix whose
size is independent of the corpus size. It is broadcast, so scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.frames import text_or_empty, unique_column_name, with_struct_fields
from threadmill.llm.text_arrays import SPACE
from threadmill.llm.totals import sum_batches
from threadmill.llm.workers import limit_arrow_batch_size

UNDETERMINED = "und"

_FIELDS = ["lang_pred", "score", "fit"]
_NGRAM_ORDERS = 4
_BUCKET_BITS = 17
# An extra bucket collects the n-grams that run past the end of a text.
_PADDING_BUCKET = 2**_BUCKET_BITS
_BATCH_CHARS = 2**15
_MIN_SPAN = 1.0
_GOLDEN_RATIO = 0x9E3779B1
_LETTER_BYTE_TABLE = bytes(
    b if b > 0x7F or chr(b).isalpha() else SPACE for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted languages, their log-priors, and one row of n-gram log-probabilities per language.

    ``typical`` is each language's expected mean log-probability on held-out text in that language.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    typical: np.ndarray


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model on the full text of every labelled row that contains at least one letter.

    Duplicate rows are counted each time. If no row qualifies, the model has no languages. Raises
    ``ValueError`` for more than ``max_languages`` labels, to cap the model size (0.5 MiB each).
    """
    examples = labelled.select(
        F.col(label).cast("string").alias("label"), text_or_empty(text).alias("text")
    ).dropna()
    labels = examples.select("label").distinct().limit(max_languages + 1)
    languages = sorted(row.label for row in labels.collect())
    if len(languages) > max_languages:
        raise ValueError(f"{label} has more than {max_languages} distinct values")

    def count_ngrams(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        labels = batch["label"].to_numpy(zero_copy_only=False)
        for language in set(labels):
            language_counts = counts[languages.index(language)]
            texts = batch["text"].filter(labels == language)
            has_letters = np.zeros(len(texts), bool)
            for text_ids, _, buckets in _iter_ngram_batches(texts):
                np.add.at(language_counts, buckets.ravel(), 1)
                has_letters[text_ids] = True
            language_counts[-1] += has_letters.sum()

    counts = sum_batches(
        examples, count_ngrams, (len(languages), _PADDING_BUCKET + 2), np.int64
    )
    observed = np.flatnonzero(counts[:, -1])
    doc_counts = counts[observed, -1]
    ngram_counts = counts[observed, :_PADDING_BUCKET]
    totals = (ngram_counts + smoothing).sum(axis=1, keepdims=True)
    smoothed = np.log((ngram_counts + smoothing) / totals)
    log_probabilities = np.zeros((len(observed), _PADDING_BUCKET + 1), np.float32)
    # N-grams unseen in every language carry no signal; smoothing alone would favour rare languages.
    log_probabilities[:, :-1] = np.where(
        ngram_counts.any(axis=0), smoothed, smoothed.min(initial=0)
    )
    # Leave-one-out counts estimate held-out log-probabilities from the training data.
    leave_one_out = np.log((np.maximum(ngram_counts - 1, 0) + smoothing) / totals)
    typical = (ngram_counts * leave_one_out).sum(axis=1) / ngram_counts.sum(axis=1)
    names = [languages[row] for row in observed]
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(names, log_priors, log_probabilities, typical)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or overwrite ``lang_pred`` and its posterior probability ``score``.

    Each row is scored independently on its full text. The result is ``und`` with a score of 0 if
    the text is null, the text has no letters, or the model has no languages. Ties go to the first
    language in sorted order.
    """
    return with_struct_fields(
        docs, _predict_language(docs, model, text).dropFields("fit")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    min_fit: float = 0.65,
    text: str = "text",
) -> DataFrame:
    """Filter to rows in one of ``languages`` (default: any) that score at least ``min_score``.

    The score only compares the known languages, and is near 1 for any long text. The *fit* measures
    how well the predicted language matches: it is the text's mean log-probability, scaled from 0
    for random n-grams to 1 for typical text in that language. Unknown scripts, encoded data and
    gibberish fall below ``min_fit``. Null texts, empty texts and texts without letters are also
    dropped. The remaining rows are returned unchanged.
    """
    pred_col = unique_column_name(docs, "prediction")
    allowed_languages = list(model.languages if languages is None else languages)
    language, score, fit = (F.col(pred_col)[field] for field in _FIELDS)
    is_accepted = (
        language.isin(allowed_languages) & (score >= min_score) & (fit >= min_fit)
    )
    return (
        docs.withColumn(pred_col, _predict_language(docs, model, text))
        .where(is_accepted)
        .drop(pred_col)
    )


def _predict_language(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    if not model.languages:
        return F.struct(
            *(F.lit(v).alias(n) for n, v in zip(_FIELDS, (UNDETERMINED, 0.0, 0.0)))
        )
    limit_arrow_batch_size(docs.sparkSession)
    log_probs_broadcast = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    names = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    random_baseline = model.log_probabilities[:, :-1].mean(axis=1, dtype=float)
    # Clamp the fit scale, since a language trained on a few words scores barely above noise.
    spans = np.maximum(model.typical - random_baseline, _MIN_SPAN)
    typical = model.typical

    @F.arrow_udf("lang_pred string, score double, fit double")
    def predict(texts: pa.Array) -> pa.Array:
        log_likelihoods = np.zeros((len(log_priors), len(texts)))
        lengths = np.zeros(len(texts))
        for text_ids, starts, buckets in _iter_ngram_batches(texts):
            np.add.at(
                lengths,
                text_ids,
                np.diff(starts, append=buckets.shape[1]) - _NGRAM_ORDERS + 1,
            )
            for total, log_probs in zip(log_likelihoods, log_probs_broadcast.value):
                by_position = log_probs.take(buckets).sum(axis=0)
                np.add.at(
                    total,
                    text_ids,
                    np.add.reduceat(by_position, starts, dtype=np.float64),
                )
        # Each character appears in n-grams of every order, so scale down to avoid overcounting it.
        logits = log_likelihoods.T / _NGRAM_ORDERS + log_priors
        scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        best = logits.argmax(axis=1)
        has_letters = lengths > 0
        means = log_likelihoods[best, np.arange(len(texts))] / np.maximum(
            _NGRAM_ORDERS * lengths, 1
        )
        fits = 1 - (typical[best] - means) / spans[best]
        predictions = pa.array(names).take(np.where(has_letters, best, len(log_priors)))
        columns = [predictions, scores * has_letters, fits * has_letters]
        return pa.StructArray.from_arrays(columns, _FIELDS)

    return predict(text_or_empty(text))


def _iter_ngram_batches(
    texts: pa.Array,
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield hashed n-grams as sparse matrices of bounded size, skipping texts without letters.

    Each matrix has one row per text chunk. It is a tuple of each chunk's source text index, each
    chunk's start offset, and the hash buckets for every n-gram order and position.
    """
    text_ids, chunks, size = [], [], 0
    for text_id, value in enumerate(texts):
        if not any(map(str.isalpha, text := value.as_py())):
            continue
        words = text.lower().encode().translate(_LETTER_BYTE_TABLE).split()
        padded = b" ".join([b"", *words, *[b""] * (_NGRAM_ORDERS - 1)]).decode()
        for start in range(0, len(padded) - _NGRAM_ORDERS + 1, _BATCH_CHARS):
            text_ids.append(text_id)
            chunks.append(padded[start : start + _BATCH_CHARS + _NGRAM_ORDERS - 1])
            if (size := size + len(chunks[-1])) >= _BATCH_CHARS:
                yield text_ids, *_hash_ngrams(chunks)
                text_ids, chunks, size = [], [], 0
    if text_ids:
        yield text_ids, *_hash_ngrams(chunks)


def _hash_ngrams(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.cumsum([0, *map(len, chunks)])
    code_points = np.frombuffer(
        "".join([*chunks, " " * _NGRAM_ORDERS]).encode("utf-32-le"), "<u4"
    )
    buckets = np.empty((_NGRAM_ORDERS, offsets[-1]), np.intp)
    hashes = np.zeros(offsets[-1], np.uint32)
    for order in range(_NGRAM_ORDERS):
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[order:][: offsets[-1]]
        ) * _GOLDEN_RATIO
        buckets[order] = hashes >> (32 - _BUCKET_BITS)
    buckets[:, offsets[1:, None] - np.arange(1, _NGRAM_ORDERS)] = _PADDING_BUCKET
    return offsets[:-1], buckets
