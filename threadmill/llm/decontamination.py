"""Detect verbatim and paraphrased benchmark items in training documents.

Every document passage is compared with every benchmark passage by cosine similarity in a latent
semantic space, and the text around a similar passage becomes a candidate. Paraphrasing the
distinctive words can produce any similarity, so candidates also come from filters on signals that
any leak must contain: an item's rare words, its answer or a quotation. Candidates are verified by
their common subsequence with the item and the presence of its answer. No text is shuffled.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.frames import map_broadcast_blocks, text_or_empty, exclude_keys
from threadmill.llm.item_index import EVIDENCE_COLUMN_TYPES, ItemIndex
from threadmill.llm.latent_space import HashedSegments, fit_latent_space
from threadmill.llm.leak_rules import BenchmarkBlock, LeakRules
from threadmill.llm.text_arrays import iter_batch_slices
from threadmill.llm.workers import map_batches

# Bytes of benchmark text searched for per scan. A task needs about twenty times this in memory.
BLOCK_BYTES = 2**23


class SkippedItemsWarning(UserWarning):
    """Warns that ``item_ids`` have no answer and are so short and generic any text may match."""

    def __init__(self, item_ids: list) -> None:
        super().__init__(
            f"{len(item_ids)} item(s) are too short to search, such as {item_ids[:5]}"
        )
        self.item_ids = item_ids


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    answer: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``key``, ``item_id`` and the best evidence for each document row and item found in it.

    ``found_by`` is ``cosine`` if the latent search found the leak, and ``clue`` if only a candidate
    filter did. ``benchmark`` must have ``item_id`` and ``text`` columns. If an item has no
    ``answer``, its last words are used instead. Unsearchable items are reported in a
    :class:`SkippedItemsWarning`. The corpus is scanned once per ``block_bytes`` of items, so set
    that as high as memory allows.

    Matching ignores case and punctuation. Null and empty texts on either side match nothing, and
    long texts are not truncated. Duplicate rows and null keys are reported like any other row.
    Overlap thresholds are inclusive, and other columns are ignored. An empty input returns no rows.
    """
    texts = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    answer_col = (text_or_empty(answer) if answer else F.lit("")).alias("answer")
    items = benchmark.select(
        "item_id", text_or_empty("text").alias("text"), answer_col
    ).distinct()
    fields = {
        "key": texts.dtypes[0][1],
        "item_id": items.dtypes[0][1],
        **EVIDENCE_COLUMN_TYPES,
    }
    latent_space = docs.sparkSession.sparkContext.broadcast(fit_latent_space(texts))

    def scan_corpus(block: Broadcast) -> DataFrame:
        is_searchable = BenchmarkBlock(
            block.value, latent_space.value, rules
        ).is_searchable
        if skipped_ids := block.value["item_id"].filter(~is_searchable).to_pylist():
            warnings.warn(SkippedItemsWarning(skipped_ids), stacklevel=4)

        def search_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(
                BenchmarkBlock(block.value, latent_space.value, rules),
                latent_space.value,
            )
            item_ids = block.value["item_id"].combine_chunks()
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_batch_slices(batch["text"])
            ):
                if leaks := index.leaks_in(HashedSegments.of(chunk["text"])):
                    doc_indices, item_indices, *evidence = map(pa.array, zip(*leaks))
                    id_arrays = [
                        chunk["key"].take(doc_indices),
                        item_ids.take(item_indices),
                    ]
                    yield pa.record_batch([*id_arrays, *evidence], list(fields))

        return map_batches(
            texts, search_batches, ", ".join(map(" ".join, fields.items()))
        )

    leaks = map_broadcast_blocks(items, block_bytes, scan_corpus)
    latent_space.destroy()
    return leaks.withColumnRenamed("key", key)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    answer: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds an item and return the rest unchanged."""
    row_key = F.concat_ws(
        ":", F.col(key).cast("string"), F.xxhash64(text).cast("string")
    )
    keyed_docs = docs.select(row_key.alias("row"), F.col(text).alias("text"))
    leaks = find_leaks(
        keyed_docs, benchmark, rules, answer, "row", block_bytes=block_bytes
    )
    return exclude_keys(docs, row_key, leaks.select("row"))
