"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents longer than a sequence are split into pieces. Spark computes a histogram of piece lengths,
a packing plan is solved from it, and each piece is assigned to a slot by its row number among
pieces of the same length. When the lengths pack poorly, the pieces of the most underfilled
sequences are concatenated instead, and each is split at most once more.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.byte_bpe import BytePairEncoder, merge_ranks
from threadmill.llm.frames import (
    number_rows_within_group,
    materialize_and_maybe_broadcast,
    text_or_empty,
    unique_column_name,
)
from threadmill.llm.packing_plan import Layout, unpack_underfilled_windows, plan_windows
from threadmill.llm.text_arrays import iter_batch_slices
from threadmill.llm.workers import map_batches
from threadmill.scratch import materialize, materialize_with_metric

_ENCODE_BATCH_BYTES = 2**22


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode each full text, append ``end_id``, and split the ids every ``window`` tokens.

    Returns ``key``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers); other columns are ignored. A null or empty text produces one piece containing
    ``end_id``. Rows with a null or duplicate key are encoded like any other.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        (definition, merge_ranks(definition))
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(*tokenizer.value)
        end_token = np.array([end_id], np.uint32)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], _ENCODE_BATCH_BYTES):
                pieces = []
                for row, tokens in enumerate(
                    encoder.encode(batch["text"][batch_slice]), batch_slice.start
                ):
                    ids = np.concatenate([tokens, end_token], dtype="<u4")
                    for start in range(0, len(ids), window):
                        piece = ids[start : start + window]
                        pieces.append(
                            (row, start, len(piece), len(ids), piece.tobytes())
                        )
                rows, *fields = map(pa.array, zip(*pieces))
                names = ["key", "start", "length", "doc_tokens", "ids"]
                yield pa.record_batch([batch["key"].take(rows), *fields], names)

    texts = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    key_type = texts.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    return map_batches(texts, tokenize_batches, schema).withColumnRenamed("key", key)


def pack_pieces(
    pieces: DataFrame,
    window: int = 2048,
    depth: int = 3,
    min_fill: float = 0.99,
    key: str = "doc_id",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    ``pieces`` requires ``key``, ``start`` and a ``length`` from 1 to ``window``; any other length,
    including null, raises an error. Ids and offsets are contiguous from 0 and do not depend on
    partitioning. Duplicate pieces are packed separately, and empty input returns no rows.

    If packing whole pieces would give a fill ratio below ``min_fill``, some are split in two. Each
    fragment is a row with its own ``start``, ``length`` and, if that binary column exists, ``ids``.
    """
    df = pieces.drop("sequence_id", "offset")
    hash_col, row_number_col, slot_col = (
        unique_column_name(df, prefix) for prefix in ("content", "number", "slot")
    )
    hashed = materialize(df.withColumn(hash_col, F.xxhash64(F.to_json(F.struct("*")))))

    histogram = np.zeros(window + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, window), F.col("length"))
    for length, count in hashed.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces do not have a length from 1 to {window}")
        histogram[length] = count
    plan = unpack_underfilled_windows(plan_windows(histogram, depth), window, min_fill)
    slots = _build_slot_table(hashed.sparkSession, *plan)

    numbered = number_rows_within_group(
        hashed, "length", [key, "start", hash_col], row_number_col
    )
    slot = F.col(slot_col)
    index_in_slot = F.col(row_number_col) - F.col(slot_col)["first_piece"]
    join_condition = (
        (F.col("length") == slot["length"])
        & (index_in_slot >= 0)
        & (index_in_slot < slot["pieces"])
    )
    position_columns = {
        "sequence_id": slot["first_sequence"]
        + F.call_function("div", index_in_slot, slot["per_sequence"]),
        "offset": slot["offset"]
        + index_in_slot % slot["per_sequence"] * F.col("length"),
    }
    # Every layout exhausts a length or a combination, so the window bounds the broadcast size.
    packed = numbered.join(
        F.broadcast(slots.select(F.struct("*").alias(slot_col))), join_condition
    )
    return _split_at_window_boundaries(
        packed.withColumns(position_columns).drop(hash_col, row_number_col, slot_col),
        window,
    )


def build_checksummed_layout(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    key: str = "doc_id",
) -> DataFrame:
    """Return the packed pieces of ``docs``, with an ``ids_crc32`` checksum instead of token ids.

    Token ids are larger than the text, so they are not materialized or shuffled for packing.
    Instead, the few documents with a piece that the plan splits are re-encoded.
    """
    checksum = F.crc32("ids")
    original_piece = F.struct(
        F.col(key).alias("key"), "start", "length", checksum.alias("crc")
    )

    def tokenize_with_checksum(df: DataFrame) -> DataFrame:
        return tokenize_pieces(df, tokenizer_file, end_id, window, key).withColumn(
            "whole", original_piece
        )

    is_split = F.col("length") < F.col("whole.length")
    packed = pack_pieces(tokenize_with_checksum(docs).drop("ids"), window, key=key)
    packed, fragment_count = materialize_with_metric(packed, F.count_if(is_split))
    layout = packed.where(~is_split).withColumn("ids_crc32", F.col("whole.crc"))
    if fragment_count:
        split_doc_keys = materialize_and_maybe_broadcast(
            packed.where(is_split).select(key).distinct().toDF("owner")
        )
        retokenized = tokenize_with_checksum(
            docs.join(
                split_doc_keys,
                docs[key].eqNullSafe(split_doc_keys["owner"]),
                "left_semi",
            )
        )
        fragments = packed.where(is_split).join(
            retokenized.select("whole", "ids").distinct(), "whole"
        )
        sliced = fragments.withColumn(
            "ids", _slice_token_ids(F.col("start") - F.col("whole.start"))
        )
        layout = layout.unionByName(
            sliced.withColumn("ids_crc32", checksum).drop("ids")
        )
    return layout.drop("whole")


def assemble_sequences(packed: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens`` and piece ``offsets``.

    The ids are padded to ``window`` unless the token count is already a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padded = F.rpad(
        concatenated,
        (4 * padded_length).cast("int"),
        F.lit(pad_id.to_bytes(4, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _split_at_window_boundaries(packed: DataFrame, window: int) -> DataFrame:
    """Carry overflowing offsets into later sequences, and split pieces that cross a boundary."""
    split_offset = F.col(split_offset_col := unique_column_name(packed, "skipped"))
    capacity = window - F.col("offset") % window
    split_offsets = F.when(
        F.col("length") > capacity, F.array(F.lit(0), capacity)
    ).otherwise(F.array(F.lit(0)))
    position = F.col("offset") + split_offset
    fragments = packed.withColumn(
        split_offset_col, F.explode(split_offsets)
    ).withColumns(
        {
            "start": F.col("start") + split_offset,
            "length": F.least(
                F.col("length") - split_offset, window - position % window
            ),
            "sequence_id": F.col("sequence_id")
            + F.call_function("div", position, F.lit(window)),
            "offset": position % window,
        }
    )
    has_ids = ("ids", "binary") in packed.dtypes
    return (
        fragments.withColumn("ids", _slice_token_ids(split_offset))
        if has_ids
        else fragments
    ).drop(split_offset_col)


def _slice_token_ids(token_offset: Column) -> Column:
    return F.substr(
        "ids", (4 * token_offset + 1).cast("int"), (4 * F.col("length")).cast("int")
    )


def _build_slot_table(
    spark: SparkSession, layouts: list[Layout], unpacked: Counter[int]
) -> DataFrame:
    """Build a table mapping piece ranges to sequence positions, with one row per layout and length.

    The ``unpacked`` pieces come last and are treated as a single sequence of unbounded length.
    """
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for lengths, window_count in [*layouts, (unpacked, 1)]:
        offset = 0
        for length, count in lengths.items():
            slots.append(
                (
                    length,
                    assigned_counts[length],
                    window_count * count,
                    count,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += window_count * count
            offset += length * count
        sequence_id += window_count
    names = [
        "length",
        "first_piece",
        "pieces",
        "per_sequence",
        "first_sequence",
        "offset",
    ]
    columns = np.array(slots, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names))
