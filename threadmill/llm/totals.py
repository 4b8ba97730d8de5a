"""Corpus statistics aggregated into one fixed-size array: counts, sketches and matrix products."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.workers import map_batches

_SCHEMA = "start bigint, cells binary"
_BLOCK_CELLS = 2**16
_FAN_IN = 128
_BYTES_PER_TASK = 2**27


def sum_batches(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Sum the batches of ``df`` into a zero-initialized array that ``accumulate`` updates in place.

    Each task allocates its own array, so small partitions are coalesced to about 128 MB of input
    per task. The arrays are split into blocks and summed by tree aggregation; only the final
    array is collected to the driver.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            accumulate(total, batch)
        for start in range(0, total.size, _BLOCK_CELLS):
            if (cells := total.ravel()[start : start + _BLOCK_CELLS]).any():
                yield pa.record_batch({"start": [start], "cells": [cells.tobytes()]})

    def sum_blocks(blocks: pa.Table) -> pa.Table:
        cells = sum(
            np.frombuffer(block.as_buffer(), dtype) for block in blocks["cells"]
        )
        return pa.table({"start": blocks["start"][:1], "cells": [cells.tobytes()]})

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_branches = max(
        parallelism,
        min(math.ceil(_estimate_input_bytes(df) / _BYTES_PER_TASK), _FAN_IN**3),
    )
    blocks = map_batches(df.coalesce(num_branches), sum_partition, _SCHEMA)
    while True:
        num_branches = math.ceil(num_branches / _FAN_IN)
        branches = blocks.withColumn(
            "branch", F.pmod(F.xxhash64("cells"), F.lit(num_branches))
        )
        blocks = branches.groupBy("start", "branch").applyInArrow(sum_blocks, _SCHEMA)
        if num_branches == 1:
            break

    total = np.zeros(shape, dtype)
    for start, cells in blocks.collect():
        total.ravel()[start : start + _BLOCK_CELLS] = np.frombuffer(cells, dtype)
    return total


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the source tables of ``df``. Spark treats unknown sizes as huge."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
