"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Rows are hash-partitioned by id into shards of bounded size, so clustered vectors cannot cause
skew. Query blocks are broadcast to the shards, and the per-shard results are merged. The index is
never shuffled or copied.

The index is a table of flat arrays with one row per shard: the nodes' ``vectors``, the ``ids`` that
share each vector and their offsets, and the ``neighbours`` on all layers with the ``layer_sizes``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.llm import hnsw
from threadmill.llm.frames import map_broadcast_blocks
from threadmill.llm.workers import map_batches
from threadmill.scratch import materialize

_ARRAY_DTYPES = {
    "vectors": np.float64,
    "ids": np.int64,
    "first_ids": np.int32,
    "layer_sizes": np.int32,
    "neighbours": np.int32,
}
_MIN_SHARDS = 8


def build_index(
    df: DataFrame,
    degree: int = 16,
    beam: int = 48,
    shard_bytes: int = 2**26,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Index every row that has an integer ``key`` and a valid vector; other columns are ignored.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are skipped.
    Identical vectors in a shard share one node, duplicate rows are indexed once, and empty input
    produces no shards. Each shard uses about ``shard_bytes``; the default fits 100,000 vectors of
    64 dimensions.
    """

    def build_shard(shard_key: tuple[pa.Scalar, ...], shard_rows: pa.Table) -> pa.Table:
        unique_vectors, inverse = np.unique(
            _to_scaled_matrix(shard_rows["vector"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        nodes, ids = np.unique(
            [np.argsort(permutation)[inverse], shard_rows["id"].to_numpy()], axis=1
        )
        layers = hnsw.build_layers(
            _l2_normalize(unique_vectors[permutation]),
            degree,
            beam,
            shard_key[1].as_py(),
        )
        id_offsets = np.searchsorted(nodes, np.arange(len(unique_vectors) + 1))
        arrays = (
            unique_vectors[permutation],
            ids,
            id_offsets,
            list(map(len, layers)),
            np.vstack(layers),
        )
        serialized = (
            [np.asarray(array, dtype).tobytes()]
            for array, dtype in zip(arrays, _ARRAY_DTYPES.values())
        )
        return pa.table(
            [pa.repeat(shard_key[0], 1), *serialized], ["dimension", *_ARRAY_DTYPES]
        )

    estimated_bytes = (
        df.agg(F.sum(8 * (F.array_size(vector) + degree + 2))).first()[0] or 0
    )
    shard_count = max(_MIN_SHARDS, math.ceil(estimated_bytes / shard_bytes))
    shard_id = F.pmod(F.xxhash64("id"), F.lit(shard_count)).cast("int")
    sharded = _filter_valid_vectors(df, key, vector).withColumn("shard", shard_id)
    shards = sharded.repartitionById(shard_count, "shard").groupBy("dimension", "shard")
    schema = ", ".join(["dimension int", *(f"{name} binary" for name in _ARRAY_DTYPES)])
    return materialize(shards.applyInArrow(build_shard, schema))


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    count: int = 5,
    beam: int | None = None,
    block_bytes: int = 2**26,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``key`` and ``score`` for each query's top ``count`` matches.

    A query never matches its own id or a vector of a different dimension. The score is the cosine
    similarity of the original vectors in double precision, and ties go to the smaller id. Queries
    with an invalid key or vector are skipped, duplicate queries are searched once, and an empty
    index returns no rows. The ``beam`` width defaults to twice the square root of the shard's node
    count.
    """

    def search_block(block: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (
                batch[row : row + 1] for batch in batches for row in range(len(batch))
            ):
                shard_queries = block.value.filter(
                    pc.field("dimension") == shard["dimension"][0]
                )
                yield from _search_shard(shard, shard_queries, count, beam)

        candidates = map_batches(
            index, search_partition, "query_id bigint, id bigint, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        ranked = candidates.where(F.col("id") != F.col("query_id")).withColumn(
            "rank", rank
        )
        return ranked.where(F.col("rank") <= count)

    nearest = map_broadcast_blocks(
        _filter_valid_vectors(queries, key, vector).distinct(),
        block_bytes,
        search_block,
    )
    return nearest.select("query_id", "rank", F.col("id").alias(key), "score")


def _search_shard(
    shard: pa.RecordBatch, queries: pa.Table, count: int, beam: int | None
) -> Iterator[pa.RecordBatch]:
    flat_vectors, ids, id_offsets, layer_sizes, neighbours = (
        np.frombuffer(shard[name][0].as_buffer(), dtype)
        for name, dtype in _ARRAY_DTYPES.items()
    )
    vectors = flat_vectors.reshape(layer_sizes[0], -1)
    beam_width = beam or max(64, 2 * math.isqrt(layer_sizes[0]))
    unit_vectors = _l2_normalize(vectors)
    layers = np.split(neighbours.reshape(sum(layer_sizes), -1), layer_sizes.cumsum())
    for batch in filter(len, queries.combine_chunks().to_batches(hnsw.BATCH_SIZE)):
        query_vectors = _to_scaled_matrix(batch["vector"])
        results = {"query_id": [], "id": [], "score": []}
        beams = hnsw.search(
            unit_vectors,
            layers[:-1],
            _l2_normalize(query_vectors),
            max(beam_width, count + 1),
        )
        for query_id, query_vector, candidates in zip(
            batch["id"].to_pylist(), query_vectors, beams
        ):
            candidates = candidates[candidates != hnsw.NO_NODE]
            scores = _cosine_similarities(vectors[candidates], query_vector)
            # Keep one extra result to allow for a self-match, plus all ties at the cutoff.
            for i in np.flatnonzero(scores >= np.sort(scores)[-count - 1 :][0]):
                matched_ids = ids[
                    id_offsets[candidates[i]] : id_offsets[candidates[i] + 1]
                ][: count + 1]
                results["query_id"] += [query_id] * len(matched_ids)
                results["id"] += matched_ids.tolist()
                results["score"] += [scores[i]] * len(matched_ids)
        yield pa.record_batch(results)


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    typed = df.select(
        F.col(key).cast("bigint").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid_vector = is_finite & F.exists("vector", lambda value: value != 0)
    valid_rows = typed.where(F.col("id").isNotNull() & is_valid_vector)
    return valid_rows.withColumn("dimension", F.size("vector"))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as rows, scaled by powers of two so squares neither overflow nor underflow."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarities(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    norm_products = np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt(
        (query * query).sum()
    )
    return (vectors * query).sum(axis=1) / norm_products
