"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. The first pass estimates shingle counts with a sketch and groups them into frequency levels.
2. The second computes each document's fingerprint, bitmap and prefix signatures (``shingles``).
   Documents with identical shingle sets are deduplicated to one representative.
3. Documents that share a signature and pass the size, position and bitmap filters become
   candidate pairs. Only their texts are shuffled to compute the exact shingle overlap.

The filters produce no false negatives, and no bucket is truncated or collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.graph.components import connected_components, label_groups_by_min_node
from threadmill.graph.network import add_reverse_edges
from threadmill.llm.frames import (
    skew_safe_join,
    broadcast_if_small,
    text_or_empty,
    unique_column_name,
)
from threadmill.llm.shingles import (
    SKETCH_BITS,
    fold_bitmap,
    parity_bitmap,
    shingle_sets,
    compute_signatures,
)
from threadmill.llm.text_arrays import iter_batch_slices
from threadmill.llm.totals import sum_batches
from threadmill.llm.workers import map_batches
from threadmill.operators.skew import HOT_KEY_ROWS, HotKeys, hot_keys, lookup_join
from threadmill.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    release,
)

_COUNTERS = 2**22
_TILE_ROWS = 1024
_COPY_SALTS = 512
_DESCRIBED_BYTES = 2**22
_PAIR_BYTES = 16
_SKETCH_WORDS = SKETCH_BITS // 64
_SET_SCHEMA = (
    "id bigint, size bigint, fingerprint binary, bitmap binary, sketch array<bigint>, "
    "signature array<bigint>, reach array<int>"
)


class JaccardJoin:
    """Match documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than ``width`` words
    is a single shingle; a null or blank text has no shingles and never matches. The threshold is
    inclusive. ``key`` is an integer column: rows with the same key count as one document that can
    match on any of its texts, and rows with a null key never match. Other columns are ignored.
    Shingles are compared by 64-bit hash. Long texts are not truncated, and empty input produces
    empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        key: str = "doc_id",
        text: str = "text",
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._width, self._key = width, key
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._texts = docs.select(
            F.col(key).cast("bigint").alias("id"), text_or_empty(text).alias("text")
        )
        self._sets = materialize(self._describe(self._frequency_levels()))
        self._copies = materialize(self._find_copies())

    def copies(self) -> DataFrame:
        """Map each duplicate to its ``representative``, the smallest key with the same shingles."""
        return self._copies.select(
            F.col("id").alias(self._key), "representative"
        ).distinct()

    def links(self) -> DataFrame:
        """Return all matching representative pairs: ``source``, ``target``, ``common``, ``union``."""
        postings, hot = self._shared_postings()
        labelled_sketches = self._sketches().withColumn("label", F.col("id"))
        links = self._verify(
            *self._pairs_across_labels(postings, hot, labelled_sketches)
        )
        release(postings)
        return links

    def components(self) -> DataFrame:
        """Return each row's key, ``n_shingles`` and ``component_id`` (its component's smallest key).

        Documents are first compared with one hub document in each of their buckets. This connects
        large clusters of near-duplicates in linear time, leaving only pairs from different
        connected components to be checked.
        """
        postings, hot = self._shared_postings()
        hub_components = materialize(
            _find_components(self._verify(*self._pairs_with_hubs(postings, hot)))
        )
        labelled_sketches = self._sketches().join(
            hub_components.withColumnRenamed("node", "id"), "id", "left"
        )
        labelled_sketches = labelled_sketches.withColumn(
            "label", F.coalesce("label", "id")
        )
        cross_component_links = self._verify(
            *self._pairs_across_labels(postings, hot, labelled_sketches)
        )
        duplicates = self._copies.select("id", "representative")
        edges = (
            cross_component_links.select("source", "target")
            .union(hub_components)
            .union(duplicates)
        )
        component_labels = label_groups_by_min_node(
            _find_components(edges), "smallest"
        ).withColumnRenamed("node", "id")
        release(postings)
        set_sizes = self._sets.select("id", "size")
        return lookup_join(
            set_sizes, component_labels, "id", hot={}, spread_by="size", how="left"
        ).select(
            F.col("id").alias(self._key),
            F.col("size").alias("n_shingles"),
            F.coalesce("smallest", "id").alias("component_id"),
        )

    def close(self) -> None:
        """Release the materialized sets. Results that have not been computed become unreadable."""
        release(self._sets, self._copies)

    def _frequency_levels(self) -> np.ndarray:
        """Return a log2 frequency level per sketch counter, with 0 for counts within the noise."""
        width = self._width

        def count_shingles(counters: np.ndarray, batch: pa.RecordBatch) -> None:
            for batch_slice in iter_batch_slices(batch["text"]):
                shingles = np.concatenate(
                    [*shingle_sets(batch["text"][batch_slice], width)]
                )
                np.add.at(counters, _counter_indices(shingles), np.float32(1))

        counts = sum_batches(
            self._texts.select("text"), count_shingles, (_COUNTERS,), np.float32
        )
        noise = np.median(counts)
        excess = np.maximum(counts - noise, 0) / (4 * np.sqrt(noise) + 4)
        return np.log2(1 + excess).astype(np.uint8)

    def _describe(self, frequency_levels: np.ndarray) -> DataFrame:
        broadcast_levels = self._texts.sparkSession.sparkContext.broadcast(
            frequency_levels
        )
        width, threshold = self._width, self._threshold

        def compute_set_features(shingles: np.ndarray) -> tuple:
            signatures, overlap_bounds = compute_signatures(
                shingles, broadcast_levels.value[_counter_indices(shingles)], threshold
            )
            bitmap = parity_bitmap(shingles)
            sketch = fold_bitmap(bitmap, _SKETCH_WORDS).view(np.int64)
            size_and_fingerprint = (len(shingles), xxhash.xxh3_128_digest(shingles))
            return (
                *size_and_fingerprint,
                bitmap.tobytes(),
                sketch,
                signatures.view(np.int64),
                overlap_bounds,
            )

        def compute_batch_features(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            column_names = [field.split()[0] for field in _SET_SCHEMA.split(", ")]
            for batch in batches:
                for batch_slice in iter_batch_slices(batch["text"], _DESCRIBED_BYTES):
                    columns = zip(
                        *map(
                            compute_set_features,
                            shingle_sets(batch["text"][batch_slice], width),
                        )
                    )
                    yield pa.record_batch(
                        [batch["id"][batch_slice], *map(pa.array, columns)],
                        column_names,
                    )

        return map_batches(self._texts, compute_batch_features, _SET_SCHEMA)

    def _linkable(self) -> DataFrame:
        return self._sets.where(F.col("id").isNotNull() & (F.col("size") > 0))

    def _find_copies(self) -> DataFrame:
        salt = F.pmod(F.xxhash64("id"), F.lit(_COPY_SALTS)).alias("salt")
        salted_df = self._linkable().select("id", "fingerprint", salt)
        min_id = F.min(F.min("id")).over(Window.partitionBy("fingerprint"))
        representatives = salted_df.groupBy("fingerprint", "salt").agg(
            min_id.alias("representative")
        )
        members = salted_df.join(representatives, ["fingerprint", "salt"]).drop("salt")
        return members.where(F.col("id") != F.col("representative"))

    def _sketches(self) -> DataFrame:
        return self._linkable().select("id", "size", "sketch").distinct()

    def _shared_postings(self) -> tuple[DataFrame, HotKeys]:
        """Return the postings of buckets that could contain a match, and the hot signatures.

        A posting has a representative's ``id`` and ``size``, a ``signature`` and its ``reach``
        (an upper bound on the overlap).
        """
        deduplicated_sets = self._linkable().join(
            self._copies, ["id", "fingerprint"], "left_anti"
        )
        representatives = materialize(
            deduplicated_sets.select("id", "size", "signature", "reach")
        )
        entries = F.inline(F.arrays_zip("signature", "reach"))
        postings = representatives.select("id", "size", entries)
        bucket_stats = postings.groupBy("signature").agg(
            F.count("*").alias("count"),
            # A bucket can only yield a match if one of its sets could be the smaller of the pair.
            F.bool_or(self._suffices(F.col("reach"), 2 * F.col("size"))).alias(
                "is_indexed"
            ),
        )
        buckets, max_bucket_size = materialize_with_metric(
            bucket_stats.where("count > 1 AND is_indexed").drop("is_indexed"),
            F.max("count"),
        )
        hot = (
            hot_keys(postings, "signature")
            if (max_bucket_size or 0) >= HOT_KEY_ROWS
            else {}
        )
        shared_postings = materialize(
            _with_bucket(postings, buckets.drop("count"), hot)
        )
        release(representatives, buckets)
        return shared_postings, hot

    def _pairs_with_hubs(
        self, postings: DataFrame, hot: HotKeys
    ) -> tuple[DataFrame, int]:
        """Pair each posting with its bucket's hub, the set with the highest ``reach / size``."""
        centrality = F.struct(F.col("reach") / F.col("size"), "id", "size", "reach")
        hubs = postings.groupBy("signature").agg(F.max(centrality).alias("other"))
        return self._possible_pairs(_with_bucket(postings, hubs, hot))

    def _pairs_across_labels(
        self, shared_postings: DataFrame, hot: HotKeys, labelled_sketches: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return the candidate pairs that share a bucket but differ in label, and their count.

        At least one side of each pair has a different label from the hub, so only those postings
        probe the bucket. Each bucket is split into tiles of bounded size.
        """
        postings = materialize(shared_postings.join(labelled_sketches, ["id", "size"]))
        buckets = postings.groupBy("signature").agg(
            F.max(F.struct(F.col("reach") / F.col("size"), "label"))["label"].alias(
                "hub_label"
            ),
            F.ceil(F.count("*") / _TILE_ROWS).alias("tiles"),
            (F.min("label") < F.max("label")).alias("is_mixed"),
        )
        members = materialize(_with_bucket(postings, buckets.where("is_mixed"), hot))
        tiles = members.select(
            "signature",
            F.pmod(F.xxhash64("id"), "tiles").alias("tile"),
            F.struct("id", "size", "reach", "label", "sketch").alias("other"),
        )
        probes = members.where(F.col("label") != F.col("hub_label")).withColumn(
            "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        )
        differing_bits = (
            F.bit_count(F.col("sketch")[word].bitwiseXOR(F.col("other.sketch")[word]))
            for word in range(_SKETCH_WORDS)
        )
        total_size = F.col("size") + F.col("other.size")
        other_label = F.col("other.label")
        joined_postings = probes.join(tiles, ["signature", "tile"]).where(
            ((other_label == F.col("hub_label")) | (other_label < F.col("label")))
            & self._suffices((total_size - reduce(add, differing_bits)) / 2, total_size)
        )
        pairs_and_count = self._possible_pairs(joined_postings)
        release(postings, members)
        return pairs_and_count

    def _possible_pairs(self, joined_postings: DataFrame) -> tuple[DataFrame, int]:
        max_overlap = F.least("reach", "other.reach")
        total_size = F.col("size") + F.col("other.size")
        pairs = joined_postings.where(self._suffices(max_overlap, total_size)).select(
            F.least("id", "other.id").alias("source"),
            F.greatest("id", "other.id").alias("target"),
        )
        return materialize_with_count(
            pairs.where(F.col("source") != F.col("target")).distinct()
        )

    def _verify(self, pairs: DataFrame, count: int) -> DataFrame:
        """Filter the materialized candidate ``pairs`` by bitmap, then by exact shingle overlap."""
        width = self._width

        @F.arrow_udf("bigint")
        def hamming_distance(first: pa.Array, second: pa.Array) -> pa.Array:
            distances = map(_bitmap_distance, first.to_pylist(), second.to_pylist())
            return pa.array(distances, pa.int64())

        def compute_overlaps(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch["first"].field("text"), batch["second"].field("text")
                sets = (shingle_sets(side, width) for side in texts)
                counts = [
                    (np.intersect1d(a, b, True).size, a.size + b.size)
                    for a, b in zip(*sets)
                ]
                common, total_sizes = np.array(counts, np.int64).reshape(-1, 2).T
                endpoints = {
                    endpoint: batch[endpoint] for endpoint in ("source", "target")
                }
                yield pa.record_batch(
                    {**endpoints, "common": common, "union": total_sizes - common}
                )

        total_size = F.col("first.size") + F.col("second.size")
        max_overlap = (
            total_size - hamming_distance("first.bitmap", "second.bitmap")
        ) / 2
        hot_ids = hot_keys(_explode_endpoints(pairs), "id", count)
        candidates, candidate_count = materialize_with_count(
            _join_endpoint_values(
                pairs, count, hot_ids, self._linkable().select("id", "size", "bitmap")
            )
            .where(self._suffices(max_overlap, total_size))
            .select("source", "target")
        )
        release(pairs)
        overlaps = _join_endpoint_values(
            candidates, candidate_count, hot_ids, self._texts
        ).mapInArrow(
            compute_overlaps,
            "source bigint, target bigint, common bigint, union bigint",
        )
        return overlaps.where(
            self._suffices(F.col("common"), F.col("common") + F.col("union"))
        )

    def _suffices(self, common: Column, total_size: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            common * F.lit(numerator + denominator).cast("bigint")
            >= total_size * numerator
        )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest key in each near-duplicate cluster, with all its columns.

    Rows sharing that key are deduplicated to one. Rows with a null key or no words never match.
    """
    jaccard_join = JaccardJoin(docs, width, threshold, key, text)
    status_col = unique_column_name(docs, "fate")
    flagged_keys, repeated_key_count = materialize_with_metric(
        jaccard_join.components()
        .groupBy(key)
        .agg(
            F.when(F.min("component_id") < F.col(key), "duplicate")
            .when(F.count("*") > 1, "repeated")
            .alias(status_col)
        )
        .dropna(),
        F.count_if(F.col(status_col) == "repeated"),
    )
    jaccard_join.close()
    docs_with_status = skew_safe_join(
        docs, flagged_keys, key, spread_by=text, how="left"
    )
    deduplicated_df = docs_with_status.where(F.col(status_col).isNull())
    if repeated_key_count:
        first_row = F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias(status_col)
        first_row_per_key = (
            docs_with_status.where(F.col(status_col) == "repeated")
            .groupBy(key)
            .agg(first_row)
        )
        deduplicated_df = deduplicated_df.unionByName(
            first_row_per_key.select(f"{status_col}.*")
        )
    return deduplicated_df.select(
        *(f"`{name.replace('`', '``')}`" for name in docs.columns)
    )


def _counter_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> 16).view(np.int64) & (_COUNTERS - 1)


def _bitmap_distance(first: bytes, second: bytes) -> int:
    a = np.frombuffer(first, np.uint64)
    b = np.frombuffer(second, np.uint64)
    word_count = min(len(a), len(b))
    return int(
        np.bitwise_count(fold_bitmap(a, word_count) ^ fold_bitmap(b, word_count)).sum()
    )


def _with_bucket(postings: DataFrame, buckets: DataFrame, hot: HotKeys) -> DataFrame:
    return lookup_join(postings, buckets, "signature", hot=hot, spread_by="id")


def _explode_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("source", "target")).alias("id"))


def _join_endpoint_values(
    pairs: DataFrame, count: int, hot_ids: HotKeys, values: DataFrame
) -> DataFrame:
    """Join endpoint ``values`` onto ``count`` materialized pairs as ``first`` and ``second``.

    Both joins reuse one shuffle of the matching values, so ``values`` is scanned only once.
    """
    ids = broadcast_if_small(_explode_endpoints(pairs).distinct(), count * _PAIR_BYTES)
    endpoint_values = values.join(ids, "id", "left_semi").distinct()
    for join_key, other_key, struct_col in (
        ("source", "target", "first"),
        ("target", "source", "second"),
    ):
        lookup_df = endpoint_values.select(
            F.col("id").alias(join_key), F.struct("*").alias(struct_col)
        )
        pairs = lookup_join(
            pairs, lookup_df, join_key, hot=hot_ids, spread_by=other_key
        )
    return pairs


def _find_components(links: DataFrame) -> DataFrame:
    edges, edge_count = materialize_with_count(
        add_reverse_edges(links.select("source", "target"))
    )
    labels = connected_components(edges, edge_count)
    release(edges)
    return labels.select("node", "label")
