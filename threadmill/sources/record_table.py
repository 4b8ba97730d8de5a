"""Read the stored comments and posts tables, typed and deduplicated by theme and id."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from threadmill.operators.dedup import first_by, drop_hot_key_duplicates
from threadmill.operators.skew import estimate_max_key_count, sample_key, small_side
from threadmill.schemas import RecordKind
from threadmill.scratch import materialize, materialize_with_metric
from threadmill.sources import table_layout as layout
from threadmill.sources.batches import batch_name, batch_number
from threadmill.sources.buckets import BucketSpec
from threadmill.sources.layout import Themes, table_path, normalize_themes
from threadmill.sources.manifest import ERASURES, Manifest, StoredBatch, TableState

# Up to this many ids are pushed down as a scan filter, which prunes files that cannot contain them.
MOST_IDS_IN_FILTER = 500

_LOAD_FIELDS = [
    StructField("load_id", StringType()),
    StructField("load_no", LongType()),
]
# Per-task limits: many small loads can add up to too much data for their few bucket tasks to join.
_MOST_IDS_PER_TASK = 32 * layout.ROWS_PER_BUCKET
_MOST_FILES_PER_TASK = 4 * layout.SHELVES


class RecordTable:
    """The table for one record kind under ``root``, at its latest state or a given ``state``.

    In addition to the record's fields, each row has its ``theme`` and source ``line_no``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        kind: RecordKind,
        state: TableState | None = None,
    ) -> None:
        self.kind = kind
        self._spark = spark
        self._root = root
        self._state = state
        self._path = table_path(root, kind)

    @property
    def state(self) -> TableState:
        return self._state or Manifest(self._spark, self._root).read()[self.kind]

    def load_ids(self) -> list[str]:
        """Return the ids of committed loads that have not been rolled back, oldest first."""
        return self.state.loads

    def read(
        self, themes: Themes | None = None, with_load_id: bool = False
    ) -> DataFrame:
        """Read the rows of all committed loads, optionally filtered by theme."""
        return self.read_with_loads(themes).drop(
            "load_no", *[] if with_load_id else ["load_id"]
        )

    def read_with_loads(self, themes: Themes | None = None) -> DataFrame:
        """Read rows with ``load_id`` and increasing ``load_no``, pruning partitions by theme."""
        if themes is None:
            return self._scan(_partition_paths(self.state.batches))
        themes = normalize_themes(themes)
        df = self._scan(
            _partition_paths(self.state.batches, set(map(layout.shelf_of, themes)))
        )
        return df.where(df.theme.isin(themes))

    def read_ids(self, lookup_df: DataFrame) -> DataFrame:
        """Look up the stored row for each distinct ``theme`` and ``id``. Null keys never match.

        Small lookups read one file per id from each batch. Larger ones are repartitioned to match
        the buckets of any batch larger than the lookup, which avoids shuffling that batch.
        """
        distinct_keys = lookup_df.select("theme", "id").dropna().distinct()
        keys, (key_count, partitions) = materialize_with_metric(
            distinct_keys.withColumn("spread", F.lit(0).cast("bigint")),
            F.struct(F.count("*"), F.collect_set(layout.shelf())),
        )
        if key_count <= MOST_IDS_IN_FILTER:
            matches = self._from_files_of(keys, partitions)
        else:
            matches = self._from_buckets(
                keys, partitions, layout.choose_bucket_spec(self._spark, key_count)
            )
        columns = self.kind.stored_schema.names
        return reduce(
            DataFrame.union, (df.select(columns) for df in [self._scan([]), *matches])
        )

    def read_in_order(self) -> DataFrame:
        """Read all rows with a ``line_no`` that is unique in the table and increases across loads.

        Line numbers are offset into a disjoint range per load and theme. If that would overflow a
        bigint (real file line numbers do not), the rows are sorted and renumbered in that order.
        """
        df = self.read_with_loads()
        keys = ["load_no", "theme"]
        line_no = F.col("line_no").cast("decimal(28,0)")
        spans = df.groupBy(*keys).agg(
            (F.max(line_no) - F.min(line_no) + 1).alias("span"),
            F.max(line_no).alias("last"),
        )
        range_end = F.sum("span").over(Window.partitionBy("load_no").orderBy("theme"))
        ranges = small_side(spans.withColumn("end", range_end))
        max_values = ranges.agg(F.max("end"), F.max("load_no")).first()
        stride, max_load_no = (int(value or 0) for value in max_values)
        if stride * max_load_no < 2**63:
            global_line_no = (
                (F.col("load_no") - 1) * stride + F.col("end") + line_no - F.col("last")
            )
            df = df.join(ranges, keys).withColumn(
                "line_no", global_line_no.cast("bigint")
            )
        else:
            sorted_df = df.orderBy(*keys, "line_no")
            df = materialize(
                sorted_df.withColumn("line_no", F.monotonically_increasing_id())
            )
        return df.select(self.kind.stored_schema.names)

    def contents(self, batches: Sequence[StoredBatch] | None = None) -> DataFrame:
        """Return the batches' visible rows and their hidden duplicates, flagged ``is_reserve``."""
        batches = self.state.batches if batches is None else batches
        reserve_paths = [
            f"{batch.folder}/{layout.RESERVE}" for batch in batches if batch.has_reserve
        ]
        visible_df = self._scan(_partition_paths(batches)).withColumn(
            "is_reserve", F.lit(False)
        )
        return visible_df.union(
            self._scan(reserve_paths).withColumn("is_reserve", F.lit(True))
        )

    def count_contents(self) -> int:
        """Return a row count upper bound for :meth:`contents`, from the manifest if fully bucketed."""
        batches = self.state.batches
        if all(batch.buckets for batch in batches):
            return sum(batch.rows for batch in batches)
        return self.contents().count()

    def erasures(self) -> tuple[DataFrame, DataFrame]:
        """Return the tombstones for erased authors (``author``) and records (``theme``, ``id``)."""
        folders = [f"{folder}/{ERASURES}" for folder in [self.state.erasures] if folder]
        authors = self._parquet(
            [f"{folder}/authors" for folder in folders], "author string"
        )
        return authors, self._parquet(
            [f"{f}/ids" for f in folders], "theme string, id string"
        )

    def permitted(self, df: DataFrame) -> DataFrame:
        """Filter out rows by erased authors and duplicates of erased records."""
        if not self.state.erasures:
            return df
        return exclude_erased(df, *map(small_side, self.erasures()))

    def offer(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Deduplicate ``df`` for loading, and return the rows to write and the input row count.

        Keeps the first line per theme and id, plus all rows with a null id. Ids that are already
        stored are flagged ``is_reserve``. Deduplication reuses the shuffle into the load's buckets;
        duplicates of hot keys are reduced before that shuffle.
        """
        partition_stats = _collect_partition_stats(df)
        row_count = sum(stats.rows for stats in partition_stats)
        max_key_count = max((stats.most_copies for stats in partition_stats), default=0)
        load_spec = layout.choose_bucket_spec(self._spark, row_count)
        bucketed_df = load_spec.arrange(
            layout.with_salt(drop_hot_key_duplicates(df, max_key_count))
        )
        deduped_df = first_by(bucketed_df, layout.KEYS, "line_no").withColumn(
            "is_reserve", F.lit(False)
        )
        for spec, existing_keys in self._known_ids(partition_stats, load_spec):
            flagged_keys = existing_keys.withColumn("is_known", F.lit(True))
            joined_df = spec.arrange(deduped_df).join(flagged_keys, layout.KEYS, "left")
            deduped_df = joined_df.withColumn(
                "is_reserve", F.coalesce("is_known", "is_reserve")
            )
            deduped_df = deduped_df.drop("is_known")
        return deduped_df, row_count

    def _known_ids(
        self, partition_stats: list[Row], load_spec: BucketSpec
    ) -> Iterator[tuple[BucketSpec, DataFrame]]:
        """Yield the existing keys that a load may duplicate, grouped by bucket spec.

        Batches at least as large as the load are not shuffled; the load is repartitioned to match
        their buckets. Smaller batches have fewer keys than the load, so they are shuffled instead.
        Ids increase over time, so Parquet min/max statistics let the scans skip most earlier loads.
        """
        range_filters = {
            stats.shelf: _key_range_filter(*stats[3:])
            for stats in partition_stats
            if None not in stats
        }
        in_key_range = reduce(or_, range_filters.values(), F.lit(False))
        to_shuffle, bucket_groups = self._moving_and_staying(range_filters, load_spec)
        if to_shuffle:
            df = self._scan(_partition_paths(to_shuffle, range_filters)).where(
                in_key_range
            )
            row_count = (
                sum(b.rows for b in to_shuffle)
                if all(b.buckets for b in to_shuffle)
                else df.count()
            )
            spec = max(
                load_spec,
                layout.choose_bucket_spec(self._spark, row_count),
                key=lambda b: b.count,
            )
            keys = df.select("theme", "id", F.when(F.isnotnull("id"), 0).cast("bigint"))
            yield spec, spec.arrange(keys.toDF(*layout.KEYS))
        for num_buckets, batches in sorted(bucket_groups.items()):
            spec = BucketSpec(num_buckets, layout.KEYS)
            folders = _partition_paths(batches, range_filters)
            keys = spec.read(self._spark, self._path, folders, layout.KEY_SCHEMA)
            yield spec, keys.where(in_key_range)

    def _from_files_of(
        self, keys: DataFrame, partitions: Collection[int]
    ) -> Iterator[DataFrame]:
        bucket_groups = self._by_buckets(partitions)
        partition_ids = (
            layout.row_partition_id(F.lit(n)).alias(str(n)) for n in bucket_groups if n
        )
        key_rows = keys.select("id", *partition_ids).collect()
        for num_buckets, batches in bucket_groups.items():
            scan_filter = F.col("id").isin([key.id for key in key_rows])
            if num_buckets:
                scan_filter &= layout.file_partition_id().isin(
                    [key[str(num_buckets)] for key in key_rows]
                )
            df = self._scan(_partition_paths(batches, partitions)).where(scan_filter)
            yield df.join(F.broadcast(keys), ["theme", "id"], "left_semi")

    def _from_buckets(
        self, keys: DataFrame, partitions: Collection[int], key_spec: BucketSpec
    ) -> Iterator[DataFrame]:
        to_shuffle, bucket_groups = self._moving_and_staying(partitions, key_spec)
        yield self._scan(_partition_paths(to_shuffle, partitions)).join(
            keys, ["theme", "id"], "left_semi"
        )
        schema = f"{self.kind.stored_schema.toNullable().toDDL()}, spread bigint"
        for num_buckets, batches in bucket_groups.items():
            spec = BucketSpec(num_buckets, layout.KEYS)
            df = spec.read(
                self._spark, self._path, _partition_paths(batches, partitions), schema
            )
            yield df.join(spec.arrange(keys), layout.KEYS, "left_semi")

    def _by_buckets(self, partitions: Collection[int]) -> dict[int, list[StoredBatch]]:
        """Group the batches that may have rows in ``partitions`` by bucket count."""
        bucket_groups = defaultdict(list)
        for batch in self.state.batches:
            if partitions and _partition_paths([batch], partitions):
                bucket_groups[batch.buckets].append(batch)
        return bucket_groups

    def _moving_and_staying(
        self, partitions: Collection[int], key_spec: BucketSpec
    ) -> tuple[list[StoredBatch], dict[int, list[StoredBatch]]]:
        """Split batches into those to shuffle and those to bucket-join, given the keys' spec."""
        bucket_groups = self._by_buckets(partitions)
        to_shuffle = []
        for num_buckets, batches in list(bucket_groups.items()):
            if num_buckets < key_spec.count or self._overloads(num_buckets, batches):
                to_shuffle += bucket_groups.pop(num_buckets)
        return to_shuffle, bucket_groups

    def _overloads(self, buckets: int, batches: Sequence[StoredBatch]) -> bool:
        """Check if a task per bucket would read too many ids, or too many files with cores idle."""
        has_idle_cores = buckets < self._spark.sparkContext.defaultParallelism
        if (
            has_idle_cores
            and sum(len(batch.shelves) for batch in batches) > _MOST_FILES_PER_TASK
        ):
            return True
        return sum(batch.rows for batch in batches) > buckets * _MOST_IDS_PER_TASK

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        df = self._parquet(
            folders, StructType([*self.kind.stored_schema, *_LOAD_FIELDS])
        )
        # Unbucketed batches, found in stores without a manifest, encode their load in their name.
        load_metadata = {"load_id": batch_name(), "load_no": batch_number()}
        return df.withColumns(
            {name: F.coalesce(name, value) for name, value in load_metadata.items()}
        )

    def _parquet(self, folders: Sequence[str], schema: StructType | str) -> DataFrame:
        paths = [f"{self._path}/{folder}" for folder in folders]
        df = self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        # An always-false filter lets the optimizer eliminate joins against an empty table.
        return df if paths else df.where(F.lit(False))


def exclude_erased(df: DataFrame, authors: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows that match ``authors`` on author or ``ids`` on theme and id."""
    other_authors_df = df.join(authors, "author", "left_anti")
    return other_authors_df.join(ids, ["theme", "id"], "left_anti").select(df.columns)


def _partition_paths(
    batches: Sequence[StoredBatch], partitions: Collection[int] | None = None
) -> list[str]:
    """Return the paths of the batches' visible rows, optionally pruned to ``partitions``.

    Spark runs a listing task per path, so the batch root is used if most partitions are selected.
    """
    folders = []
    for batch in batches:
        selected = [
            partition
            for partition in batch.shelves
            if partitions is None or partition in partitions
        ]
        if not batch.buckets or 2 * len(selected) > len(batch.shelves):
            folders.append(batch.folder)
        else:
            folders += (f"{batch.folder}/shelf={partition}" for partition in selected)
    return folders


def _collect_partition_stats(df: DataFrame) -> list[Row]:
    """Collect each partition's row count, estimated max rows per id and key ranges in one scan."""
    keys = df.select(
        layout.shelf(), "theme", "id", sample_key("id").alias("sampled_id")
    )
    counts = F.count("*").alias("rows"), estimate_max_key_count("sampled_id").alias(
        "most_copies"
    )
    bounds = (agg_fn(name) for name in ("theme", "id") for agg_fn in (F.min, F.max))
    return keys.groupBy("shelf").agg(*counts, *bounds).collect()


def _key_range_filter(
    min_theme: str, max_theme: str, min_id: str, max_id: str
) -> Column:
    return F.col("theme").between(min_theme, max_theme) & F.col("id").between(
        min_id, max_id
    )
