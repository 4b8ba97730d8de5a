"""A Parquet table with one row per key that supports upserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from threadmill.filesystem import generate_unique_name
from threadmill.operators.dedup import last_by
from threadmill.sources.batches import Batch, BatchFolder, batch_number

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_DELETED = "_deleted"
_MAX_CHANGE_BATCHES = 32


class KeyedTable:
    """A merge-on-read table: a snapshot plus later change batches. Keys must not be null.

    A merge writes only the changed rows, so its cost scales with the change, not the table.
    Once the changes are larger than the snapshot, they are compacted into a new one.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._folder = BatchFolder(spark, path)

    def has_merged(self, merge_id: str) -> bool:
        return merge_id in self._folder

    def read(self) -> DataFrame:
        """Return the current rows by applying the change batches to the snapshot."""
        live_batches = self._live_batches()
        snapshot_df = self._folder.read(self.schema, _SNAPSHOT, live_batches[:1])
        if len(live_batches) <= 1:
            return snapshot_df
        changes_schema = StructType(
            [*self.schema, StructField(_DELETED, BooleanType())]
        )
        changes_df = self._folder.read(changes_schema, _CHANGES, live_batches[1:])
        if len(live_batches) > 2:
            changes_df = last_by(
                changes_df.withColumn("_batch", batch_number()), self.keys, "_batch"
            )
        unchanged_df = snapshot_df.join(
            changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.to(self.schema).union(
            changes_df.where(~F.col(_DELETED)).to(self.schema)
        )

    def merge(
        self, upserts_df: DataFrame, merge_id: str, deletes_df: DataFrame | None = None
    ) -> None:
        """Atomically upsert ``upserts_df`` and delete the keys in ``deletes_df``.

        Keys must be unique across both inputs. Repeating a ``merge_id`` is a no-op.
        """
        if self.has_merged(merge_id):
            return
        changes_df = upserts_df.to(self.schema).withColumn(_DELETED, F.lit(False))
        if deletes_df is not None:
            tombstones_df = deletes_df.select(*self.keys, F.lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        live_batches = self._live_batches()
        with self._folder.commit(merge_id) as staging_path:
            if live_batches:
                changes_df.write.parquet(f"{staging_path}/{_CHANGES}")
            else:
                upserts_df.to(self.schema).write.parquet(f"{staging_path}/{_SNAPSHOT}")
        if self._compaction_is_due():
            self.compact()

    def compact(self) -> str:
        """Compact all changes into a snapshot (a plain Parquet table) and return its path."""
        if len(self._live_batches()) != 1:
            with self._folder.commit(
                f"compaction-{generate_unique_name()}"
            ) as staging_path:
                self.read().write.parquet(f"{staging_path}/{_SNAPSHOT}")
        return f"{self._live_batches()[0].path}/{_SNAPSHOT}"

    def _live_batches(self) -> list[Batch]:
        """Return the latest snapshot batch and all later batches."""
        batches = self._folder.batches()
        for index in reversed(range(len(batches))):
            if self._folder.files.exists(f"{batches[index].path}/{_SNAPSHOT}"):
                return batches[index:]
        return []

    def _compaction_is_due(self) -> bool:
        sizes = [self._folder.files.size(batch.path) for batch in self._live_batches()]
        return len(sizes) > _MAX_CHANGE_BATCHES or sum(sizes[1:]) > sizes[0]
