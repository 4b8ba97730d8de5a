"""Write operations on the stored tables: load, rollback, erasure and compaction.

Each operation writes one new batch per affected table, and a single manifest commit then makes
them visible atomically. Stored rows are never updated in place.

When an id already exists from an earlier load, the new load keeps its first duplicate as a
*reserve* row, hidden from readers. This lets the store roll back a load using only its own files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.filesystem import FileSystem, generate_unique_name
from threadmill.operators.dedup import first_by
from threadmill.operators.skew import small_side
from threadmill.schemas import KINDS, RecordKind
from threadmill.scratch import materialize, materialize_with_count
from threadmill.session import map_concurrently
from threadmill.sources.batches import validate_batch_name
from threadmill.sources.layout import store_path
from threadmill.sources.manifest import ERASURES, Manifest, StoredBatch, TableState
from threadmill.sources.record_table import RecordTable
from threadmill.sources.table_layout import (
    KEYS,
    choose_bucket_spec,
    with_salt,
    write_batch,
)

# Input rows in the stored schema, for one or both record kinds.
Delivery = Mapping[RecordKind, DataFrame]


class WithdrawalError(ValueError):
    """Raised when a load is unknown to the store or can no longer be rolled back."""


class Store:
    """The comments and posts tables under ``root``, created by the first load."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._manifest = Manifest(spark, root)

    def tables(self) -> dict[RecordKind, RecordTable]:
        """Return a consistent snapshot of both tables, pinned to the current commit."""
        states = self._manifest.read()
        return {
            kind: RecordTable(self._spark, self._root, kind, states[kind])
            for kind in KINDS
        }

    def load(self, inputs: Delivery, load_id: str | None = None) -> None:
        """Insert the first line of each new id, plus all rows with a null id.

        Loads are idempotent per table and ``load_id``, so retries are safe even for rows with a
        null id. Erased authors and records are filtered out.
        """
        with self.loading(inputs, load_id):
            pass

    def loading(
        self, inputs: Delivery, load_id: str | None = None
    ) -> AbstractContextManager:
        """Stage a load, and commit it only if the ``with`` block succeeds."""
        validate_batch_name(load_id := load_id or generate_unique_name())
        targets = [
            t
            for k, t in self.tables().items()
            if k in inputs and load_id not in t.load_ids()
        ]
        return self._changing(
            targets, lambda writer: writer.load(inputs[writer.kind], load_id)
        )

    def withdraw(self, load_id: str) -> None:
        """Roll back a load as if it had never run, and allow its ``load_id`` to be reused.

        Each record it inserted is replaced by the duplicate from the earliest subsequent load,
        unless that duplicate has been erased. Repeating a rollback is a no-op.
        """
        tables = self.tables().values()
        if any(load_id in table.state.settled for table in tables):
            raise WithdrawalError(
                f"{load_id} is settled: the copies that it blocked are gone"
            )
        targets = [table for table in tables if load_id in table.load_ids()]
        if not targets and not any(
            load_id in table.state.withdrawn for table in tables
        ):
            raise WithdrawalError(f"{self._root} has no load {load_id}")
        self._change(targets, lambda writer: writer.withdraw(load_id))

    def erase(self, authors: DataFrame) -> None:
        """Permanently delete the rows of each ``author`` and all duplicates of their records."""
        self._change(list(self.tables().values()), lambda writer: writer.erase(authors))

    def compact(self, settle: bool = False) -> None:
        """Merge each table's batches into one, with a file count that scales with its size.

        ``settle`` also purges the reserve rows, after which existing loads cannot be rolled back.
        """
        targets = [table for table in self.tables().values() if table.state.batches]
        self._change(targets, lambda writer: writer.compact(settle))

    def leftovers(self) -> list[str]:
        """List orphaned directories, which readers do not see and the store does not clean up."""
        return self._manifest.leftovers()

    def _change(
        self,
        targets: Sequence[RecordTable],
        write_fn: Callable[[_BatchWriter], TableState],
    ) -> None:
        with self._changing(targets, write_fn):
            pass

    @contextmanager
    def _changing(
        self,
        targets: Sequence[RecordTable],
        write_fn: Callable[[_BatchWriter], TableState],
    ) -> Iterator[None]:
        with FileSystem(self._spark, self._root).staging_folder(
            store_path(self._root)
        ) as staging:
            new_states = map_concurrently(
                write_fn, [_BatchWriter(table, staging) for table in targets]
            )
            yield
            if old_states := {table.kind: table.state for table in targets}:
                self._manifest.commit(
                    staging, old_states, dict(zip(old_states, new_states))
                )


class _BatchWriter:
    """Writer for a table's next batch. Each method writes it and returns the new table state."""

    def __init__(self, table: RecordTable, staging: str) -> None:
        self.kind, self._table = table.kind, table
        self._state = replace(table.state, version=table.state.version + 1)
        self._path = f"{staging}/{self.kind.table}/batch={self._state.version:06d}-{generate_unique_name()}"

    def load(self, df: DataFrame, load_id: str) -> TableState:
        state = self._state
        deduped_df, row_count = self._table.offer(
            self._table.permitted(df.to(self.kind.stored_schema))
        )
        load_metadata = {
            "load_id": F.lit(load_id),
            "load_no": F.lit(state.version).cast("bigint"),
        }
        if row_count:
            batch = write_batch(
                deduped_df.withColumns(load_metadata), row_count, self._path, [load_id]
            )
            state = replace(state, batches=[*state.batches, batch])
        return replace(state, loads=[*state.loads, load_id])

    def withdraw(self, load_id: str) -> TableState:
        """Roll back a load, rewriting only the batches containing its rows (usually just one)."""
        state, keys = self._state, ["theme", "id"]
        affected_batches = [batch for batch in state.batches if load_id in batch.loads]
        df = self._table.contents(affected_batches)
        is_from_load = F.col("load_id") == load_id
        removed_keys = (
            df.where(is_from_load & ~F.col("is_reserve")).select(keys).dropna()
        )
        reserve_df = self._table.contents().where(F.col("is_reserve") & ~is_from_load)
        replacements_df = first_by(
            reserve_df.join(removed_keys, keys, "left_semi"), keys, "load_no"
        )
        restored_df, restored_count = materialize_with_count(
            replacements_df.withColumn("is_reserve", F.lit(False))
        )

        remaining_loads = [name for name in state.loads if name != load_id]
        affected_loads = {name for batch in affected_batches for name in batch.loads}
        later_loads = set(
            state.loads[state.loads.index(load_id) :] if restored_count else []
        )
        other_loads_df = df.where(~is_from_load)
        batch_loads = sorted((affected_loads | later_loads) - {load_id})
        retained_df = with_salt(other_loads_df.unionByName(restored_df))
        state = self._rewrite(
            affected_batches,
            retained_df,
            other_loads_df.count() + restored_count,
            batch_loads,
        )
        return replace(
            state, loads=remaining_loads, withdrawn=sorted({*state.withdrawn, load_id})
        )

    def erase(self, authors: DataFrame) -> TableState:
        """Delete the authors' records, joining in the output buckets to shuffle rows only once."""
        previous_authors, previous_ids = self._table.erasures()
        erased_authors = small_side(
            authors.select("author").union(previous_authors).distinct()
        )
        authored_df = self._table.read().join(erased_authors, "author", "left_semi")
        erased_ids = materialize(
            authored_df.select("theme", "id").dropna().union(previous_ids)
        )
        state = self._state
        df = with_salt(self._table.contents())
        spec = choose_bucket_spec(
            df.sparkSession, row_count := self._table.count_contents()
        )
        other_authors_df = spec.arrange(df.join(erased_authors, "author", "left_anti"))
        keys = erased_ids.withColumn(
            "spread", F.when(F.isnotnull("id"), 0).cast("bigint")
        )
        tombstones = (
            spec.arrange(keys).withColumn("is_erased", F.lit(True)).hint("merge")
        )
        # Spark would push an anti join below the repartition, adding an extra shuffle.
        flagged_df = other_authors_df.join(tombstones, KEYS, "left")
        retained_df = flagged_df.where(F.isnull("is_erased")).select(df.columns)
        return self._rewrite(
            state.batches,
            retained_df,
            row_count,
            state.loads,
            (erased_authors, erased_ids),
        )

    def compact(self, settle: bool) -> TableState:
        df = self._table.contents().where(~F.col("is_reserve") | F.lit(not settle))
        purges_reserve = settle and any(
            batch.has_reserve for batch in self._state.batches
        )
        row_count = df.count() if purges_reserve else self._table.count_contents()
        state = self._rewrite(
            self._state.batches, with_salt(df), row_count, self._state.loads
        )
        return replace(state, settled=state.loads) if settle else state

    def _rewrite(
        self,
        old_batches: Sequence[StoredBatch],
        df: DataFrame,
        row_count: int,
        loads: list[str],
        erasures: tuple[DataFrame, DataFrame] | None = None,
    ) -> TableState:
        """Replace ``old_batches`` with one batch of the salted ``df``, carrying over tombstones."""
        state, old_folders = self._state, {batch.folder for batch in old_batches}
        batch = write_batch(df, row_count, self._path, loads)
        if erasures or state.erasures in old_folders:
            for name, tombstones in zip(
                ("authors", "ids"), erasures or self._table.erasures()
            ):
                tombstones.hint("rebalance").write.parquet(
                    f"{self._path}/{ERASURES}/{name}"
                )
            state = replace(state, erasures=batch.folder)
            batch = replace(
                batch, size=FileSystem(df.sparkSession, self._path).size(self._path)
            )
        return replace(
            state,
            batches=[*(b for b in state.batches if b.folder not in old_folders), batch],
        )
