"""Maintenance jobs that rewrite the stored tables: compaction, load rollback and author erasure.

These jobs never delete the output of earlier runs. They return the obsolete folders instead, which
are no longer visible to readers and are left for the store's owner to delete.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.filesystem import FileSystem
from threadmill.functions.predicates import is_user
from threadmill.operators.activity import zero_fill
from threadmill.schemas import RecordKind
from threadmill.sources.archive import union_by_kind
from threadmill.sources.layout import store_path
from threadmill.sources.names import read_names
from threadmill.sources.store import Store


def compact_tables(spark: SparkSession, root: str, finalize: bool = False) -> list[str]:
    """Compact each table's loads into evenly sized files, preserving all rows and load ids.

    ``finalize`` also drops the duplicates that are retained in case a load is rolled back.
    """
    store = Store(spark, root)
    store.compact(finalize)
    return store.leftovers()


def roll_back_delivery(spark: SparkSession, root: str, load_id: str) -> list[str]:
    """Roll back a load in both tables, promoting later duplicates to replace its rows.

    A corrected delivery can then reuse the load id. It is ordered after all other loads.
    """
    store = Store(spark, root)
    store.withdraw(load_id)
    return store.leftovers()


def erase_authors(spark: SparkSession, root: str, names_file: str) -> list[str]:
    """Erase the listed authors' rows and prevent later jobs from loading or publishing them again.

    Both tables are committed atomically. Returns all paths under ``root`` that may still hold such
    rows: superseded batches, ingested dumps, theme folders and other outputs. The erasure is
    complete only once those have been deleted; new output excludes the erased rows.
    """
    store = Store(spark, root)
    store.erase(read_names(spark, names_file).where(is_user()))
    entry_names = FileSystem(spark, root).names_in(root, hidden=True)
    entry_paths = (f"{root.rstrip('/')}/{name}" for name in entry_names)
    return [
        *store.leftovers(),
        *(path for path in entry_paths if path != store_path(root)),
    ]


def delivery_log(spark: SparkSession, root: str) -> DataFrame:
    """Return each table's load history, with ``themes`` and ``stored_rows`` counts per load.

    ``status`` is ``loaded``, ``settled`` (can no longer be rolled back) or ``withdrawn``.
    """
    tables = Store(spark, root).tables()

    def build_load_log(kind: RecordKind) -> DataFrame:
        state = tables[kind].state
        loads_by_status = {
            "withdrawn": state.withdrawn,
            "loaded": state.loads,
            "settled": state.settled,
        }
        status_by_load = {
            load_id: status
            for status, load_ids in loads_by_status.items()
            for load_id in load_ids
        }
        columns = [
            pa.array(values, pa.string())
            for values in (status_by_load.keys(), status_by_load.values())
        ]
        loads_df = spark.createDataFrame(pa.table(columns, ["load_id", "status"]))
        agg_exprs = F.count_distinct("theme").alias("themes"), F.count("*").alias(
            "stored_rows"
        )
        counts_df = (
            tables[kind].read(with_load_id=True).groupBy("load_id").agg(*agg_exprs)
        )
        return zero_fill(
            loads_df.join(counts_df, "load_id", "left"), ["themes", "stored_rows"]
        )

    return union_by_kind(build_load_log)
