"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts the lineage and outlives any executor. Unlike a cached or checkpointed
frame it also has a true size and separate columns, so later steps read only what they need
and Spark broadcasts the table exactly when it is below the broadcast threshold.
"""

from __future__ import annotations

import tempfile
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from threadmill.filesystem import FileSystem, generate_unique_name
from threadmill.session import is_local

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage whose contents last until the application ends."""
    return f"{_get_application_dir(spark, _get_checkpoint_dir(spark))}/{generate_unique_name()}"


def materialize(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    ``dense`` enables zstd compression, which is worthwhile for tables with an input's full text.
    """
    path = scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression="zstd" if dense else None)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        path = _MATERIALIZED_PATHS.pop(table)
        FileSystem(table.sparkSession, path).remove(path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and evaluate the aggregate ``metric`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    return materialize_with_metric(rows, F.count("*"))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@cache
def _get_application_dir(spark: SparkSession, shared_folder: str) -> str:
    return FileSystem(spark, shared_folder).application_folder(shared_folder)
