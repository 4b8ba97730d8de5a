"""An archive stored as Parquet tables in one folder, used as input to the named queries.

==================  ==========================================================
``forum_comments``  ``line_no``, ``theme`` and the 15 cleaned comment fields
``forum_posts``     ``line_no``, ``theme`` and the 21 cleaned submission fields
``raw_comments``    ``line_no``, ``theme`` and ``json_line`` of raw comments
``raw_posts``       the same for submissions
``author_lookups``  ``request_id`` and ``author`` of single-author lookups
==================  ==========================================================

``line_no`` is unique within a table and reflects ingestion order. All fields are nullable.

A store's root can also be read as an archive, with its two tables used as the cleaned tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.filesystem import FileSystem
from threadmill.operators.normalizing import stored_to_cleaned
from threadmill.schemas import COMMENTS, KINDS, LINE_SCHEMA, SUBMISSIONS, RecordKind
from threadmill.session import map_concurrently
from threadmill.sources.layout import store_path
from threadmill.sources.record_table import RecordTable
from threadmill.sources.store import Store


@dataclass(frozen=True)
class Archive:
    """Reader for the tables in ``folder``, using their declared schemas."""

    spark: SparkSession
    folder: str

    @property
    def comments(self) -> DataFrame:
        return self.cleaned(COMMENTS)

    @property
    def posts(self) -> DataFrame:
        return self.cleaned(SUBMISSIONS)

    @cached_property
    def is_store(self) -> bool:
        """Whether the folder contains stored tables instead of cleaned tables."""
        fs = FileSystem(self.spark, self.folder)
        if fs.exists(self.cleaned_path(COMMENTS)):
            return False
        return fs.exists(store_path(self.folder))

    def cleaned(self, kind: RecordKind) -> DataFrame:
        if self.is_store:
            return stored_to_cleaned(self._stored[kind].read_in_order(), kind)
        return self._read(self.cleaned_path(kind), kind.cleaned_schema)

    def raw(self, kind: RecordKind) -> DataFrame:
        return self._read(self.raw_path(kind), LINE_SCHEMA)

    def cleaned_path(self, kind: RecordKind) -> str:
        return self.path(f"forum_{kind.table}")

    def raw_path(self, kind: RecordKind) -> str:
        return self.path(f"raw_{kind.table}")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def _stored(self) -> dict[RecordKind, RecordTable]:
        return Store(self.spark, self.folder).tables()

    def _read(self, path: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)


def union_by_kind(build_df: Callable[[RecordKind], DataFrame]) -> DataFrame:
    """Union the ``build_df`` results for comments and submissions, prepending a ``kind`` column."""
    comments, submissions = map_concurrently(
        lambda kind: build_df(kind).select(F.lit(kind.name).alias("kind"), "*"), KINDS
    )
    return comments.unionByName(submissions)
