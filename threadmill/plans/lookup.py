"""Query the stored tables with ad hoc SQL or batch lookups by author or record id."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.ids import COMMENT_PREFIX, POST_PREFIX
from threadmill.operators import activity
from threadmill.operators.skew import hot_keys, lookup_join
from threadmill.schemas import COMMENTS, RecordKind
from threadmill.scratch import materialize
from threadmill.sources.archive import union_by_kind
from threadmill.sources.layout import Themes, normalize_themes
from threadmill.sources.store import Store

# Up to this many names are pushed down to the scan, which checks them against its Bloom filters.
MOST_NAMES_IN_FILTER = 500


def query_table(
    spark: SparkSession,
    root: str,
    sql: str,
    args: Mapping[str, Any] | Sequence[Any] = (),
    themes: Themes | None = None,
) -> DataFrame:
    """Run ``sql`` with the stored tables registered as the temp views ``comments`` and ``posts``.

    ``args`` are bound to ``:name`` or ``?`` parameter markers, never interpolated into the SQL.
    If ``themes`` is given, the views contain only those themes and other partitions are pruned.
    Filtering ``author`` on literal names skips the row groups that contain none of them.
    """
    themes = None if themes is None else normalize_themes(themes)
    for kind, table in Store(spark, root).tables().items():
        table.read(themes).createOrReplaceTempView(kind.table)
    return spark.sql(sql, args=dict(args) if isinstance(args, Mapping) else list(args))


def author_history(requests: DataFrame, root: str) -> DataFrame:
    """Return all stored records by the requested authors; ``content`` is the body or title."""
    author_records = _read_author_rows(requests, root)
    return union_by_kind(lambda kind: _listing(author_records[kind], kind))


def records_by_id(requests: DataFrame, root: str) -> DataFrame:
    """Look up records by ``theme`` and ``reference``, with the schema of :func:`author_history`.

    A reference is a prefixed id, as in ``parent_id`` and ``link_id``: ``t1_`` for a comment and
    ``t3_`` for a post. Null, unknown and unprefixed references match nothing, and duplicate
    requests return a single row.
    """
    tables = Store(requests.sparkSession, root).tables()
    lookup_keys = materialize(requests.select("theme", "reference"))
    reference = F.col("reference")

    def lookup_records(kind: RecordKind) -> DataFrame:
        prefix = COMMENT_PREFIX if kind is COMMENTS else POST_PREFIX
        ids = lookup_keys.withColumn("id", F.substr(reference, F.lit(len(prefix) + 1)))
        return _listing(
            tables[kind].read_ids(ids.where(reference.startswith(prefix))), kind
        )

    return union_by_kind(lookup_records)


def author_stats_lookup(requests: DataFrame, root: str) -> DataFrame:
    """Enrich each request with its author's counts across all themes, defaulting to zero."""
    comments, posts = _read_author_rows(requests, root).values()
    stats = activity.author_stats(comments, posts, activity.ALL_THEMES_KEYS)
    return activity.attach_user_stats(requests, stats, "request_id").drop("num_posts")


def _listing(df: DataFrame, kind: RecordKind) -> DataFrame:
    content = F.col("body" if kind is COMMENTS else "title").alias("content")
    return df.select(
        "line_no", "theme", "author", "id", "created_utc", "score", content
    )


def _read_author_rows(requests: DataFrame, root: str) -> dict[RecordKind, DataFrame]:
    """Read the requested authors' rows from each table, using a join if too many for a filter."""
    authors = materialize(
        activity.drop_null_authors(requests).select("author").distinct()
    )
    collected_names = [
        row.author for row in authors.limit(MOST_NAMES_IN_FILTER + 1).collect()
    ]

    def filter_by_author(df: DataFrame) -> DataFrame:
        if len(collected_names) <= MOST_NAMES_IN_FILTER:
            return df.where(F.col("author").isin(collected_names))
        hot_authors = hot_keys(df, "author")
        return lookup_join(df, authors, "author", hot=hot_authors, spread_by="line_no")

    tables = Store(requests.sparkSession, root).tables()
    return {kind: filter_by_author(table.read()) for kind, table in tables.items()}
