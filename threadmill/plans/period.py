"""Export each theme's records for a time range, plus their ancestors, as self-contained files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from threadmill.functions.ids import COMMENT_PREFIX, is_reply_to_comment, post_key
from threadmill.graph.trees import with_ancestors
from threadmill.operators.skew import small_side
from threadmill.schemas import COMMENTS, KINDS, SUBMISSIONS, RecordKind
from threadmill.scratch import materialize
from threadmill.session import map_concurrently
from threadmill.sources.jsonl import object_format
from threadmill.sources.layout import (
    Themes,
    build_theme_paths_df,
    normalize_themes,
    theme_paths,
)
from threadmill.sources.store import Store
from threadmill.sources.theme_files import write_theme_files


def retrieve_period(
    spark: SparkSession,
    root: str,
    themes: Themes | None,
    period: tuple[int, int],
    output: str,
    single_file: bool = True,
) -> None:
    """Overwrite ``<output>/<theme>/<theme>_<kind>.extract.jsonl`` for ``themes``, or all if None.

    ``period`` is a half-open ``[start, end)`` range in epoch seconds. The extract contains the
    stored rows in that range, plus each comment's post and all of its ancestor comments.
    Lines are written in load order, with all stored fields and ``in_period``.
    Only the store partitions that hold the requested themes are read.
    """
    themes = None if themes is None else normalize_themes(themes)
    start, end = period
    in_period = F.col("created_utc").between(start, end - 1).eqNullSafe(True)
    comments, posts = (
        table.read_with_loads(themes).withColumn("in_period", in_period)
        for table in Store(spark, root).tables().values()
    )
    extract = {COMMENTS: materialize(_with_parents(comments))}
    links = small_side(extract[COMMENTS].select("theme", "link_id").distinct())
    out_of_period_posts = posts.where(
        ~F.col("in_period") & F.isnotnull("id")
    ).withColumn("link_id", post_key())
    referenced_posts = out_of_period_posts.join(links, links.columns, "left_semi").drop(
        "link_id"
    )
    extract[SUBMISSIONS] = materialize(
        posts.where("in_period").unionByName(referenced_posts)
    )

    def write_extract(kind: RecordKind) -> None:
        if themes is None:
            stored_themes = comments.select("theme").union(posts.select("theme"))
            paths = build_theme_paths_df(stored_themes, output, _suffix(kind))
        else:
            paths = theme_paths(output, themes, _suffix(kind))
        output_format = object_format(_schema(kind).names)
        write_theme_files(
            extract[kind],
            output,
            paths,
            output_format,
            ["load_no", "line_no"],
            single_file,
        )

    map_concurrently(write_extract, KINDS)


def read_extract(spark: SparkSession, output: str, kind: RecordKind) -> DataFrame:
    """Read one record kind from the plain files :func:`retrieve_period` wrote to ``output``."""
    reader = spark.read.schema(_schema(kind)).options(lineSep="\n", mode="FAILFAST")
    return reader.json(
        output, recursiveFileLookup=True, pathGlobFilter=f"*_{_suffix(kind)}"
    )


def _with_parents(comments: DataFrame) -> DataFrame:
    """Return the in-period comments and all of their ancestors.

    Only out-of-period comments are traversed, since each in-period comment seeds its own chain.
    """
    in_period = comments.where("in_period")
    out_of_period = comments.where(~F.col("in_period") & F.isnotnull("id"))
    unprefixed_parent_id = F.substr("parent_id", F.lit(len(COMMENT_PREFIX) + 1))
    node_key = _theme_scoped_key(F.col("id"))
    parent_key = _theme_scoped_key(F.when(is_reply_to_comment(), unprefixed_parent_id))
    nodes = out_of_period.withColumns(
        {
            "id": node_key,
            "link_id": _theme_scoped_key(F.col("link_id")),
            "parent_id": F.concat(F.lit(COMMENT_PREFIX), parent_key),
        }
    )
    ancestor_keys = small_side(
        with_ancestors(nodes, in_period.select(parent_key)).toDF("node")
    )
    ancestors = out_of_period.withColumn("node", node_key).join(
        ancestor_keys, "node", "left_semi"
    )
    return in_period.unionByName(ancestors.drop("node"))


def _theme_scoped_key(id_col: Column) -> Column:
    """Build a globally unique key, since ids are only unique within a theme."""
    return F.concat(F.length("theme").cast("string"), F.lit(":"), "theme", id_col)


def _suffix(kind: RecordKind) -> str:
    return f"{kind.name}.extract.jsonl"


def _schema(kind: RecordKind) -> StructType:
    return StructType([*kind.stored_schema, StructField("in_period", BooleanType())])
