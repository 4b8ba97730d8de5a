"""Line-level deduplication of boilerplate such as notices, menus and licences.

Only line hashes and positions are exploded, materialized and counted. Each text is processed twice,
once to hash its lines and once to filter them, and is never shuffled as individual lines.
Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.frames import (
    ascii_lower,
    skew_safe_join,
    materialize_and_maybe_broadcast,
    text_or_empty,
    unique_column_name,
)
from threadmill.scratch import materialize

_WHITE_SPACE = " \t\n\v\f\r"


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 2,
    min_chars: int = 10,
    keep_first: bool = True,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop duplicate lines from ``text``, and add ``n_lines`` (original count) and ``n_dropped``.

    Lines are split on line feeds and compared after trimming whitespace and lower-casing A-Z. A
    line of at least ``min_chars`` code points that occurs in at least ``min_docs`` documents is
    dropped from all of them or, if ``keep_first``, from all but the one with the smallest ``key``.

    Rows with the same key count as one document, so duplicate rows alone cause no drops. Rows with
    a null key also count as one document, which sorts last. A null or empty text counts as one
    empty line and produces an empty string. Processing time is linear in text length. Empty input
    returns no rows, and existing ``n_lines`` and ``n_dropped`` columns are overwritten.
    """
    row_id_col, lines_col, dropped_col = (
        unique_column_name(docs, stem) for stem in ("row", "lines", "dropped")
    )
    row_id = F.concat_ws(":", F.col(key).cast("string"), F.hex(F.xxhash64(text)))
    split_docs = docs.withColumns(
        {row_id_col: row_id, lines_col: F.split(text_or_empty(text), "\n")}
    )
    occurrences = materialize(
        _extract_line_occurrences(
            split_docs.select(key, row_id_col, lines_col), min_chars
        )
    )
    shared_lines = (
        _count_docs_per_line(occurrences)
        .where(F.col("documents") >= min_docs)
        .select("line", "first")
    )
    duplicates = skew_safe_join(occurrences, shared_lines, "line", spread_by="row")
    if keep_first:
        duplicates = duplicates.where(~F.col("document").eqNullSafe(F.col("first")))
    positions_by_row = (
        duplicates.groupBy("row")
        .agg(F.collect_set("position"))
        .toDF(row_id_col, dropped_col)
    )

    drop_positions = F.coalesce(dropped_col, F.array())
    n_lines = F.size(lines_col)
    keep_positions = F.array_except(F.sequence(F.lit(0), n_lines - 1), drop_positions)
    output_columns = {
        text: F.array_join(
            F.transform(keep_positions, lambda position: F.col(lines_col)[position]),
            "\n",
        ),
        "n_lines": n_lines.cast("bigint"),
        "n_dropped": F.size(drop_positions).cast("bigint"),
    }
    joined = split_docs.join(
        materialize_and_maybe_broadcast(positions_by_row), row_id_col, "left"
    )
    return joined.withColumns(output_columns).drop(row_id_col, lines_col, dropped_col)


def _extract_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``document``, ``row``, ``position`` and ``line`` hash, skipping short lines."""
    exploded = docs.toDF("document", "row", "lines").select(
        "document", "row", F.posexplode("lines").alias("position", "content")
    )
    stripped = F.btrim("content", F.lit(_WHITE_SPACE))
    # Use MD5, since a 64-bit hash would collide across billions of lines.
    hashed = exploded.withColumn("line", F.md5(ascii_lower(stripped)))
    return hashed.where(F.length(stripped) >= min_chars).drop("content")


def _count_docs_per_line(occurrences: DataFrame) -> DataFrame:
    """Return the distinct document count and the smallest document key for each line.

    Spark aggregates by line and document first, so very frequent lines do not cause skew.
    """
    return occurrences.groupBy("line").agg(
        F.count_distinct(F.struct("document")).alias("documents"),
        F.min("document").alias("first"),
    )
