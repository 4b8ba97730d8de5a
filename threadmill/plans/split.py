"""Split multi-subreddit dumps into the per-theme raw files used as input for cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.json_values import is_string
from threadmill.operators.parsing import RECORD, REJECTED, parse_records
from threadmill.schemas import RecordKind
from threadmill.session import run_concurrently
from threadmill.sources.dumps import read_sources
from threadmill.sources.jsonl import line_format, object_format
from threadmill.sources.layout import (
    Themes,
    build_theme_paths_df,
    raw_paths,
    normalize_themes,
)
from threadmill.sources.theme_files import write_file, write_theme_files

# A subreddit name is valid if it is safe to use as a folder name on any file system.
_VALID_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_.-]{0,99}\z"
_SORT_COLUMNS = ["source_no", "line_no"]


def split_mixed_dumps(
    spark: SparkSession,
    sources: str | Sequence[str],
    root: str,
    kind: RecordKind,
    themes: Themes | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Overwrite ``<root>/<theme>/<theme>_<kind>`` for the given themes, or for all themes found.

    ``sources`` are plain or ``.zst`` files. Output is ordered by source, then by line number.
    A record's theme is its lowercased ``subreddit``. Lines are written unchanged, except that
    carriage returns become spaces. Lines that are ``malformed`` or have ``no_usable_subreddit`` go
    to ``<root>/rejected/<kind>.unrouted.jsonl`` with their position, and blank lines are skipped.
    Returns the number of ``lines`` written for each non-empty ``theme``.
    """
    sources = [sources] if isinstance(sources, str) else list(sources)
    selected_themes = (
        None
        if themes is None
        else normalize_themes(map(str.lower, normalize_themes(themes)))
    )
    lines = read_sources(spark, sources, lambda df: _route_lines(df, selected_themes))
    routed_df = lines.where(F.isnotnull("community")).withColumnRenamed(
        "community", "theme"
    )
    paths = (
        build_theme_paths_df(routed_df, root, kind.name)
        if selected_themes is None
        else raw_paths(root, selected_themes, kind)
    )

    rejected_df = lines.where(F.isnotnull("reason"))
    rejected_df = rejected_df.withColumn("source", F.lit(sources)[F.col("source_no")])
    rejected_path = f"{root}/rejected/{kind.name}.unrouted.jsonl"
    rejected_format = object_format(["source", "line_no", "reason", "json_line"])
    text_format = line_format(F.replace("json_line", F.lit("\r"), F.lit(" ")))
    run_concurrently(
        lambda: write_theme_files(
            routed_df, root, paths, text_format, _SORT_COLUMNS, single_file
        ),
        lambda: write_file(
            rejected_df, rejected_path, rejected_format, _SORT_COLUMNS, single_file
        ),
    )
    return routed_df.groupBy("theme").agg(F.count("*").alias("lines"))


def _route_lines(lines: DataFrame, selected_themes: list[str] | None) -> DataFrame:
    """Tag lines with a ``community`` or rejection ``reason``; null out the text of the rest."""
    subreddit = F.when(is_string(F.col("subreddit")), F.col("subreddit").cast("string"))
    theme = F.when(subreddit.rlike(_VALID_NAME_PATTERN), F.lower(subreddit))
    has_invalid_subreddit = (F.col("outcome") == RECORD) & theme.isNull()
    reason = F.when(F.col("outcome") == REJECTED, "malformed")
    tagged_df = parse_records(lines, ["subreddit"]).withColumns(
        {
            "community": (
                theme
                if selected_themes is None
                else F.when(theme.isin(selected_themes), theme)
            ),
            "reason": reason.when(has_invalid_subreddit, "no_usable_subreddit"),
        }
    )
    json_line = F.when(
        F.coalesce("community", "reason").isNotNull(), F.col("json_line")
    )
    return tagged_df.withColumn("json_line", json_line).drop("subreddit", "outcome")
