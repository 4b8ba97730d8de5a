"""Reporting pipeline: aggregate cleaned records into two count files, then a ranked summary."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from threadmill.functions.predicates import has_link_id, is_user
from threadmill.operators import activity
from threadmill.schemas import COMMENTS, KINDS, SUBMISSIONS, RecordKind
from threadmill.scratch import materialize
from threadmill.session import map_concurrently
from threadmill.sources.jsonl import scan_cleaned
from threadmill.sources.layout import Themes, normalize_themes, theme_paths
from threadmill.sources.line_counts import POSITION, LineCounts
from threadmill.sources.positions import theme_from_file_path
from threadmill.sources.theme_files import SortOrder, write_theme_files
from threadmill.sources.tsv import read_tsv, tsv_format


@dataclass(frozen=True)
class UserFileSpec:
    """A per-theme TSV of counts by author. ``headings`` maps column names to header labels."""

    suffix: str
    headings: Mapping[str, str]

    def write(
        self,
        df: DataFrame,
        root: str,
        themes: Themes,
        order: SortOrder,
        single_file: bool,
    ) -> None:
        paths = theme_paths(root, themes, self.suffix)
        write_theme_files(
            df, root, paths, tsv_format(self.headings), order, single_file
        )

    def read(self, spark: SparkSession, root: str, themes: Themes) -> DataFrame:
        fields = [
            StructField(heading, StringType() if name == "author" else LongType())
            for name, heading in self.headings.items()
        ]
        paths = theme_paths(root, themes, self.suffix)
        theme = theme_from_file_path(spark, root)
        df = read_tsv(spark, paths.values(), StructType(fields), [theme.alias("theme")])
        columns = (
            F.col(heading).alias(name) for name, heading in self.headings.items()
        )
        return df.select("theme", *columns)


@dataclass(frozen=True)
class _CountSpec:
    """The row filter, distinct-count column, aggregation and output file for a record kind."""

    is_counted: Callable[[], Column]
    distinct: str | None
    compute: Callable[[DataFrame], DataFrame]
    file: UserFileSpec


# Names and headers of the three output files.
COMMENT_COUNT_FILE = UserFileSpec(
    "user_comment_count.tsv",
    {
        "author": "Author",
        "comment_count": "Comment Count",
        "unique_posts": "Unique Posts",
    },
)
POST_COUNT_FILE = UserFileSpec(
    "user_post_count.tsv", {"author": "Author", "post_count": "Post Count"}
)
SUMMARY_FILE = UserFileSpec("user_summary.tsv", activity.SUMMARY_HEADINGS)

_COUNT_SPECS = {
    COMMENTS: _CountSpec(
        lambda: is_user() & has_link_id(),
        "link_id",
        activity.comment_counts,
        COMMENT_COUNT_FILE,
    ),
    SUBMISSIONS: _CountSpec(is_user, None, activity.post_counts, POST_COUNT_FILE),
}


def counts_to_tsv(
    spark: SparkSession,
    root: str,
    themes: Themes,
    kind: RecordKind,
    single_file: bool = True,
) -> DataFrame:
    """Count cleaned records per user and write each theme's count file.

    Users are ordered by their first counted line. The input is scanned once, and only one row per
    user and per block of lines is materialized. Returns the counts with ``first_line_no``.
    """
    themes = normalize_themes(themes)
    spec = _COUNT_SPECS[kind]
    records = scan_cleaned(
        spark, root, themes, kind, ["author", spec.distinct or "author"]
    )
    masked_records = records.withColumn(
        "author", F.when(spec.is_counted(), F.col("author"))
    )
    totals = LineCounts(masked_records, "author", spec.distinct)
    column_names = ["theme", *spec.file.headings]
    spec.file.write(
        totals.counts.toDF(*column_names, POSITION),
        root,
        themes,
        [POSITION],
        single_file,
    )
    return totals.numbered().toDF(*column_names, "first_line_no")


def write_counts(
    records: DataFrame,
    root: str,
    themes: Themes,
    kind: RecordKind,
    single_file: bool = True,
) -> DataFrame:
    """Write count files like :func:`counts_to_tsv`, from a DataFrame of line-numbered records."""
    spec = _COUNT_SPECS[kind]
    counts = materialize(spec.compute(records))
    spec.file.write(counts, root, themes, ["first_line_no"], single_file)
    return counts


def rank_counts(
    spark: SparkSession, root: str, themes: Themes, single_file: bool = True
) -> DataFrame:
    """Merge each theme's two count files into a summary sorted by distinct posts, descending.

    Returns the summaries read back from the written files.
    """
    themes = normalize_themes(themes)
    summary = activity.user_summary(
        COMMENT_COUNT_FILE.read(spark, root, themes),
        POST_COUNT_FILE.read(spark, root, themes),
    )
    SUMMARY_FILE.write(summary, root, themes, activity.summary_ranking(), single_file)
    return SUMMARY_FILE.read(spark, root, themes)


def count_and_rank(
    spark: SparkSession, root: str, themes: Themes, single_file: bool = True
) -> DataFrame:
    """Write both count files and the ranked summary for each theme, and return the summaries."""
    themes = normalize_themes(themes)
    map_concurrently(
        lambda kind: counts_to_tsv(spark, root, themes, kind, single_file), KINDS
    )
    return rank_counts(spark, root, themes, single_file)
