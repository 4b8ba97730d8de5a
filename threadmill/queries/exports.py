"""Text file exports. Each query returns the exported rows, read back from disk where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators import activity, sampling
from threadmill.plans import samples, summaries
from threadmill.queries import sql_parts as sql
from threadmill.schemas import COMMENTS, SUBMISSIONS, RecordKind
from threadmill.scratch import materialize, scratch_path
from threadmill.sources import jsonl, tsv
from threadmill.sources.archive import Archive, union_by_kind
from threadmill.sources.layout import collect_themes


def write_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Write posts to one cleaned JSON Lines file per theme and read them back."""
    posts = Archive(spark, folder).posts
    root = scratch_path(spark)
    themes = collect_themes(posts)
    jsonl.write_cleaned(posts, root, themes, SUBMISSIONS)
    return jsonl.read_cleaned(spark, root, themes, SUBMISSIONS)


WRITE_JSONL_SQL = "SELECT * EXCLUDE (line_no) FROM forum_posts"


def write_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip comments through TSV, which is lossless except that empty strings become null."""
    comments = Archive(spark, folder).comments
    path = f"{scratch_path(spark)}/comments.tsv"
    tsv.write_tsv(comments, path)
    return tsv.read_tsv(spark, path, comments.schema)


WRITE_TSV_SQL = f"""
    SELECT line_no, nullif(theme, '') AS theme, {sql.tsv_values(COMMENTS)} FROM forum_comments"""


def write_sorted_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Write posts to a single TSV file in descending score order and read them back."""
    posts = Archive(spark, folder).posts
    path = f"{scratch_path(spark)}/posts.tsv"
    tsv.write_tsv(posts, path, order=[F.desc("score"), "line_no"], single_file=True)
    return tsv.read_tsv(spark, path, posts.schema)


WRITE_SORTED_TSV_SQL = f"""
    SELECT line_no, nullif(theme, '') AS theme, {sql.tsv_values(SUBMISSIONS)} FROM forum_posts
    ORDER BY score DESC NULLS LAST, line_no"""


def write_stamped_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the unfiltered user summary and return it with each theme's output file name."""
    archive = Archive(spark, folder)
    stats = materialize(activity.author_stats(archive.comments, archive.posts))
    return summaries.write_stamped_summary(
        activity.user_summary_all(stats),
        activity.dataset_totals(stats, count_null_author=False),
        scratch_path(spark),
    )


WRITE_STAMPED_SUMMARY_SQL = f"""
    SELECT *, {sql.summary_file_name("count(author)")} AS file_name
    FROM {sql.author_stats("forum_comments", "forum_posts")} QUALIFY author IS NOT NULL"""


def head_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 10,000 comments per theme, with all columns."""
    return sampling.head_sample(Archive(spark, folder).comments)


def head_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Write the first 10,000 records per kind and theme, and list the records written."""
    archive = Archive(spark, folder)
    root = scratch_path(spark)

    def write_sample(kind: RecordKind) -> DataFrame:
        sample = samples.write_head_samples(archive.cleaned(kind), root, kind)
        return sample.select("theme", "place", "line_no", "id", "author", "created_utc")

    return union_by_kind(write_sample)


_PLACE = (
    "CAST(row_number() OVER (PARTITION BY theme ORDER BY line_no) AS INTEGER) AS place"
)
HEAD_SAMPLE_SQL = f"SELECT *, {_PLACE} FROM forum_comments QUALIFY place <= 10000"
HEAD_SAMPLES_SQL = sql.union_all_kinds(
    lambda kind: f"""SELECT theme, {_PLACE}, line_no, id, author, created_utc
        FROM forum_{kind.table} QUALIFY place <= 10000"""
)


def random_record_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Write a deterministic random sample of 25 raw records per kind and theme."""
    archive = Archive(spark, folder)
    root = scratch_path(spark)
    return union_by_kind(
        lambda kind: samples.write_random_samples(archive.raw(kind), root, kind)
    )
