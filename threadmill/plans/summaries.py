"""Write the two unfiltered user summaries, with each theme's totals in the file name."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.aggregates import total
from threadmill.operators import activity
from threadmill.operators.skew import small_side
from threadmill.schemas import COMMENTS, SUBMISSIONS
from threadmill.scratch import materialize
from threadmill.sources.jsonl import read_cleaned
from threadmill.sources.layout import Themes, theme_path_column, normalize_themes
from threadmill.sources.store import Store
from threadmill.sources.theme_files import write_theme_files
from threadmill.sources.tsv import tsv_format

# File name template, formatted with the theme's comment, post and user counts.
STAMPED_NAME = "user_summary_%dcomments_%dposts_%dusers.tsv"


def summarize_cleaned(
    spark: SparkSession, root: str, themes: Themes, single_file: bool = True
) -> DataFrame:
    """Summarise the themes' cleaned files by author, including duplicates and deleted authors."""
    themes = normalize_themes(themes)
    stats = materialize(
        activity.author_stats(
            read_cleaned(spark, root, themes, COMMENTS, ["author", "link_id"]),
            read_cleaned(spark, root, themes, SUBMISSIONS, ["author", "id"]),
        )
    )
    summary = activity.user_summary_all(stats)
    totals = activity.dataset_totals(stats, count_null_author=False)
    return write_stamped_summary(summary, totals, root, themes, single_file)


def summarize_stored(
    spark: SparkSession, root: str, themes: Themes, single_file: bool = True
) -> DataFrame:
    """Summarise the stored, deduplicated tables by author for the given themes."""
    themes = normalize_themes(themes)
    comments, posts = (
        table.read(themes) for table in Store(spark, root).tables().values()
    )
    stats = materialize(activity.author_stats(comments, posts))
    summary = activity.user_summary_stored(stats)
    totals = activity.dataset_totals(stats, count_null_author=True)
    return write_stamped_summary(summary, totals, root, themes, single_file)


def write_stamped_summary(
    summary: DataFrame,
    totals: DataFrame,
    root: str,
    themes: Themes = (),
    single_file: bool = True,
) -> DataFrame:
    """Write each theme's summary, sorted by user, and return it with its ``file_name``.

    A file is written for every theme in ``totals`` and for any extra ``themes`` with no records.
    File names are never collected to the driver: tasks compute them and move the files into place.
    """
    themes_table = pa.table({"theme": pa.array(normalize_themes(themes), pa.string())})
    themes_df = totals.sparkSession.createDataFrame(themes_table)
    all_totals_df = totals.unionByName(themes_df, allowMissingColumns=True)
    file_name = F.format_string(
        STAMPED_NAME, *map(total, ("comment_count", "post_count", "user_count"))
    )
    file_names_df = small_side(
        all_totals_df.groupBy("theme").agg(file_name.alias("file_name"))
    )
    paths = file_names_df.select("theme", theme_path_column(root, F.col("file_name")))
    stat_columns = {
        column: column for column in summary.columns if column in activity.STAT_COLUMNS
    }
    text_format = tsv_format({"author": "user", **stat_columns})
    write_theme_files(summary, root, paths, text_format, ["author"], single_file)
    return summary.join(file_names_df, "theme")
