"""Consolidate theme folders into the Parquet tables that the reports query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators.skew import small_side
from threadmill.schemas import KINDS, LINE_SCHEMA
from threadmill.sources.archive import Archive
from threadmill.sources.dumps import read_dumps
from threadmill.sources.jsonl import read_cleaned
from threadmill.sources.layout import Themes, normalize_themes
from threadmill.sources.parquet import replace_table

_LINES_PER_THEME = 10**12


def build_archive(
    spark: SparkSession, root: str, themes: Themes, folder: str, with_raw: bool = False
) -> Archive:
    """Overwrite the cleaned tables in ``folder`` and, if ``with_raw``, the raw tables too.

    Line numbers must be unique within a table, so each theme is offset into its own range, in the
    order of ``themes``. The last twelve digits preserve the line number in the theme's file.
    """
    themes, archive = normalize_themes(themes), Archive(spark, folder)
    offsets = [(theme, index * _LINES_PER_THEME) for index, theme in enumerate(themes)]
    offsets_df = small_side(
        spark.createDataFrame(offsets, "theme string, start bigint")
    )

    def offset_line_numbers(df: DataFrame) -> DataFrame:
        return df.join(offsets_df, "theme").withColumn(
            "line_no", F.col("start") + F.col("line_no")
        )

    for kind in KINDS:
        records = offset_line_numbers(
            read_cleaned(spark, root, themes, kind, numbered=True)
        )
        replace_table(records.to(kind.cleaned_schema), archive.cleaned_path(kind))
        if with_raw:
            lines = offset_line_numbers(read_dumps(spark, root, themes, kind))
            replace_table(lines.to(LINE_SCHEMA), archive.raw_path(kind))
    return archive
