"""Sample files small enough to open in an editor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators.sampling import (
    HEAD_SIZE,
    RANDOM_SIZE,
    head_sample,
    random_sample,
)
from threadmill.schemas import RecordKind
from threadmill.scratch import materialize
from threadmill.sources.jsonl import line_format, read_cleaned, record_format
from threadmill.sources.layout import Themes, build_theme_paths_df, theme_paths
from threadmill.sources.theme_files import TextFormat, write_theme_files


def sample_cleaned(
    spark: SparkSession,
    root: str,
    themes: Themes,
    kind: RecordKind,
    size: int = HEAD_SIZE,
) -> DataFrame:
    """Write the head sample of each theme's cleaned file."""
    records = read_cleaned(spark, root, themes, kind, numbered=True)
    return write_head_samples(records, root, kind, size)


def write_head_samples(
    records: DataFrame,
    root: str,
    kind: RecordKind,
    size: int = HEAD_SIZE,
    themes: Themes | None = None,
) -> DataFrame:
    """Write each theme's first records to ``<theme>_<kind>.<size>.jsonl`` and return them."""
    sample_df = head_sample(records, size)
    return _write_sample(
        sample_df, root, f"{kind.name}.{size}.jsonl", record_format(kind), themes
    )


def write_random_samples(
    lines: DataFrame,
    root: str,
    kind: RecordKind,
    size: int = RANDOM_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Write random raw records, unchanged, to ``<theme>_<kind>.random.jsonl`` and return them."""
    sample_df = random_sample(lines, size, seed)
    return _write_sample(
        sample_df, root, f"{kind.name}.random.jsonl", line_format("json_line")
    )


def _write_sample(
    sample_df: DataFrame,
    root: str,
    suffix: str,
    text_format: TextFormat,
    themes: Themes | None = None,
) -> DataFrame:
    materialized_df = materialize(sample_df)
    paths = (
        build_theme_paths_df(materialized_df, root, suffix)
        if themes is None
        else theme_paths(root, themes, suffix)
    )
    write_theme_files(
        materialized_df, root, paths, text_format, ["line_no"], single_file=True
    )
    return materialized_df
