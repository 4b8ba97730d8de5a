"""Queries that expose the raw data after each cleaning and normalization step."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions import stored_values
from threadmill.functions.json_text import truncate_long_numbers
from threadmill.functions.json_values import json_type
from threadmill.operators import cleaning, normalizing, parsing
from threadmill.queries import sql_parts as sql
from threadmill.schemas import COMMENTS, SUBMISSIONS, RecordKind
from threadmill.sources.archive import Archive


def parse_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parse outcome and the JSON types of four fields for each raw comment line."""
    names = ["id", "created_utc", "score", "edited"]
    lines = Archive(spark, folder).raw(COMMENTS)
    truncated_df = lines.withColumn("json_line", truncate_long_numbers(lines.json_line))
    parsed_df = parsing.parse_records(truncated_df, names)
    type_columns = (json_type(F.col(name)).alias(f"{name}_type") for name in names)
    return parsed_df.select("line_no", "theme", "outcome", *type_columns)


PARSE_RECORDS_SQL = f"""
    SELECT line_no, theme,
        CASE WHEN record IS NOT NULL THEN 'record'
             WHEN regexp_full_match(json_line, '[ \\t\\r\\n]*') THEN 'blank'
             ELSE 'rejected' END AS outcome,
        {sql.type_name(sql.json_type_of("id"))} AS id_type,
        {sql.type_name(sql.json_type_of("created_utc"))} AS created_utc_type,
        {sql.type_name(sql.json_type_of("score"))} AS score_type,
        {sql.type_name(sql.json_type_of("edited"))} AS edited_type
    FROM raw_comments LEFT JOIN {sql.raw_records(COMMENTS)} USING (line_no, theme)"""


def clean_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Project raw comments to their 15 typed fields."""
    return cleaning.clean_lines(Archive(spark, folder).raw(COMMENTS), COMMENTS)


def strict_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw comments, failing if a field is missing from every record."""
    return cleaning.clean_strictly(Archive(spark, folder).raw(COMMENTS), COMMENTS)


CLEAN_COMMENTS_SQL = STRICT_COMMENTS_SQL = (
    f"SELECT * FROM {sql.cleaned_records(COMMENTS)}"
)


def clean_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Project raw submissions to their 21 typed fields."""
    return cleaning.clean_lines(Archive(spark, folder).raw(SUBMISSIONS), SUBMISSIONS)


def strict_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw submissions, failing if a field is missing from every record."""
    return cleaning.clean_strictly(Archive(spark, folder).raw(SUBMISSIONS), SUBMISSIONS)


CLEAN_SUBMISSIONS_SQL = STRICT_SUBMISSIONS_SQL = (
    f"SELECT * FROM {sql.cleaned_records(SUBMISSIONS)}"
)


def normalize_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize raw comments to the storage schema, without deduplicating."""
    return _read_normalized_records(spark, folder, COMMENTS)


NORMALIZE_COMMENTS_SQL = f"SELECT * FROM {sql.normalized_records(COMMENTS)}"


def normalize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize raw submissions to the storage schema, without deduplicating."""
    return _read_normalized_records(spark, folder, SUBMISSIONS)


NORMALIZE_POSTS_SQL = f"SELECT * FROM {sql.normalized_records(SUBMISSIONS)}"


def default_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Return three comment fields, one per type, with defaults for missing keys but not nulls."""
    names = ("author", "score", "ups")
    columns = (
        stored_values.default_if_absent(F.col(f.name), f.value_type, f.if_absent).alias(
            f.name
        )
        for f in COMMENTS.fields
        if f.name in names
    )
    return _read_raw_records(spark, folder, COMMENTS, *names).select(
        "line_no", *columns
    )


DEFAULT_IF_ABSENT_SQL = (
    f"SELECT line_no, author, score, ups FROM ({NORMALIZE_COMMENTS_SQL})"
)


def comment_edited(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized edit marker of each raw comment."""
    return _convert_raw_fields(
        spark, folder, COMMENTS, stored_values.comment_edited, "edited"
    )


COMMENT_EDITED_SQL = f"SELECT line_no, edited FROM ({NORMALIZE_COMMENTS_SQL})"


def post_edited(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized edit marker of each raw submission."""
    return _convert_raw_fields(
        spark, folder, SUBMISSIONS, stored_values.post_edited, "edited"
    )


POST_EDITED_SQL = f"SELECT line_no, edited FROM ({NORMALIZE_POSTS_SQL})"


def flag_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized is_self and over_18 flags of each raw submission."""
    return _convert_raw_fields(
        spark, folder, SUBMISSIONS, stored_values.flag_to_int, "is_self", "over_18"
    )


FLAG_TO_INT_SQL = f"SELECT line_no, is_self, over_18 FROM ({NORMALIZE_POSTS_SQL})"


def stickied_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized stickied state of each raw submission."""
    return _convert_raw_fields(
        spark, folder, SUBMISSIONS, stored_values.stickied_state, "stickied"
    )


STICKIED_STATE_SQL = f"SELECT line_no, stickied FROM ({NORMALIZE_POSTS_SQL})"


def media_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized media text of each raw submission."""
    return _convert_raw_fields(
        spark, folder, SUBMISSIONS, stored_values.media_text, "media"
    )


MEDIA_TEXT_SQL = f"SELECT line_no, media FROM ({NORMALIZE_POSTS_SQL})"


def _read_raw_records(
    spark: SparkSession, folder: str, kind: RecordKind, *names: str
) -> DataFrame:
    lines = Archive(spark, folder).raw(kind)
    return parsing.parse_records(lines, names).where(F.col("outcome") == parsing.RECORD)


def _read_normalized_records(
    spark: SparkSession, folder: str, kind: RecordKind
) -> DataFrame:
    parsed_df = normalizing.parse_and_normalize(Archive(spark, folder).raw(kind), kind)
    return parsing.select_records(parsed_df).to(kind.stored_schema)


def _convert_raw_fields(
    spark: SparkSession,
    folder: str,
    kind: RecordKind,
    convert: Callable[[Column], Column],
    *names: str,
) -> DataFrame:
    columns = (convert(F.col(name)).alias(name) for name in names)
    return _read_raw_records(spark, folder, kind, *names).select("line_no", *columns)
