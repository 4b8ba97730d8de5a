"""Convert raw VARIANT values to their stored-table representation, applying defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.functions.json_text import extract_raw_value, canonicalize_json
from threadmill.functions.json_values import (
    as_integer,
    as_json_text,
    as_type,
    is_missing,
)
from threadmill.functions.predicates import has_media
from threadmill.schemas import UNKNOWN_NUMBER, UNKNOWN_TEXT, ValueType


def default_if_absent(
    value: Column, value_type: ValueType, default: str | int | None
) -> Column:
    """Cast to ``value_type``, using ``default`` for an absent key. Explicit nulls stay null."""
    return F.when(value.isNull(), F.lit(default)).otherwise(as_type(value, value_type))


def flag_to_int(value: Column) -> Column:
    """Convert a boolean flag to 1 or 0, defaulting to 0 if missing."""
    return _integer_unless_missing(value, 0)


def stickied_state(value: Column) -> Column:
    """Return 1 for a pinned post, 0 for an unpinned post and -1 if the value is missing."""
    return _integer_unless_missing(value, UNKNOWN_NUMBER)


def post_edited(value: Column) -> Column:
    """Return a post's edit time in whole seconds, 1 or 0 for a boolean, or -1 if missing."""
    return _integer_unless_missing(value, UNKNOWN_NUMBER)


def comment_edited(value: Column) -> Column:
    """Return a comment's edit time if it is an integer, 1 or 0 for a boolean, otherwise -1."""
    is_integral = F.schema_of_variant(value).isin("BOOLEAN", "BIGINT")
    return F.when(is_integral, value.try_cast("bigint")).otherwise(UNKNOWN_NUMBER)


def media_text(value: Column) -> Column:
    """Extract a post's media JSON from ``json_line``, or ``unknown`` if empty or numerically zero."""
    media_json = canonicalize_json(
        extract_raw_value(F.col("json_line"), "media", value)
    )
    return media_or_unknown(
        F.when(~as_json_text(value).isin("0", "0.0", "-0.0"), media_json)
    )


def media_or_unknown(media_json: Column) -> Column:
    """Return already serialized media JSON, or ``unknown`` if it is null or empty."""
    return F.when(has_media(media_json), media_json).otherwise(UNKNOWN_TEXT)


def _integer_unless_missing(value: Column, default: int) -> Column:
    return F.when(is_missing(value), default).otherwise(as_integer(value))
