"""Normalize raw lines or cleaned records to the schema of the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions import stored_values
from threadmill.operators.parsing import drop_parsed_json_lines, parse_records
from threadmill.schemas import COMMENTS, SUBMISSIONS, Field, RecordKind, ValueType

# Raw value converters for the fields that are never stored as null.
_NON_NULL_CONVERTERS = {
    COMMENTS: {"edited": stored_values.comment_edited},
    SUBMISSIONS: {
        "is_self": stored_values.flag_to_int,
        "over_18": stored_values.flag_to_int,
        "media": stored_values.media_text,
        "edited": stored_values.post_edited,
        "stickied": stored_values.stickied_state,
    },
}


def parse_and_normalize(lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Add ``outcome`` and normalized fields to every raw line, using defaults for missing keys."""

    def to_stored(field: Field) -> Column:
        value = F.col(field.name)
        if field.name in _NON_NULL_CONVERTERS[kind]:
            return _NON_NULL_CONVERTERS[kind][field.name](value)
        return stored_values.default_if_absent(value, field.value_type, field.if_absent)

    parsed = parse_records(lines, kind.field_names)
    return drop_parsed_json_lines(
        parsed.withColumns({field.name: to_stored(field) for field in kind.fields})
    )


def normalize_cleaned(cleaned: DataFrame, kind: RecordKind) -> DataFrame:
    """Convert cleaned fields to their stored form.

    Cleaned records have no missing keys, so only the non-nullable fields change.
    """

    def to_stored(field: Field) -> Column:
        value = F.col(field.name)
        if field.value_type is ValueType.JSON:
            return stored_values.media_or_unknown(value)
        return F.coalesce(value.cast(field.stored_type), F.lit(field.if_absent))

    return cleaned.withColumns(
        {
            field.name: to_stored(field)
            for field in kind.fields
            if field.name in _NON_NULL_CONVERTERS[kind]
        }
    )


def stored_to_cleaned(stored: DataFrame, kind: RecordKind) -> DataFrame:
    """Reverse :func:`normalize_cleaned`, except that a flag stored as 0 always becomes false."""

    def to_cleaned(field: Field) -> Column:
        value = F.col(field.name)
        nullable_value = (
            F.nullif(value, F.lit(field.if_absent)) if field.if_absent else value
        )
        return nullable_value.cast(field.cleaned_type)

    return stored.withColumns(
        {
            field.name: to_cleaned(field)
            for field in kind.fields
            if field.name in _NON_NULL_CONVERTERS[kind]
        }
    )
