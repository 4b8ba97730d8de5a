"""Schemas for each record kind: the retained fields, their types and their load defaults.

A record passes through three stages:

* **raw**: one VARIANT per field, so that a missing key (SQL NULL) differs from a JSON null;
* **cleaned**: typed columns, with null for missing values;
* **stored**: same as cleaned, but booleans are integers and load defaults are applied.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Sentinel values for missing strings and numbers in the stored tables.
UNKNOWN_TEXT = "unknown"
UNKNOWN_NUMBER = -1

# Provenance columns: a record's community and its line number in that community's file.
ORIGIN_FIELDS = [StructField("line_no", LongType()), StructField("theme", StringType())]
LINE_SCHEMA = StructType([*ORIGIN_FIELDS, StructField("json_line", StringType())])


class ValueType(Enum):
    """The logical type of a field, regardless of how a dump encodes it."""

    TEXT = auto()
    INTEGER = auto()
    REAL = auto()
    FLAG = auto()
    JSON = auto()


_CLEANED_TYPES = {
    ValueType.TEXT: StringType(),
    ValueType.INTEGER: LongType(),
    ValueType.REAL: DoubleType(),
    ValueType.FLAG: BooleanType(),
    ValueType.JSON: StringType(),
}


@dataclass(frozen=True)
class Field:
    """A retained top-level JSON key. ``if_absent`` is the load default when the key is missing."""

    name: str
    value_type: ValueType
    if_absent: str | int | None

    @property
    def cleaned_type(self) -> DataType:
        return _CLEANED_TYPES[self.value_type]

    @property
    def stored_type(self) -> DataType:
        return LongType() if self.value_type is ValueType.FLAG else self.cleaned_type


@dataclass(frozen=True)
class RecordKind:
    """Comments or submissions: ``name`` appears in file names, ``table`` in the store."""

    name: str
    table: str
    text_field: str
    fields: tuple[Field, ...]

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def cleaned_schema(self) -> StructType:
        columns = [StructField(field.name, field.cleaned_type) for field in self.fields]
        return StructType([*ORIGIN_FIELDS, *columns])

    @property
    def stored_schema(self) -> StructType:
        ordered_fields = sorted(self.fields, key=lambda field: field.name != "id")
        columns = [
            StructField(field.name, field.stored_type) for field in ordered_fields
        ]
        return StructType([*ORIGIN_FIELDS, *columns])


# The 15 comment fields in the order of the cleaned files, each with its load default.
COMMENTS = RecordKind(
    name="comments",
    table="comments",
    text_field="body",
    fields=(
        Field("author", ValueType.TEXT, UNKNOWN_TEXT),
        Field("subreddit", ValueType.TEXT, UNKNOWN_TEXT),
        Field("link_id", ValueType.TEXT, UNKNOWN_TEXT),
        Field("parent_id", ValueType.TEXT, UNKNOWN_TEXT),
        Field("score", ValueType.INTEGER, UNKNOWN_NUMBER),
        Field("ups", ValueType.REAL, UNKNOWN_NUMBER),
        Field("downs", ValueType.REAL, UNKNOWN_NUMBER),
        Field("created_utc", ValueType.INTEGER, UNKNOWN_NUMBER),
        Field("body", ValueType.TEXT, ""),
        Field("id", ValueType.TEXT, None),
        Field("author_flair_text", ValueType.TEXT, ""),
        Field("controversiality", ValueType.INTEGER, UNKNOWN_NUMBER),
        Field("subreddit_id", ValueType.TEXT, ""),
        Field("retrieved_on", ValueType.REAL, UNKNOWN_NUMBER),
        Field("edited", ValueType.INTEGER, UNKNOWN_NUMBER),
    ),
)

# The 21 submission fields in the order of the cleaned files, each with its load default.
SUBMISSIONS = RecordKind(
    name="submissions",
    table="posts",
    text_field="selftext",
    fields=(
        Field("id", ValueType.TEXT, UNKNOWN_TEXT),
        Field("subreddit", ValueType.TEXT, UNKNOWN_TEXT),
        Field("subreddit_id", ValueType.TEXT, UNKNOWN_TEXT),
        Field("title", ValueType.TEXT, UNKNOWN_TEXT),
        Field("selftext", ValueType.TEXT, ""),
        Field("url", ValueType.TEXT, UNKNOWN_TEXT),
        Field("permalink", ValueType.TEXT, UNKNOWN_TEXT),
        Field("created_utc", ValueType.INTEGER, UNKNOWN_NUMBER),
        Field("score", ValueType.INTEGER, UNKNOWN_NUMBER),
        Field("num_comments", ValueType.INTEGER, UNKNOWN_NUMBER),
        Field("ups", ValueType.REAL, UNKNOWN_NUMBER),
        Field("downs", ValueType.REAL, UNKNOWN_NUMBER),
        Field("author", ValueType.TEXT, UNKNOWN_TEXT),
        Field("author_flair_text", ValueType.TEXT, UNKNOWN_TEXT),
        Field("is_self", ValueType.FLAG, 0),
        Field("domain", ValueType.TEXT, UNKNOWN_TEXT),
        Field("over_18", ValueType.FLAG, 0),
        Field("media", ValueType.JSON, UNKNOWN_TEXT),
        Field("edited", ValueType.INTEGER, UNKNOWN_NUMBER),
        Field("stickied", ValueType.FLAG, UNKNOWN_NUMBER),
        Field("distinguished", ValueType.TEXT, UNKNOWN_TEXT),
    ),
)

KINDS = (COMMENTS, SUBMISSIONS)
