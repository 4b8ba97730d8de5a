"""Parse a ``json_line`` column into raw fields and identify malformed lines."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from threadmill.functions.text import is_utf8

RECORD = "record"
BLANK = "blank"
REJECTED = "rejected"

# Sentinel key, generated randomly per process so it cannot collide with an input key.
_MARKER = f"marker_{uuid.uuid4().hex}"
_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_syntax_error",
}


class MalformedLineError(ValueError):
    """Raised in strict mode when a line is neither blank nor a single JSON object."""


def parse_records(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add each line's ``outcome`` and one VARIANT column per named top-level key.

    No rows are dropped. A field is SQL NULL if the key is missing or the line is not a valid
    record, and a variant null for a JSON ``null``. Other keys are skipped without being decoded.
    """
    schema = StructType(
        [StructField(name, VariantType()) for name in [*field_names, _MARKER]]
    )
    outcome = (
        F.when(F.isnotnull("record"), RECORD)
        .when(is_blank(), BLANK)
        .otherwise(REJECTED)
    )
    return _with_record(lines, schema).select(
        *lines.columns,
        outcome.alias("outcome"),
        *(F.col("record")[name].alias(name) for name in field_names),
    )


def parse_or_fail(lines: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Add the parsed ``fields``, failing the job if a line is not exactly one JSON object."""
    parsed = _with_record(
        lines, StructType([*fields, StructField(_MARKER, VariantType())])
    )
    error = F.raise_error(
        F.concat(F.lit("malformed line: "), F.left("json_line", F.lit(200)))
    )
    # The generator blocks pushdown of field filters, which could otherwise hide malformed lines.
    validated = F.inline(F.array(F.coalesce("record", error)))
    return parsed.select(*lines.columns, validated).drop(_MARKER)


def is_blank() -> Column:
    """Check whether ``json_line`` is empty or contains only whitespace."""
    return ~F.col("json_line").startswith("{") & (
        F.btrim("json_line", F.lit(" \t\r\n")) == ""
    )


def parse_all_keys(lines: DataFrame, as_text: bool = False) -> DataFrame:
    """Keep valid records and add ``record``, a map of every top-level key to its value.

    Values are VARIANT, or strings if ``as_text`` is set. Duplicate keys appear in the map once
    per occurrence, in input order.
    """
    parsed = _with_record(
        lines, MapType(StringType(), StringType() if as_text else VariantType())
    )
    return parsed.where(F.col("record").isNotNull())


def drop_parsed_json_lines(parsed: DataFrame) -> DataFrame:
    """Null out ``json_line`` for all but rejected lines to reduce the cost of materializing."""
    return parsed.withColumn(
        "json_line", F.when(F.col("outcome") == REJECTED, F.col("json_line"))
    )


def select_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records, without the ``outcome`` and ``json_line`` columns."""
    return parsed.where(F.col("outcome") == RECORD).drop("outcome", "json_line")


def select_rejects(parsed: DataFrame) -> DataFrame:
    """Return the theme, line number and raw text of each malformed, non-blank line."""
    return parsed.where(F.col("outcome") == REJECTED).select(
        "theme", "line_no", "json_line"
    )


def outcome_counts() -> list[Column]:
    """Return aggregate expressions for ``records``, ``blank_lines`` and ``rejected_lines``."""
    names = {RECORD: "records", BLANK: "blank_lines", REJECTED: "rejected_lines"}
    return [
        F.count_if(F.col("outcome") == outcome).alias(name)
        for outcome, name in names.items()
    ]


def require_no_rejects(parsed: DataFrame) -> None:
    """Raise :class:`MalformedLineError` if any line was rejected, reporting the first one."""
    count, first = (
        select_rejects(parsed)
        .agg(F.count("*"), F.min(F.struct("theme", "line_no")))
        .first()
    )
    if count:
        raise MalformedLineError(
            f"{count} malformed line(s); the first is line {first.line_no} of {first.theme}"
        )


def _with_record(lines: DataFrame, record_type: DataType) -> DataFrame:
    """Add ``record``: the parsed line if it is exactly one JSON object, otherwise null.

    Spark's parser stops after the first value, so it would accept two concatenated records and
    silently drop the second. To detect this, the line is wrapped in an array and followed by a
    marker. It is a single object only if the marker is the second of exactly two elements.
    """
    # Spark has no per-call option to keep the last value of a duplicate nested key.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    wrapped = F.concat(
        F.lit(f'{{"{_MARKER}":['), "json_line", F.lit(f',{{"{_MARKER}":0}}]}}')
    )
    schema = (
        StructType()
        .add(_MARKER, ArrayType(record_type))
        .add("_syntax_error", StringType())
    )
    decoded = F.from_json(
        F.when(is_utf8(F.col("json_line")), wrapped), schema, _STANDARD_JSON
    )
    # Filters are not pushed through a generator, so ``inline`` ensures each line is parsed once.
    parsed = lines.select("*", F.inline(F.array(decoded)))

    values = F.col(_MARKER)
    marker_is_second = (F.size(values) == 2) & F.get(values, 1)[_MARKER].isNotNull()
    record = F.when(
        F.col("_syntax_error").isNull() & marker_is_second, F.get(values, 0)
    )
    return parsed.select(*lines.columns, record.alias("record"))
