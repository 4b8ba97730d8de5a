"""Parse raw lines into cleaned records with a fixed schema and nulls for missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.json_text import extract_raw_value, canonicalize_json
from threadmill.functions.json_values import as_type
from threadmill.operators.parsing import (
    drop_parsed_json_lines,
    parse_records,
    select_records,
)
from threadmill.schemas import Field, RecordKind, ValueType
from threadmill.scratch import materialize


class MissingFieldsError(ValueError):
    """Raised when fields are absent from every record, which suggests the wrong input file."""

    def __init__(self, field_names: list[str]) -> None:
        super().__init__(f"no record has the field(s): {', '.join(field_names)}")
        self.field_names = field_names


def parse_and_clean(lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Add ``outcome`` and cleaned fields to every line. Only rejected lines keep their raw text."""
    typed_columns = {field.name: cleaned_value(field) for field in kind.fields}
    return drop_parsed_json_lines(
        parse_records(lines, kind.field_names).withColumns(typed_columns)
    )


def cleaned_value(field: Field) -> Column:
    """Convert a parsed field to its cleaned form. Nested JSON numbers come from ``json_line``."""
    value = F.col(field.name)
    if field.value_type is ValueType.JSON:
        return canonicalize_json(
            extract_raw_value(F.col("json_line"), field.name, value)
        )
    return as_type(value, field.value_type)


def clean_lines(lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Parse raw lines into cleaned records, dropping blank and rejected lines."""
    return select_records(parse_and_clean(lines, kind))


def clean_strictly(lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Run :func:`clean_lines` and fail fast if any field is absent from every record."""
    cleaned = materialize(clean_lines(lines, kind))
    require_fields(cleaned, lines, kind)
    return cleaned


def require_fields(cleaned: DataFrame, lines: DataFrame, kind: RecordKind) -> None:
    """Raise :class:`MissingFieldsError` for fields absent from every record in ``lines``.

    An explicit null counts as present. Cleaning loses that distinction, so the lines are
    reparsed, but only if ``cleaned`` has an all-null field.
    """
    null_fields = _find_all_null_columns(cleaned, kind.field_names)
    if null_fields and (
        missing := _find_all_null_columns(
            parse_records(lines, null_fields), null_fields
        )
    ):
        raise MissingFieldsError(missing)


def _find_all_null_columns(df: DataFrame, columns: list[str]) -> list[str]:
    counts = df.agg(*map(F.count, columns)).first()
    return [name for name, count in zip(columns, counts) if not count]
