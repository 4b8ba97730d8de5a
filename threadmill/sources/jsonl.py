"""Read and write JSON Lines files: raw dumps, cleaned records and rejected lines."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, VariantType

from threadmill.functions.json_text import extract_raw_value, is_single_json_value
from threadmill.functions.numbers import to_exact_integer
from threadmill.operators.parsing import is_blank, parse_or_fail, select_rejects
from threadmill.schemas import Field, RecordKind, ValueType
from threadmill.session import listing_in_bulk
from threadmill.sources.layout import Themes, cleaned_paths, rejected_paths
from threadmill.sources.positions import (
    RUN,
    number_lines,
    theme_from_file_path,
    with_block_position,
)
from threadmill.sources.theme_files import (
    SortOrder,
    TextFormat,
    write_file,
    write_theme_files,
)

# Spark omits null fields by default, which would make a later load apply its defaults.
_WRITE_NULLS = {"ignoreNullFields": "false"}
_MEDIA = "media"


def scan_lines(spark: SparkSession, paths: Iterable[str], theme: Column) -> DataFrame:
    """Read each line as ``theme``, ``json_line`` and its block position. Only LF ends a line."""
    with listing_in_bulk(spark):
        scan_df = spark.read.text(list(paths), lineSep="\n")
    return with_block_position(
        scan_df.select(theme.alias("theme"), F.col("value").alias("json_line"))
    )


def read_jsonl(
    spark: SparkSession, paths: str | Iterable[str], kind: RecordKind
) -> DataFrame:
    """The kind's fields from files of cleaned records. A malformed line fails the job.

    Integers and flags are read as VARIANT first, because files cleaned by other tools hold
    ``5.0`` or ``false`` in integer fields. ``media`` is the very text that the line has.
    """
    lines_df = _scan_non_blank_lines(
        spark, [paths] if isinstance(paths, str) else paths
    )
    return _parse_cleaned(lines_df, kind.fields)


def read_cleaned(
    spark: SparkSession,
    root: str,
    themes: Themes,
    kind: RecordKind,
    field_names: Sequence[str] | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Read the themes' cleaned records: ``theme``, the fields and, if ``numbered``, ``line_no``.

    Pass ``field_names`` to avoid parsing unused fields.
    """
    if numbered:
        return number_lines(scan_cleaned(spark, root, themes, kind, field_names)).drop(
            RUN
        )
    return _parse_cleaned(
        _scan_cleaned_lines(spark, root, themes, kind),
        _select_fields(kind, field_names),
    )


def scan_cleaned(
    spark: SparkSession,
    root: str,
    themes: Themes,
    kind: RecordKind,
    field_names: Sequence[str] | None = None,
) -> DataFrame:
    """Like :func:`read_cleaned`, with each record's block position. Nothing is materialized."""
    lines_df = with_block_position(_scan_cleaned_lines(spark, root, themes, kind))
    return _parse_cleaned(lines_df, _select_fields(kind, field_names))


def line_format(line: Column | str) -> TextFormat:
    """Return a format that writes ``line`` verbatim for each row."""
    return TextFormat(
        [line], DataFrameWriter.text, line=lambda text: F.concat_ws("", text)
    )


def object_format(columns: Sequence[str]) -> TextFormat:
    """Return a format with one JSON object per row, explicit nulls and unescaped non-ASCII text."""
    return line_format(_to_json_object(columns))


def record_format(kind: RecordKind) -> TextFormat:
    """Return a format that writes one cleaned record per row."""
    return line_format(record_line(kind))


def record_line(kind: RecordKind) -> Column:
    """Serialize the fields of ``kind`` as a JSON object, embedding ``media`` as raw nested JSON."""
    values = [_serialize_field(field).alias(field.name) for field in kind.fields]
    if _MEDIA not in kind.field_names:
        return _to_json_object(values)
    media_index = kind.field_names.index(_MEDIA)
    before, after = (
        F.btrim(_to_json_object(v), F.lit("{}"))
        for v in (values[:media_index], values[media_index + 1 :])
    )
    return F.format_string(
        f'{{%s,"{_MEDIA}":%s,%s}}', before, _to_nested_json(F.col(_MEDIA)), after
    )


def write_jsonl(
    records_df: DataFrame,
    path: str,
    kind: RecordKind,
    order: SortOrder = (),
    single_file: bool = False,
) -> None:
    """Overwrite ``path`` with the cleaned records as JSON Lines."""
    write_file(records_df, path, record_format(kind), order, single_file)


def write_cleaned(
    records_df: DataFrame,
    root: str,
    themes: Themes,
    kind: RecordKind,
    single_file: bool = False,
) -> None:
    """Overwrite each theme's cleaned file, preserving line order."""
    paths = cleaned_paths(root, themes, kind)
    write_theme_files(
        records_df, root, paths, record_format(kind), ["line_no"], single_file
    )


def write_rejects(
    parsed_df: DataFrame, root: str, themes: Themes, kind: RecordKind
) -> None:
    """Overwrite each theme's file of rejected lines and line numbers, unless it never had any."""
    paths = rejected_paths(root, themes, kind)
    text_format = object_format(["line_no", "json_line"])
    write_theme_files(
        select_rejects(parsed_df),
        root,
        paths,
        text_format,
        ["line_no"],
        even_if_empty=False,
    )


def _scan_cleaned_lines(
    spark: SparkSession, root: str, themes: Themes, kind: RecordKind
) -> DataFrame:
    scan_df = _scan_non_blank_lines(spark, cleaned_paths(root, themes, kind).values())
    return scan_df.select(theme_from_file_path(spark, root).alias("theme"), "json_line")


def _select_fields(kind: RecordKind, field_names: Sequence[str] | None) -> list[Field]:
    return [
        field
        for field in kind.fields
        if field_names is None or field.name in field_names
    ]


def _scan_non_blank_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    with listing_in_bulk(spark):
        scan_df = spark.read.schema("json_line string").text(list(paths), lineSep="\n")
    return scan_df.where(~is_blank())


def _parse_cleaned(lines_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    read_fields = [StructField(field.name, _json_read_type(field)) for field in fields]
    typed_cols = {field.name: _cast_to_cleaned_type(field) for field in fields}
    return (
        parse_or_fail(lines_df, read_fields).withColumns(typed_cols).drop("json_line")
    )


def _to_json_object(columns: Sequence[Column | str]) -> Column:
    return F.to_json(F.struct(*columns), _WRITE_NULLS)


def _to_nested_json(text: Column) -> Column:
    """Return single-line JSON. Text that is not one JSON value is quoted to keep the line valid."""
    single_line = F.when(is_single_json_value(text), F.translate(text, "\r\n", "  "))
    return F.coalesce(single_line, F.to_json(text.cast("variant")), F.lit("null"))


def _serialize_field(field: Field) -> Column:
    value = F.col(field.name)
    if field.value_type is ValueType.REAL:
        return F.coalesce(
            to_exact_integer(value).cast("variant"), value.cast("variant")
        )
    return value


def _json_read_type(field: Field) -> DataType:
    return field.cleaned_type if field.value_type is ValueType.TEXT else VariantType()


def _cast_to_cleaned_type(field: Field) -> Column:
    value = F.col(field.name)
    if field.value_type is ValueType.JSON:
        return extract_raw_value(F.col("json_line"), field.name, value)
    return value.try_cast(field.cleaned_type)
