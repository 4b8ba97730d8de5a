"""Read and write TSV files with a header, minimal quoting and quotes escaped by doubling.

All strings round-trip unchanged, except that an empty string reads back as null.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.functions.numbers import format_double
from threadmill.session import listing_in_bulk, max_partition_bytes
from threadmill.sources.theme_files import SortOrder, TextFormat, write_file
from threadmill.sources.tsv_blocks import read_in_blocks

# Spark's defaults would trim spaces, escape quotes with a backslash and drop a NUL next to a quote.
_DIALECT = {
    "sep": "\t",
    "lineSep": "\n",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_tsv(
    spark: SparkSession,
    paths: str | Iterable[str],
    schema: StructType,
    metadata_cols: Sequence[Column] = (),
) -> DataFrame:
    """Read TSV files whose header must match ``schema``. A malformed row fails the job.

    Files too large for one task are read in parallel. ``metadata_cols`` are extra columns derived
    from the file's ``_metadata`` and placed before the data columns.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    with listing_in_bulk(spark):
        df = spark.read.schema(schema).csv(
            paths, multiLine=True, enforceSchema=False, mode="FAILFAST", **_DIALECT
        )
    is_large = F.col("_metadata.file_size") > max_partition_bytes(spark)
    if df.where(is_large).isEmpty():
        return df.select(*metadata_cols, "*")
    with listing_in_bulk(spark):
        lines_df = spark.read.text(paths, lineSep="\n")
    large_files_df = read_in_blocks(lines_df.where(is_large), schema, metadata_cols)
    return df.where(~is_large).select(*metadata_cols, "*").union(large_files_df)


def tsv_format(headers: Mapping[str, str]) -> TextFormat:
    """Build a TSV format from a mapping of column names to header names."""
    columns = [F.col(name).alias(header) for name, header in headers.items()]
    return TextFormat(columns, save_tsv, _format_header(headers.values()), _format_line)


def write_tsv(
    df: DataFrame,
    path: str,
    columns: Iterable[str] | None = None,
    order: SortOrder = (),
    single_file: bool = False,
) -> None:
    """Overwrite ``path`` with the given columns of ``df`` (all by default) as TSV.

    Sorting and writing stay parallel with ``single_file``, which only concatenates the parts.
    """
    names = list(columns or df.columns)
    dtypes = dict(df.dtypes)

    def format_column(name: str) -> Column:
        value = F.col(f"`{name}`")
        return format_double(value).alias(name) if dtypes[name] == "double" else value

    text_format = TextFormat(
        [format_column(name) for name in names], save_tsv, _format_header(names)
    )
    write_file(df, path, text_format, order, single_file)


def save_tsv(writer: DataFrameWriter, path: str) -> None:
    writer.csv(path, emptyValue="", **_DIALECT)


def _format_line(*cells: Column | str) -> Column:
    options = {name: str(value) for name, value in _DIALECT.items()}
    return F.to_csv(F.struct(*cells), {**options, "emptyValue": ""})


def _format_header(headers: Iterable[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="\t", lineterminator="\n").writerow(headers)
    return buffer.getvalue()
