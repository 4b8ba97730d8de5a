"""Read large TSV files in parallel, even when quoted cells contain line breaks.

Spark's CSV reader treats multiline files as unsplittable, since a task starting mid-file cannot
tell whether it is inside quotes. However, embedded quotes are doubled, so a line *toggles* the
quote state exactly when it has an odd number of quotes. The file is therefore scanned as plain
text, and a running total of toggles gives the quote state at the start of each block. Only
multiline records are shuffled, to be reassembled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from threadmill.operators.skew import small_side
from threadmill.scratch import materialize

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^\t"]*+)'
_BLOCK_COLUMNS = ["_file", "_block"]


def read_in_blocks(
    text_df: DataFrame, schema: StructType, metadata_cols: Sequence[Column]
) -> DataFrame:
    """Parse a text scan of TSV files into ``metadata_cols`` followed by the typed data columns."""
    metadata_names = text_df.select(*metadata_cols).columns
    lines_df = text_df.select(
        *metadata_cols,
        F.col("value").alias("_text"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    cells = _split_cells(F.col("_text"), len(schema))
    actual_headers = F.transform(cells, lambda cell: F.lower(_unquote(cell)))
    expected_headers = F.transform(F.lit(schema.names), F.lower)
    header_check = F.when(actual_headers == expected_headers, True).otherwise(
        _raise_schema_mismatch("header")
    )
    is_data_row = (F.col("_text") != "") & ~F.when(
        F.col("_is_header"), header_check
    ).otherwise(False)
    records_df = (
        _assemble_records(lines_df, metadata_names)
        .where(is_data_row)
        .withColumn("_cells", cells)
    )
    return records_df.select(
        *metadata_names,
        *(_parse_cell(F.col("_cells")[i], f) for i, f in enumerate(schema)),
    )


def _assemble_records(lines_df: DataFrame, metadata_names: list[str]) -> DataFrame:
    """Reassemble each record's full ``_text`` and flag each file's first record as its header."""
    toggles_df = materialize(_with_quote_toggles(lines_df), dense=True)
    block_stats = toggles_df.groupBy(*_BLOCK_COLUMNS).agg(
        F.sum("_turn").alias("turns"),
        F.min("_earlier").alias("in_task"),
        F.min(F.when(F.col("_text") != "", F.col("_row"))).alias("_first_row"),
    )
    prior_toggles = F.sum("turns").over(
        Window.partitionBy("_file").orderBy("_block")
    ) - F.col("turns")
    offsets = block_stats.select(
        *_BLOCK_COLUMNS,
        "_first_row",
        (prior_toggles - F.col("in_task")).alias("_shift"),
    )
    annotated_df = toggles_df.join(small_side(offsets), _BLOCK_COLUMNS).withColumns(
        {
            "_earlier": F.col("_earlier") + F.col("_shift"),
            "_is_header": (F.col("_block") == 0) & F.equal_null("_row", "_first_row"),
        }
    )
    is_single_line = (F.col("_turn") == 0) & (F.col("_earlier") % 2 == 0)
    sorted_lines = F.sort_array(F.collect_list(F.struct("_block", "_row", "_text")))
    record_text = F.array_join(sorted_lines["_text"], "\n").alias("_text")
    multiline_df = (
        annotated_df.where(~is_single_line)
        .groupBy(*metadata_names, "_file", F.shiftright("_earlier", 1))
        .agg(record_text, F.bool_or("_is_header").alias("_is_header"))
    )
    columns = [*metadata_names, "_text", "_is_header"]
    return (
        annotated_df.where(is_single_line)
        .select(columns)
        .union(multiline_df.select(columns))
    )


def _with_quote_toggles(lines_df: DataFrame) -> DataFrame:
    """Add each line's quote parity (``_turn``) and its task's prior toggle count (``_earlier``)."""

    def count_toggles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            toggles = (
                pc.count_substring(batch["_text"], '"').to_numpy().astype("int64") % 2
            )
            prior_toggles = pa.array(running_total + toggles.cumsum() - toggles)
            yield batch.append_column("_turn", pa.array(toggles)).append_column(
                "_earlier", prior_toggles
            )
            running_total += toggles.sum()

    toggle_fields = StructType.fromDDL("_turn bigint, _earlier bigint")
    return lines_df.mapInArrow(
        count_toggles, StructType([*lines_df.schema, *toggle_fields])
    )


def _split_cells(text: Column, num_cells: int) -> Column:
    """Split a record into exactly ``num_cells`` cells, without unquoting them."""
    quoted_cells = F.regexp_extract_all(
        F.concat(text, F.lit("\t")), F.lit(rf"({_CELL_PATTERN})\t"), 1
    )
    is_valid = text.rlike(
        rf"\A{_CELL_PATTERN}(?:\t{_CELL_PATTERN}){{{num_cells - 1}}}+\z"
    )
    cells = F.when(text.contains('"'), quoted_cells).otherwise(F.split(text, "\t"))
    return F.when(is_valid, cells).otherwise(_raise_schema_mismatch("row"))


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def _parse_cell(cell: Column, field: StructField) -> Column:
    value = _unquote(cell).try_cast(field.dataType)
    return F.when(
        ~cell.isin("", '""'), F.coalesce(value, _raise_schema_mismatch("row"))
    ).alias(field.name)


def _raise_schema_mismatch(record_type: str) -> Column:
    return F.raise_error(
        F.concat(F.lit(f"this {record_type} does not fit the TSV's schema: "), "_text")
    )
