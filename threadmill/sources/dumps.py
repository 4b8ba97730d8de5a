"""Raw dump readers. Each theme is read from ``<theme>_<kind>``, falling back to its ``.zst``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.filesystem import FileSystem
from threadmill.schemas import RecordKind
from threadmill.scratch import materialize
from threadmill.sources.jsonl import scan_lines
from threadmill.sources.layout import Themes, raw_paths
from threadmill.sources.positions import RUN, number_lines, theme_from_file_path
from threadmill.sources.zst import DumpFile, is_status_row, read_zst


class DamagedDumpError(ValueError):
    """An explicitly requested compressed dump cannot be fully decompressed."""


def read_dumps(
    spark: SparkSession,
    root: str,
    themes: Themes,
    kind: RecordKind,
    transform: Callable[
        [DataFrame, RecordKind], DataFrame
    ] = lambda lines, _kind: lines,
) -> DataFrame:
    """Read each dump once and return ``line_no``, ``theme`` and ``json_line`` for every line.

    The lines are materialized. ``transform`` may parse and project them first, but must
    preserve every row and pass through any columns it does not recognize.
    """
    plain, compressed = _find_dumps(
        FileSystem(spark, root), raw_paths(root, themes, kind), kind
    )
    dfs = []
    if plain or not compressed:
        lines = scan_lines(spark, plain, theme_from_file_path(spark, root))
        dfs.append(number_lines(transform(lines, kind)))
    if compressed:
        dfs.append(
            _require_undamaged(
                materialize(transform(read_zst(spark, compressed), kind))
            )
        )
    return reduce(lambda plain_df, zst_df: plain_df.drop(RUN).unionByName(zst_df), dfs)


def read_sources(
    spark: SparkSession,
    sources: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like :func:`read_dumps`, for arbitrary paths. Zero-based ``source_no`` replaces ``theme``."""
    if not sources or len(set(sources)) < len(sources):
        raise ValueError("name at least one source, and each only once")
    scans, compressed, dfs = [], [], []
    for path in sources:
        if not (fs := FileSystem(spark, path)).exists(path):
            raise FileNotFoundError(f"{path} does not exist")
        if path.endswith(".zst"):
            compressed.append(DumpFile(fs.uri(path), fs.size(path), theme=path))
        else:
            scans.append(scan_lines(spark, [path], F.lit(path)))
    if scans:
        dfs.append(number_lines(transform(reduce(DataFrame.union, scans))).drop(RUN))
    if compressed:
        dfs.append(
            _require_undamaged(materialize(transform(read_zst(spark, compressed))))
        )
    source_no = F.array_position(F.lit(list(sources)), F.col("theme")) - 1
    return (
        reduce(DataFrame.unionByName, dfs)
        .withColumn("source_no", source_no)
        .drop("theme")
    )


def _find_dumps(
    fs: FileSystem, paths: Mapping[str, str], kind: RecordKind
) -> tuple[list[str], list[DumpFile]]:
    plain, compressed = [], []
    for theme, path in paths.items():
        if fs.exists(path):
            plain.append(path)
        elif fs.exists(zst_path := f"{path}.zst"):
            compressed.append(
                DumpFile(fs.uri(zst_path), fs.size(zst_path), theme, kind)
            )
        else:
            raise FileNotFoundError(f"neither {path} nor {zst_path} exists")
    return plain, compressed


def _require_undamaged(df: DataFrame) -> DataFrame:
    corrupt_dump = df.where(is_status_row() & F.col("content_bytes").isNull()).first()
    if corrupt_dump:
        raise DamagedDumpError(
            f"the compressed dump of {corrupt_dump.theme} is damaged"
        )
    return df.where(~is_status_row()).drop("content_bytes", "digest")
