"""Write sorted text output, as one file or one file per theme, in a single Spark write.

Rows are range-partitioned and sorted, so the parts of a large file are written in parallel. Publish
tasks then process each output: they concatenate its parts if a single file is requested, and move
it into place. Large single files are concatenated in parallel where the file system supports it.
No rows are collected to the driver, only the paths of those large files.

For small files, Spark's open and commit overhead far exceeds the cost of writing the rows. With
many themes, the small ones therefore bypass the writer and go directly to the publish tasks.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.filesystem import REPLACED_FOLDER, FileSystem, generate_unique_name
from threadmill.operators.skew import small_side
from threadmill.scratch import materialize_with_count
from threadmill.sources import parts, zst_decoder
from threadmill.sources.joining import bytes_per_task, concat_parts_on_executors
from threadmill.sources.layout import ThemePaths
from threadmill.sources.positions import RUN

cloudpickle.register_pickle_by_value(parts)
cloudpickle.register_pickle_by_value(zst_decoder)

SortOrder = Sequence[Column | str]

MANY_FILES = 64
SMALL_FILE_BYTES = 2**18

_THEME_KEY = "theme_key"
_FILES_PER_TASK = 256
# A sort writes one part per task, however large. Cap part size so concatenation can be distributed.
# Parts are also compressed, so the uncompressed text is written only once, to the final file.
_PARTS_TO_JOIN = {
    "maxRecordsPerFile": 25_000,
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}


@dataclass(frozen=True)
class TextFormat:
    """A text output format: the columns to write, the save function and each part's header line.

    ``line`` serializes a row's columns exactly as the writer would, without the trailing newline.
    """

    columns: Sequence[Column | str]
    save: Callable[[DataFrameWriter, str], None]
    header: str = ""
    line: Callable[..., Column] | None = None


def write_file(
    df: DataFrame,
    path: str,
    text: TextFormat,
    order: SortOrder = (),
    single_file: bool = False,
) -> None:
    """Overwrite ``path`` with a directory of sorted part files, or one file if ``single_file``."""
    spark, (root, name) = df.sparkSession, posixpath.split(path.rstrip("/"))
    with FileSystem(spark, path).staging_folder(root) as staging:
        _write_parts(df, f"{staging}/output", text, [], order, single_file)
        job = _table(
            spark, folder=[f"{posixpath.basename(staging)}/output"], target=[name]
        )
        _publish(
            job, root or ".", _build_publish_spec(text, single_file, even_if_empty=True)
        )


def write_theme_files(
    df: DataFrame,
    root: str,
    paths: ThemePaths,
    text: TextFormat,
    order: SortOrder,
    single_file: bool = False,
    even_if_empty: bool = True,
) -> None:
    """Overwrite each theme's output in ``paths``, all under ``root``, with its sorted rows.

    Each output is a directory of part files; ``single_file`` concatenates them into one file.
    Unless ``even_if_empty`` is set, an empty theme is written only to overwrite existing output.
    """
    spark = df.sparkSession
    if isinstance(paths, DataFrame):
        targets, num_themes = materialize_with_count(paths)
        targets = _repartition_by_theme(targets, num_themes)
    else:
        targets = _table(spark, theme=list(paths), path=list(paths.values()))
        num_themes = len(paths)
    if (
        num_themes > MANY_FILES
        and text.line
        and order
        and _is_executor_accessible(spark, root)
    ):
        df, small_themes = _split_small_themes(df, text, order, num_themes)
        targets = _repartition_by_theme(targets, num_themes).join(
            small_themes.hint("merge"), "theme", "left"
        )
    with FileSystem(spark, root).staging_folder(root) as staging:
        # Hash the theme to get a safe directory name, whatever characters it contains.
        keyed_df = df.withColumn(_THEME_KEY, F.md5("theme"))
        _write_parts(
            keyed_df, f"{staging}/output", text, [_THEME_KEY], order, single_file
        )
        partition_prefix = F.lit(f"{posixpath.basename(staging)}/output/{_THEME_KEY}=")
        jobs = targets.select(
            F.concat(partition_prefix, F.md5("theme")).alias("folder"),
            F.substr("path", F.lit(len(root.rstrip("/")) + 2)).alias("target"),
            _lines_or_empty(targets),
        )
        _publish(jobs, root, _build_publish_spec(text, single_file, even_if_empty))


def _split_small_themes(
    df: DataFrame, text: TextFormat, order: SortOrder, themes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of large themes, and each small ``theme`` with its serialized ``lines``."""
    line = F.concat(text.line(*text.columns), F.lit("\n"))
    theme_sizes = df.groupBy("theme").agg(F.sum(F.octet_length(line)).alias("size"))
    large_themes = small_side(
        theme_sizes.where(F.col("size") > SMALL_FILE_BYTES).select("theme")
    )
    row_number = F.row_number().over(Window.partitionBy("theme").orderBy(*order))
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "line")))
    small_themes = (
        _repartition_by_theme(df.join(large_themes, "theme", "left_anti"), themes)
        .select("theme", row_number.alias("place"), line.alias("line"))
        .groupBy("theme")
        .agg(F.array_join(sorted_lines["line"], "").cast("binary").alias("lines"))
    )
    return df.join(large_themes, "theme", "left_semi"), small_themes


def _repartition_by_theme(df: DataFrame, themes: int) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, themes // _FILES_PER_TASK), "theme")


def _lines_or_empty(jobs: DataFrame) -> Column:
    return F.col("lines") if "lines" in jobs.columns else F.lit(b"").alias("lines")


def _is_executor_accessible(spark: SparkSession, root: str) -> bool:
    try:
        zst_decoder.locate(FileSystem(spark, root).uri(root))
    except (pa.ArrowException, OSError):
        return False
    return True


def _write_parts(
    df: DataFrame,
    path: str,
    text: TextFormat,
    keys: list[str],
    order: SortOrder,
    single_file: bool,
) -> None:
    """Write sorted part files, partitioned by ``keys``.

    Rows that still have the ``RUN`` column from the scan can be sorted by line without a shuffle.
    """
    if RUN in df.columns and list(map(str, order)) == ["line_no"]:
        keys = [*keys, RUN]
        df = df.sortWithinPartitions(*keys, *order)
    elif order:
        df = df.orderBy(*keys, *order)
    writer = df.select(*keys, *text.columns).write.partitionBy(*keys)
    text.save(writer.options(**_PARTS_TO_JOIN) if single_file else writer, path)


def _publish(jobs: DataFrame, root: str, spec: parts.PublishSpec) -> None:
    """Publish each staged ``folder`` to its ``target``. Both are relative to ``root``.

    If Arrow fails, for example on an unsupported file system, the driver finishes the work with
    the session's file system client, fetching one partition of ``jobs`` at a time.
    """
    fs = FileSystem(jobs.sparkSession, root)
    uri = fs.uri(root)
    jobs = jobs.select("folder", "target", _lines_or_empty(jobs))
    parallel_concat = spec.single_file and uri.startswith("file:")
    if not _publish_on_executors(jobs, uri, spec, parallel_concat):
        for *paths, lines in jobs.toLocalIterator():
            spec.publish(fs, *(posixpath.join(root, path) for path in paths), lines)


def _publish_on_executors(
    jobs: DataFrame, uri: str, spec: parts.PublishSpec, parallel_concat: bool
) -> bool:
    """Run the publish ``jobs`` on executors and return whether all of them succeeded.

    With ``parallel_concat``, each large file is concatenated by multiple tasks.
    """
    spark = jobs.sparkSession
    max_task_bytes = bytes_per_task(spark)

    def publish_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def make_pending_job(
            folder: str = "", target: str = "", size: int = 0, error_message: str = ""
        ):
            fields = {
                "folder": folder,
                "target": target,
                "size": size,
                "obstacle": error_message,
            }
            return pa.RecordBatch.from_pylist([fields])

        for batch in batches:
            try:
                arrow_fs, base_path = zst_decoder.locate(uri)
                fs = parts.ExecutorFileSystem(arrow_fs)
                for job in batch.to_pylist():
                    folder, target = (
                        posixpath.join(base_path, job[k]) for k in ("folder", "target")
                    )
                    part_files = parts.list_parts(fs, folder) if parallel_concat else []
                    if (size := sum(map(fs.weight, part_files))) > max_task_bytes:
                        yield make_pending_job(folder, target, size)
                    else:
                        spec.publish(fs, folder, target, job["lines"])
            except (pa.ArrowException, OSError) as error:
                yield make_pending_job(error_message=repr(error))

    schema = "folder string, target string, size bigint, obstacle string"
    if not (pending_jobs := jobs.mapInArrow(publish_partition, schema).collect()):
        return True
    succeeded = not any(job.obstacle for job in pending_jobs)
    if large_jobs := [job for job in pending_jobs if job.size]:
        concat_parts_on_executors(
            spark, {job.folder: job.size for job in large_jobs}, spec
        )
        concatenated = _table(
            spark,
            folder=[j.folder for j in large_jobs],
            target=[j.target for j in large_jobs],
        )
        succeeded &= _publish_on_executors(
            concatenated.select("*", _lines_or_empty(concatenated)), uri, spec, False
        )
    return succeeded


def _build_publish_spec(
    text: TextFormat, single_file: bool, even_if_empty: bool
) -> parts.PublishSpec:
    backup_template = f"{REPLACED_FOLDER}/{{}}.{generate_unique_name()}"
    return parts.PublishSpec(text.header, single_file, even_if_empty, backup_template)


def _table(spark: SparkSession, **columns: list[str]) -> DataFrame:
    arrays = {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays))
