"""Test parallel concatenation of part files into a single large file. All text is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.builders import (
    generate_rows,
    read_output_lines,
    read_output_tsv,
    write_lines,
)
from threadmill import COMMENTS
from threadmill.plans.clean import extract_to_tsv
from threadmill.sources import parts
from threadmill.sources.layout import theme_paths
from threadmill.sources.theme_files import write_theme_files
from threadmill.sources.tsv import tsv_format, write_tsv


@pytest.fixture(autouse=True)
def small_shares(settings, like_a_cluster):
    settings({"spark.sql.files.maxPartitionBytes": "16k"})


@pytest.fixture
def most_read(tmp_path, monkeypatch):
    """Return a function that reports the maximum part-file bytes opened by any single task."""
    log_path = str(tmp_path / "opened")

    class FileSystemSpy:
        def __init__(self, store):
            self.store = store

        def __getattr__(self, name):
            return getattr(object.__getattribute__(self, "store"), name)

        def open_input_stream(self, path, **options):
            with self.store.open_input_stream(path, **options) as part, open(
                log_path, "a"
            ) as log_file:
                log_file.write(
                    f"{TaskContext.get().taskAttemptId()} {len(part.read())} {path}\n"
                )
            return self.store.open_input_stream(path, **options)

    def init_with_spy(fs, store):
        fs._store = FileSystemSpy(store)

    def get_max_task_bytes() -> int:
        bytes_by_task = Counter()
        for task_id, size, _ in (
            line.split(" ", 2) for line in set(read_output_lines(tmp_path / "opened"))
        ):
            bytes_by_task[task_id] += int(size)
        return max(bytes_by_task.values())

    monkeypatch.setattr(parts.ExecutorFileSystem, "__init__", init_with_spy)
    return get_max_task_bytes


def test_extract_concatenation_is_split_across_tasks(spark, tmp_path, most_read):
    null_record = dict.fromkeys(COMMENTS.field_names)
    target = tmp_path / "out.tsv"
    bodies = [
        row.body
        for row in generate_rows(spark, 300, body="sha2(string(n), 512)").collect()
    ]
    bodies = [f'"{body}"\n\té' for body in bodies]
    source = write_lines(
        tmp_path / "raw", [null_record | {"body": body} for body in bodies]
    )
    extract_to_tsv(spark, str(source), str(target), COMMENTS)
    header, *rows = read_output_tsv(target)
    assert header == list(COMMENTS.field_names)
    assert [row[header.index("body")] for row in rows] == bodies
    assert target.is_file() and most_read() < 0.75 * target.stat().st_size


def test_write_with_mixed_file_sizes_overwrites_existing_output(
    spark, tmp_path, most_read
):
    theme_expr = "if(n = 0, 'small', if(n % 2 = 0, 'a b', '100%'))"
    df = generate_rows(spark, 1_201, theme=theme_expr, text="sha2(string(n), 512)")
    root = tmp_path / "é ="
    paths = theme_paths(str(root), ["small", "a b", "100%", "empty"], "x.tsv")
    write_lines(root / paths["a b"], ["earlier"] * 50_000)
    write_theme_files(
        df, str(root), paths, tsv_format({"text": "Text"}), ["line_no"], True
    )
    for theme, path in paths.items():
        expected = [row.text for row in df.collect() if row.theme == theme]
        assert read_output_lines(root / path) == ["Text", *expected]
    assert most_read() < (root / paths["a b"]).stat().st_size


@pytest.mark.parametrize("fault", ["dies", "refused", "lost"])
def test_output_is_complete_after_staging_write_failure(
    spark, tmp_path, monkeypatch, fault
):
    original_write = parts.SharedStagingFile.write
    fault_marker = tmp_path / "happened"

    def write_with_fault(staging_file, offset, chunks):
        if offset or TaskContext.get().attemptNumber():
            return original_write(staging_file, offset, chunks)
        fault_marker.touch()
        original_write(staging_file, offset, [next(chunks)[:99]])
        if fault == "dies":
            raise RuntimeError(fault)
        return fault == "lost"

    monkeypatch.setattr(parts.SharedStagingFile, "write", write_with_fault)
    df = generate_rows(spark, 600, text="sha2(string(n), 512)")
    path = tmp_path / "out.tsv"
    write_tsv(df, str(path), ["text"], ["line_no"], single_file=True)
    assert fault_marker.exists() and read_output_lines(path) == [
        "text",
        *(row.text for row in df.collect()),
    ]


def test_bytes_per_task_are_bounded_for_large_range_partition(
    spark, tmp_path, settings, most_read
):
    settings({"spark.sql.shuffle.partitions": "1"})
    df = generate_rows(spark, 200_000, score="n % 7")
    path = tmp_path / "sorted.tsv"
    write_tsv(
        df, str(path), ["line_no"], [F.desc("score"), "line_no"], single_file=True
    )
    expected_order = sorted(range(200_000), key=lambda n: -(n % 7))
    assert read_output_lines(path) == ["line_no", *map(str, expected_order)]
    assert path.is_file() and most_read() < 0.2 * path.stat().st_size


@pytest.mark.parametrize("ending", ["-c{:03}.csv", ".c{:03}.txt"])
def test_part_order_handles_over_1000_files_per_task(ending):
    template = "part-{:05}-0a1b2c3d-c123-4e5f-8a9b-c12345678901" + ending
    filenames = [
        template.format(task_id, index)
        for task_id in (0, 1)
        for index in (0, 101, 999, 1_000, 10_000)
    ]
    assert sorted(reversed(filenames), key=parts.part_order) == filenames
