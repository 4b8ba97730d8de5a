"""Test distributed single-file writes and publishing under task failures."""

from __future__ import annotations

from itertools import count

import pyarrow.fs
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    generate_all_strings,
    generate_rows,
    read_output_lines,
    list_part_files,
    read_output_tsv,
    collect_tuples,
    write_lines,
)
from tests.costs import measured
from threadmill.filesystem import FileSystem
from threadmill.operators import activity
from threadmill.plans.counts import POST_COUNT_FILE
from threadmill.plans.summaries import write_stamped_summary
from threadmill.sources import theme_files
from threadmill.sources.jsonl import line_format
from threadmill.sources.layout import encode_theme, encode_theme_column, theme_paths
from threadmill.sources.parts import PublishSpec, ExecutorFileSystem
from threadmill.sources.tsv import read_tsv, tsv_format, write_tsv


class FailingFileSystem(ExecutorFileSystem):
    """Local filesystem that simulates a task failure after a given number of mutating operations."""

    def __init__(self, fail_after: int) -> None:
        super().__init__(pyarrow.fs.LocalFileSystem())
        self.left = fail_after
        for name in ("write_text", "join", "rename", "remove"):
            setattr(self, name, self.counted(getattr(self, name)))

    def counted(self, operation):
        def wrapper(*args):
            operation(*args)
            self.left -= 1
            if self.left == 0:
                raise SystemExit

        return wrapper


def test_single_file_tsv_matches_concatenated_sorted_parts(
    spark, tmp_path, like_a_cluster
):
    df = generate_rows(spark, 3_000).toDF("#n", 'two\n"lines"', "é")
    for name, single_file in (("parts", False), ("plain", True)):
        write_tsv(
            df, str(tmp_path / name), order=[F.desc("#n")], single_file=single_file
        )
    header = b'"#n"\t"two\n""lines"""\t' + "é\n".encode()
    bodies = [
        part.read_bytes().removeprefix(header)
        for part in list_part_files(tmp_path / "parts")
    ]
    assert len(bodies) == 3 and (tmp_path / "plain").read_bytes() == header + b"".join(
        bodies
    )
    assert [int(row[0]) for row in read_output_tsv(tmp_path / "plain")[1:]] == [
        *reversed(range(3_000))
    ]


def test_file_is_readable_after_repeated_overwrites(spark, tmp_path, like_a_cluster):
    path = tmp_path / "out.tsv"
    for row_count in (1, 900, 0, 1, 900):
        if row_count == 900 and (tmp_path / "_replaced").exists():
            path.unlink()
        df = generate_rows(spark, row_count)
        write_tsv(df, str(path), order=["line_no"], single_file=True)
        assert read_output_tsv(path)[0] == df.columns
        assert len(read_tsv(spark, str(path), df.schema).collect()) == row_count


@pytest.mark.parametrize("single_file", [True, False])
@pytest.mark.parametrize(
    "parts",
    [[], ["part-0"], ["part-9", "part-10"], ["run=01/part-7", "run=02/part-3"]],
    ids=str,
)
def test_publish_recovers_from_failure_after_any_step(tmp_path, parts, single_file):
    spec = PublishSpec(
        "head\n", single_file, even_if_empty=True, retired="_replaced/{}"
    )
    for fail_after in count(1):
        root = tmp_path / str(fail_after)
        target = write_lines(root / "target", ["earlier"])
        for name in parts:
            write_lines(root / "staged" / name, ["head", name])
        filesystems = [FailingFileSystem(fail_after), FailingFileSystem(-1)]
        for fs in filesystems:
            try:
                spec.publish(fs, str(root / "staged"), str(target))
            except SystemExit:
                continue
        assert target.is_file() == single_file
        assert read_output_tsv(target) == [[line] for line in ["head", *parts]]
        assert read_output_lines(root / "_replaced/target") == ["earlier"]
        if filesystems[0].left:
            break


def test_encode_theme_column_matches_encode_theme(spark):
    themes = ["", *generate_all_strings("a_.~*+ %7E/é😀", 3), *map(chr, range(256))]
    df = spark.createDataFrame(zip(themes), "theme string")
    actual = dict(collect_tuples(df, "theme", encode_theme_column(F.col("theme"))))
    assert actual == {theme: encode_theme(theme) for theme in themes}


def test_summaries_are_named_and_published_on_executors(spark, tmp_path, monkeypatch):
    records_df = generate_rows(
        spark, 300, theme="concat('_', n % 60)", author="string(n)", link_id="'p'"
    )
    stats_df = activity.author_stats(records_df, records_df.where("line_no < 60"))
    collected_rows = []
    original_collect = type(stats_df).collect
    monkeypatch.setattr(
        type(stats_df),
        "collect",
        lambda df: collected_rows.extend(original_collect(df)),
    )
    monkeypatch.delattr(FileSystem, "rename")
    totals_df = activity.dataset_totals(stats_df, count_null_author=False)
    write_stamped_summary(stats_df, totals_df, str(tmp_path), ["_0", "none"])

    assert collected_rows == []
    assert (
        len(list(tmp_path.glob("%5F*/user_summary_5comments_1posts_5users.tsv"))) == 60
    )
    assert (
        len(read_output_tsv(tmp_path / "none/user_summary_0comments_0posts_0users.tsv"))
        == 1
    )


def test_small_files_avoid_one_part_and_task_per_file(spark, tmp_path):
    df = generate_rows(
        spark, 600, theme="string(n % 300)", author="md5(string(n))", post_count="n"
    )
    root = str(tmp_path)
    themes = list(map(str, range(300)))
    with measured(spark) as metrics:
        POST_COUNT_FILE.write(df, root, themes, ["line_no"], single_file=True)
        actual = collect_tuples(POST_COUNT_FILE.read(spark, root, themes))
    assert sorted(actual) == sorted(collect_tuples(df, "theme", "author", "post_count"))
    assert metrics["numCompleteTasks"] < 100 and metrics["outputBytes"] < 10_000


@pytest.mark.parametrize("is_tsv", [True, False])
def test_direct_small_file_writes_match_spark_writer_output(
    spark, tmp_path, monkeypatch, is_tsv
):
    texts = [
        None,
        "",
        "long" * 100_000,
        *generate_all_strings('\t\n\r"\\ #\0\uffffé', 3),
    ]
    rows = [(str(n % 7), text, n) for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "theme string, author string, n int")
    output_format = (
        tsv_format({"author": "Author", "n": "#n"}) if is_tsv else line_format("author")
    )

    def write_and_read_bytes(threshold: int) -> dict[str, bytes]:
        monkeypatch.setattr(theme_files, "MANY_FILES", threshold)
        root = tmp_path / str(threshold)
        paths = theme_paths(str(root), map(str, range(8)), "out")
        theme_files.write_theme_files(
            df, str(root), paths, output_format, [F.desc("n")], True
        )
        return {path.name: path.read_bytes() for path in root.glob("*/*_out")}

    direct_output = write_and_read_bytes(0)
    assert len(direct_output) == 8 and direct_output == write_and_read_bytes(100)
