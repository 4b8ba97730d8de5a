"""Order, round trips and replacement of text files. Broken lines are made up for the tests."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import (
    generate_all_strings,
    to_jsonl_bytes,
    comments,
    compress,
    generate_rows,
    make_lines_df,
    read_output_lines,
    read_output_json,
    list_part_files,
    posts,
    read_output_tsv,
    collect_tuples,
    write_lines,
)
from threadmill import COMMENTS, SUBMISSIONS
from threadmill.analytics.profiles import cleaning_yield
from threadmill.filesystem import replacing
from threadmill.operators.parsing import MalformedLineError
from threadmill.plans.clean import clean_to_jsonl, extract_to_tsv
from threadmill.plans.counts import counts_to_tsv
from threadmill.plans.load import load_cleaned, load_raw
from threadmill.sources.dumps import DamagedDumpError
from threadmill.sources.jsonl import (
    line_format,
    read_cleaned,
    write_cleaned,
    write_jsonl,
)
from threadmill.sources.theme_files import write_theme_files
from threadmill.sources.tsv import read_tsv, tsv_format, write_tsv

MALFORMED_LINES = [{"id": "a"}, "", '{"id":', '{"id":\r"b"}']


def test_preserves_order_across_input_splits_and_part_files(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    root = str(tmp_path)
    row_counts = {"big": 5_000, "small": 10}
    for theme, row_count in row_counts.items():
        records = ({"score": n + 1, "body": "x" * (n // 99)} for n in range(row_count))
        write_lines(tmp_path / theme / f"{theme}_comments", records)

    cleaned_df = clean_to_jsonl(spark, root, row_counts, COMMENTS, single_file=False)
    assert cleaned_df.where("line_no != score").count() == 0
    assert len(list_part_files(tmp_path / "big/big_comments.jsonl")) > 1
    for theme, row_count in row_counts.items():
        written = read_output_json(tmp_path / theme / f"{theme}_comments.jsonl")
        assert [record["score"] for record in written] == list(range(1, row_count + 1))

    reloaded_df = read_cleaned(spark, root, row_counts, COMMENTS, numbered=True)
    assert reloaded_df.where("line_no = score").count() == sum(row_counts.values())

    part_file_lines = read_output_lines(tmp_path / "big/big_comments.jsonl")
    clean_to_jsonl(spark, root, row_counts, COMMENTS)
    assert (
        tmp_path / "big/big_comments.jsonl"
    ).read_text().splitlines() == part_file_lines


def test_quarantines_malformed_lines_from_plain_and_compressed_dumps(spark, tmp_path):
    write_lines(tmp_path / "plain/plain_comments", MALFORMED_LINES)
    (tmp_path / "packed").mkdir()
    (tmp_path / "packed/packed_comments.zst").write_bytes(
        compress(to_jsonl_bytes(MALFORMED_LINES))
    )

    clean_to_jsonl(spark, str(tmp_path), ["plain", "packed"], COMMENTS)
    for stem in ("plain/plain_comments", "packed/packed_comments"):
        assert [
            record["id"] for record in read_output_json(tmp_path / f"{stem}.jsonl")
        ] == ["a", "b"]
        rejected = read_output_json(tmp_path / f"{stem}.rejected.jsonl")
        assert rejected == [{"line_no": 3, "json_line": '{"id":'}]


def test_dry_run_matches_cleaning_output(spark, tmp_path):
    lines = [
        '{"title":"\\u00e9\\n","media":{"b":[1],"a":{}},"other":1}',
        "",
        "{",
        '{"ups":"5"}',
    ]
    dump = write_lines(tmp_path / "demo/demo_submissions", lines)
    clean_to_jsonl(spark, str(tmp_path), "demo", SUBMISSIONS, single_file=True)
    sizes = dump.stat().st_size, dump.with_suffix(".jsonl").stat().st_size
    assert collect_tuples(cleaning_yield(make_lines_df(spark, lines), SUBMISSIONS)) == [
        ("demo", 2, 1, 1, *sizes)
    ]


def test_truncated_dump_raises_error(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t/t_comments.zst").write_bytes(
        compress(to_jsonl_bytes(MALFORMED_LINES))[:-1]
    )
    with pytest.raises(DamagedDumpError):
        clean_to_jsonl(spark, str(tmp_path), "t", COMMENTS)


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, root: clean_to_jsonl(spark, root, "t", COMMENTS, strict=True),
        lambda spark, root: load_raw(spark, root, "t", COMMENTS, strict=True),
        lambda spark, root: extract_to_tsv(
            spark, f"{root}/t", f"{root}/o", COMMENTS, strict=True
        ),
    ],
    ids=["clean", "load", "extract"],
)
def test_strict_mode_fails_and_writes_nothing(spark, tmp_path, job):
    dump = write_lines(tmp_path / "t/t_comments", MALFORMED_LINES)
    with pytest.raises(MalformedLineError, match="line 3"):
        job(spark, str(tmp_path))
    assert set(tmp_path.rglob("*")) == {dump, dump.parent}


def test_empty_result_replaces_and_backs_up_previous_output(spark, tmp_path):
    write_lines(tmp_path / "t/t_submissions.jsonl", [{"author": "[deleted]"}])
    target = write_lines(tmp_path / "t/t_user_post_count.tsv", ["earlier"])
    counts_to_tsv(spark, str(tmp_path), "t", SUBMISSIONS)
    assert read_output_tsv(target) == [["Author", "Post Count"]]
    assert [backup.read_text() for backup in (tmp_path / "t/_replaced").iterdir()] == [
        "earlier\n"
    ]
    assert [entry.name for entry in tmp_path.iterdir()] == ["t"]


def test_failed_write_preserves_previous_output(spark, tmp_path):
    target = write_lines(tmp_path / "output", ["earlier"])
    with pytest.raises(InterruptedError), replacing(spark, str(target)) as staging_path:
        spark.range(1).write.parquet(staging_path)
        raise InterruptedError
    assert list(tmp_path.iterdir()) == [target] and target.read_text() == "earlier\n"


def test_theme_names_cannot_escape_root_directory(spark, tmp_path):
    themes = ["..", "../out", "_hidden", "", "a b%20é", "*", "007"]
    df = comments(spark, [{"theme": theme, "id": theme} for theme in themes])
    root = str(tmp_path / "root")
    write_cleaned(df, root, themes, COMMENTS)
    assert [entry.name for entry in tmp_path.iterdir()] == ["root"]
    actual = collect_tuples(read_cleaned(spark, root, themes, COMMENTS), "theme", "id")
    assert sorted(actual) == sorted(zip(themes, themes))


def test_multiline_or_malformed_media_is_written_as_valid_jsonl(spark, tmp_path):
    df = posts(spark, [{"media": '{"a":\n1}'}, {"media": "{made-up fault"}])
    write_jsonl(df, str(tmp_path / "posts.jsonl"), SUBMISSIONS, order=["line_no"])
    written = [record["media"] for record in read_output_json(tmp_path / "posts.jsonl")]
    assert written == [{"a": 1}, "{made-up fault"]


def test_load_preserves_cleaned_media_json_verbatim(spark, tmp_path):
    payloads = ['{"b":1.0,"a":2}', '[1e2, {"media": "}"}]', '"\\u00e9"', "0.0"]
    payloads += [
        '{"z": [' * n + '{"b":1.0,"a":2}' + '], "a": 0.50}' * n for n in (12, 100)
    ]
    write_cleaned(
        posts(spark, [{"media": p} for p in payloads]),
        str(tmp_path),
        "demo",
        SUBMISSIONS,
    )
    stored_df = load_cleaned(spark, str(tmp_path), "demo", SUBMISSIONS)[
        SUBMISSIONS
    ].read()
    assert [row.media for row in stored_df.orderBy("line_no").collect()] == payloads


@pytest.mark.parametrize(
    "line", ['{"id":"a"}{"id":"b","author":"x"}', '{"id":"a"} junk', "[]"]
)
def test_read_cleaned_requires_one_json_object_per_line(spark, tmp_path, line):
    write_lines(tmp_path / "t/t_comments.jsonl", [line])
    with pytest.raises(PySparkException, match="malformed line"):
        read_cleaned(spark, str(tmp_path), "t", COMMENTS).where("author = 'x'").count()


def test_read_cleaned_coerces_mixed_numeric_types_from_other_tools(spark, tmp_path):
    write_lines(
        tmp_path / "t/t_comments.jsonl", ['{"score":5.0,"edited":false,"ups":1}']
    )
    df = read_cleaned(spark, str(tmp_path), "t", COMMENTS)
    assert collect_tuples(df, "score", "edited", "ups") == [(5, 0, 1.0)]


def test_tsv_round_trips_arbitrary_text(spark, tmp_path):
    texts = [
        *generate_all_strings('\t\n\r"\\ #\0\ufeff\u2028é', 3),
        "NA",
        "null",
        "007",
        "first",
    ]
    schema = StructType.fromDDL("first string, n int, last string")
    rows = [(text, n, text) for n, text in enumerate(texts)]
    path = tmp_path / "texts.tsv"
    write_tsv(spark.createDataFrame(rows, schema), str(path), order=["n"])
    assert collect_tuples(read_tsv(spark, str(path), schema).orderBy("n")) == rows
    assert read_output_tsv(path)[1:] == [[text, str(n), text] for text, n, _ in rows]


def test_crawl_times_are_written_without_scientific_notation(spark, tmp_path):
    df = comments(spark, [{"retrieved_on": 1_644_112_095.0, "ups": 2.5}])
    write_jsonl(df, str(tmp_path / "out.jsonl"), COMMENTS)
    write_tsv(df, str(tmp_path / "out.tsv"), ["ups", "downs", "retrieved_on"])
    (line,) = read_output_lines(tmp_path / "out.jsonl")
    assert '"ups":2.5,"downs":null,' in line and '"retrieved_on":1644112095,' in line
    assert read_output_tsv(tmp_path / "out.tsv")[1] == ["2.5", "", "1644112095.0"]


@pytest.mark.parametrize("mounted", [False, True])
@pytest.mark.parametrize("header", [[], [["Line", "Task"]]])
def test_multiple_tasks_write_single_file_per_theme(
    spark, tmp_path, like_a_cluster, header, mounted
):
    root = str(output_dir := tmp_path / "plain 100%")
    if mounted:
        mount_table = f"mount{len(header)}"
        link_key = f"fs.viewfs.mounttable.{mount_table}.link./out"
        spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
        root, output_dir = f"viewfs://{mount_table}/out/plain", tmp_path / "plain"
    df = generate_rows(spark, 3_000, theme="if(n = 0, 'small', 'large')")
    columns = [F.col("line_no").alias("Line"), F.spark_partition_id().alias("Task")]
    format_with_header = replace(
        tsv_format({"line": "Line", "task": "Task"}), columns=columns
    )
    output_format = (
        format_with_header if header else line_format(F.concat_ws("\t", *columns))
    )
    expected = {"empty": [], "large": list(range(1, 3_000)), "small": [0]}
    paths = {theme: f"{root}/{theme}" for theme in expected}
    write_theme_files(df, root, paths, output_format, ["line_no"], single_file=True)

    assert sorted(path.name for path in output_dir.glob("[!.]*")) == list(expected)
    for theme, line_numbers in expected.items():
        written = [
            line.split("\t") for line in (output_dir / theme).read_text().splitlines()
        ]
        assert written[: len(header)] == header
        assert [int(line_no) for line_no, _ in written[len(header) :]] == line_numbers
        assert len({task for _, task in written[len(header) :]}) == min(
            len(line_numbers), 3
        )


def test_tsv_quotes_only_where_needed(spark, tmp_path):
    values = (" a,\\ ", 'say "x"', None, "b\tc")
    df = spark.createDataFrame([values], "a string, b string, c int, d string")
    write_tsv(df, str(tmp_path / "out.tsv"), single_file=True)
    assert (
        tmp_path / "out.tsv"
    ).read_text() == 'a\tb\tc\td\n a,\\ \t"say ""x"""\t\t"b\tc"\n'
