"""Tests for compressed dump ingestion and its downstream pipelines. Corruption is simulated."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pytest

from tests import plain_dumps
from tests.builders import (
    to_jsonl_bytes,
    compress,
    delete_last_commit,
    read_output_tsv,
    collect_tuples,
)
from tests.comparison import assert_same_rows
from threadmill import COMMENTS, KINDS
from threadmill.cli import main
from threadmill.plans import routes
from threadmill.plans.ingest import ingest_dumps
from threadmill.sources import zst_decoder
from threadmill.sources.record_table import RecordTable
from threadmill.sources.zst import list_dumps, read_zst
from threadmill.streaming.ingest import watch_dumps

CONTENT = to_jsonl_bytes(
    [
        {"id": "1", "author": "zed", "link_id": "p"},
        {"id": "1", "author": "zed", "link_id": "q"},
        '{"author":"é\u2028","link_id":"p"}\r',
        " \t\r",
        '{"id":',
        {"id": "2", "author": None},
        {"id": "3", "author": "[deleted]", "link_id": ""},
        {"id": "4", "author": "ann", "link_id": "p"},
    ]
)
DUMPS = {
    "a_comments.zst": compress(CONTENT + b'{"id":"\xff"}\n'),
    "a_submissions.zst": compress(CONTENT[:-1], window_log=20),
    "b %41_comments_comments.zst": compress(CONTENT[:20]) + compress(CONTENT[20:]),
    "cut_comments.zst": compress(CONTENT) + compress(CONTENT)[:-5],
    "cut_submissions.zst": compress(CONTENT),
    "tail_comments.zst": compress(CONTENT) + b"trailing bytes",
    "none_comments.zst": compress(b""),
    "zero_comments.zst": b"",
    "_comments.zst": compress(CONTENT),
    "_hidden_comments.zst": compress(CONTENT),
    "notes.txt": b"not a dump",
}


def write_dumps(dump_dir: Path, dumps=DUMPS) -> str:
    dump_dir.mkdir(exist_ok=True)
    for name, content in dumps.items():
        (dump_dir / name).write_bytes(content)
    return str(dump_dir)


def fail_on_call(monkeypatch, func_name: str, call_number: int) -> None:
    original, calls = getattr(routes, func_name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_number:
            raise InterruptedError
        return original(*args, **kwargs)

    monkeypatch.setattr(routes, func_name, wrapper)


def test_reports_every_file_and_reingests_repaired_dump(spark, tmp_path):
    dump_dir = write_dumps(tmp_path / "dumps")
    root = str(tmp_path / "root")
    ingested = ingest_dumps(spark, dump_dir, root)
    assert_same_rows(ingested.report().collect(), plain_dumps.report(DUMPS))
    rejected_df = ingested.rejected_lines(COMMENTS).where("theme = 'a'")
    positions = sorted(collect_tuples(rejected_df, "file_name", "line_no"))
    assert positions == [("a_comments.zst", 5), ("a_comments.zst", 9)]

    repaired_dumps = DUMPS | {"cut_comments.zst": compress(CONTENT)}
    ingested = ingest_dumps(
        spark, write_dumps(tmp_path / "dumps", repaired_dumps), root
    )
    assert_same_rows(ingested.report().collect(), plain_dumps.report(repaired_dumps))
    num_records = sum(ingested.records(kind).count() for kind in KINDS)
    assert num_records == len(list(plain_dumps.records(repaired_dumps)))


def test_large_download_is_committed_and_loaded_in_batches(spark, tmp_path, capsys):
    dumps = {f"{theme}_comments.zst": compress(CONTENT) for theme in "abc"}
    dump_dir = write_dumps(tmp_path / "dumps", dumps)
    root = str(tmp_path / "root")
    ingested = ingest_dumps(
        spark, dump_dir, root, batch_bytes=2 * len(compress(CONTENT))
    )
    assert len(ingested.batches()) == 2

    assert main(["ingest", dump_dir, root, "--then", "tables"]) == 0
    assert "|ok|3|18|3|" in capsys.readouterr().out.replace(" ", "")
    assert RecordTable(spark, root, COMMENTS).read().count() == len(
        plain_dumps.stored_rows(dumps)
    )


def test_decoder_streams_large_file_in_bounded_batches(tmp_path):
    rng = random.Random(0)
    lines = [rng.randbytes(rng.randrange(600)).hex().encode() for _ in range(20_000)]
    path = tmp_path / "long.zst"
    path.write_bytes(compress(b"\n".join(lines) + b"\n"))
    input_batch = pa.RecordBatch.from_pylist([{"theme": "t", "path": path.as_uri()}])

    *batches, status = zst_decoder.decode_files([input_batch])
    assert status["content_bytes"].to_pylist() == [sum(map(len, lines)) + len(lines)]
    assert len(batches) > 2 and all(batch.nbytes < 5_000_000 for batch in batches)
    decoded = pa.Table.from_batches(batches)
    assert decoded["json_line"].to_pylist() == lines
    assert decoded["line_no"].to_pylist() == list(range(1, len(lines) + 1))


def test_large_file_is_repartitioned_to_avoid_skew(spark, tmp_path):
    rng = random.Random(0)
    large_dump = compress(
        to_jsonl_bytes(rng.randbytes(200).hex() for _ in range(3_000))
    )
    lines_df = read_zst(
        spark,
        list_dumps(spark, write_dumps(tmp_path, {"big_comments.zst": large_dump})),
    )
    partition_counts_df = (
        lines_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 1_200


def test_reporting_pipeline_resumes_and_reuses_completed_stages(
    spark, tmp_path, monkeypatch
):
    dump_dir = write_dumps(tmp_path / "dumps")
    root = tmp_path / "root"
    fail_on_call(monkeypatch, "write_tsv", 1)
    with pytest.raises(InterruptedError):
        routes.dumps_to_user_summary(spark, dump_dir, str(root))
    files_before_resume = set(root.rglob("*.parquet"))
    assert not (root / "user_summary.tsv").exists()

    summary_df = routes.dumps_to_user_summary(spark, dump_dir, str(root))
    assert_same_rows(summary_df.collect(), plain_dumps.ranked_summary(DUMPS))
    assert set(root.rglob("*.parquet")) == files_before_resume
    sort_keys = [
        (row[0], -int(row[3])) for row in read_output_tsv(root / "user_summary.tsv")[1:]
    ]
    assert sort_keys == sorted(sort_keys)

    updated_dumps = DUMPS | {"new_comments.zst": compress(CONTENT)}
    summary_df = routes.dumps_to_user_summary(
        spark, write_dumps(tmp_path / "dumps", updated_dumps), str(root)
    )
    assert_same_rows(summary_df.collect(), plain_dumps.ranked_summary(updated_dumps))


def test_storage_pipeline_resumes_without_loading_a_file_twice(
    spark, tmp_path, monkeypatch
):
    dump_dir = write_dumps(tmp_path / "dumps")
    root = tmp_path / "root"
    ingest_dumps(
        spark, dump_dir, str(root), batch_bytes=sum(map(len, DUMPS.values())) * 2 // 3
    )
    fail_on_call(monkeypatch, "load_together", 2)
    with pytest.raises(InterruptedError):
        routes.dumps_to_stored_tables(spark, dump_dir, str(root))

    summary_df = routes.dumps_to_stored_tables(spark, dump_dir, str(root))
    assert_same_rows(summary_df.collect(), plain_dumps.stored_summary(DUMPS))
    assert (
        len(read_output_tsv(root / "stored_user_summary.tsv")) == 1 + summary_df.count()
    )


def test_watcher_loads_each_file_exactly_once_on_batch_replay(spark, tmp_path):
    root, file_names = tmp_path / "root", list(DUMPS)
    for new_files in (file_names[:3], file_names[3:]):
        dump_dir = write_dumps(
            tmp_path / "dumps", {name: DUMPS[name] for name in new_files}
        )
        watch_dumps(spark, dump_dir, str(root)).awaitTermination()
        delete_last_commit(root)

    actual = [
        (row.theme, kind.name, row.line_no, row.id, row.author)
        for kind in KINDS
        for row in RecordTable(spark, str(root), kind).read().collect()
    ]
    assert_same_rows(actual, plain_dumps.stored_rows(DUMPS))


def test_watcher_detects_hidden_file_when_it_is_the_only_new_file(spark, tmp_path):
    root = str(tmp_path / "root")
    for dumps in ({}, {"_t_comments.zst": compress(to_jsonl_bytes([{"id": "1"}]))}):
        watch_dumps(
            spark, write_dumps(tmp_path / "dumps", dumps), root
        ).awaitTermination()
    assert collect_tuples(RecordTable(spark, root, COMMENTS).read(), "theme", "id") == [
        ("_t", "1")
    ]


def make_sized_dump(num_records: int) -> dict[str, bytes]:
    records = [
        {"id": str(n) if n else None, "author": "ann", "link_id": "p"}
        for n in range(num_records)
    ]
    return {"t_comments.zst": compress(to_jsonl_bytes(records))}


def test_sync_loads_replaced_dump_incrementally_and_skips_unchanged_dump(
    spark, tmp_path
):
    root = str(tmp_path / "root")
    truncated_dump = {"t_comments.zst": b"\x28"}
    downloads = (
        make_sized_dump(2),
        make_sized_dump(50),
        {},
        truncated_dump,
        make_sized_dump(50),
    )
    sync_logs = [
        collect_tuples(
            routes.sync_dumps(spark, write_dumps(tmp_path / "dumps", dumps), root)
        )[0][1:]
        for dumps in downloads
    ]
    noop_logs = [("unchanged", 0, 51), ("damaged", 0, 51), ("unchanged", 0, 51)]
    assert sync_logs == [("new", 2, 2), ("replaced", 49, 51), *noop_logs]
    summary_df = routes.dumps_to_user_summary(spark, str(tmp_path / "dumps"), root)
    assert collect_tuples(summary_df) == [("t", "ann", 50, 1, 0)]


def test_large_truncated_dump_is_not_partially_ingested(spark, tmp_path):
    large_dump = compress(to_jsonl_bytes([{"id": "1", "body": "x" * 2**20}] * 6))
    dump_dir = write_dumps(
        tmp_path / "dumps", {"t_comments.zst": large_dump + large_dump[:-5]}
    )
    ingested = ingest_dumps(spark, dump_dir, str(tmp_path / "root"))
    assert collect_tuples(ingested.report(), "status", "records") == [("damaged", None)]
    assert ingested.records(COMMENTS).count() == 0


def test_ingest_command_exports_plain_files_per_theme(spark, tmp_path):
    dumps = {"a_comments.zst": compress(CONTENT), "zero_comments.zst": b""}
    dump_dir = write_dumps(tmp_path / "dumps", dumps)
    root = tmp_path / "root"
    assert (
        main(["ingest", dump_dir, str(root), "--then", "folders", "--single-file"]) == 0
    )
    assert [path.is_file() for path in root.glob("a/a_*")] == [True] * 7
    assert not (root / "zero").exists()
    assert (root / "a/a_user_summary.tsv").read_text().split("\n")[:3] == [
        "Author\t#comments\t#comments_on_unique_posts\t#posts",
        "zed\t2\t2\t0",
        "ann\t1\t1\t0",
    ]
    assert (root / "a/a_user_post_count.tsv").read_text() == "Author\tPost Count\n"
