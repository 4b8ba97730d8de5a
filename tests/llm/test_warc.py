"""Round trips through web archives. The pages and the damage are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime
from itertools import groupby

import pytest
from pyspark import TaskContext

from tests.builders import collect_tuples
from tests.llm.corpus import make_df, with_clashing_columns
from threadmill.llm import warc
from threadmill.llm.warc_format import decode_records, encode_records

PAGE_SCHEMA = "page_id bigint, url string, html string"
CAPTURE_TIME = datetime(2024, 5, 6, tzinfo=UTC)


def make_resource_record(content: bytes, digest: str) -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha256:{digest}\r\n"
    )
    return (
        f"{header}content-length: {len(content)}\r\n\r\n".encode()
        + content
        + b"\r\n\r\n"
    )


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    long_html = "é\r\n\r\nWARC/1.1\r\n" * 2_000
    rows = [
        (9, "http://a/\r\nWARC-Type: x", long_html),
        (4, None, long_html),
        (None, "http://é/", long_html),
    ]
    rows += [
        (5, "u", "é" * 50),
        (6, "u", "é" * 50),
        (7, "u", "x" * 99),
        (8, "u", "x" * 99),
    ]
    rows += [(1, "u", None), (2, "u", ""), (3, "u", "y" * 2_000)]
    pages_df = with_clashing_columns(
        make_df(spark, rows, PAGE_SCHEMA), "payload", "data", "record_id"
    )
    archive_dir = tmp_path / "an archive"
    warc.write_archives(
        warc.chunk_pages(pages_df, CAPTURE_TIME, chunk_bytes=1_000), str(archive_dir)
    )
    chunks_df = warc.read_archives(spark, str(archive_dir), chunk_bytes=700).orderBy(
        "page_id", "chunk_no"
    )

    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    original_ids = {9: 4, 6: 5}
    records = {
        page_id: [*chunks]
        for page_id, chunks in groupby(chunks_df.collect(), lambda row: row.page_id)
    }
    assert records.keys() == payloads.keys()
    for page_id, chunks in records.items():
        stored_payload, last_chunk = b"", chunks[-1]
        for chunk in chunks:
            stored_payload += chunk.data
            assert chunk.running_digest == hashlib.sha256(stored_payload).hexdigest()
            assert len(chunk.data) <= 700 and chunk.is_last == (chunk is last_chunk)
        assert stored_payload == (b"" if page_id in original_ids else payloads[page_id])
        assert (
            last_chunk.payload_digest
            == f"sha256:{hashlib.sha256(payloads[page_id]).hexdigest()}"
        )
        assert (last_chunk.payload_bytes, last_chunk.refers_to) == (
            len(payloads[page_id]),
            original_ids.get(page_id),
        )
        assert last_chunk.record_type == (
            "revisit" if page_id in original_ids else "response"
        )
    assert records[9][0].refers_to_record == records[4][0].record_id
    for path in archive_dir.glob("*.warc.gz"):
        assert gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )


def test_handles_duplicate_rows_and_out_of_order_chunks(spark, tmp_path):
    chunks_df = warc.chunk_pages(
        make_df(spark, [(1, "u", "abcde")] * 2, PAGE_SCHEMA),
        CAPTURE_TIME,
        chunk_bytes=2,
    )
    with pytest.raises(ValueError, match="out of place"):
        list(
            encode_records(
                row.asDict() for row in chunks_df.orderBy("chunk_no").collect()
            )
        )
    for input_df, copies in (
        (chunks_df, 2),
        (warc.regroup_record_chunks(chunks_df.repartition(3)), 1),
    ):
        warc.write_archives(input_df, str(tmp_path / "archive"))
        actual_df = warc.read_archives(spark, str(tmp_path / "archive"))
        assert collect_tuples(actual_df, "data") == [(b"abcde",)] * copies


def test_task_retry_writes_each_record_exactly_once(spark, settings, tmp_path):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    pages_df = make_df(
        spark, [(page_id, "u", f"page {page_id}") for page_id in range(90)], PAGE_SCHEMA
    )
    chunks_df = warc.chunk_pages(pages_df, CAPTURE_TIME)
    warc.write_archives(
        chunks_df.mapInArrow(fail_first_attempt, chunks_df.schema),
        str(tmp_path / "archive"),
    )
    actual = collect_tuples(warc.read_archives(spark, str(tmp_path)), "page_id")
    assert sorted(actual) == list(zip(range(90))) and len(list(tmp_path.iterdir())) == 1


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archives(
        warc.chunk_pages(make_df(spark, [], PAGE_SCHEMA), CAPTURE_TIME),
        str(tmp_path / "a"),
    )
    assert warc.read_archives(spark, str(tmp_path / "a")).isEmpty()


def test_decodes_large_record_with_bounded_memory():
    content = bytes(2**25)
    stream = io.BytesIO(
        make_resource_record(content, hashlib.sha256(content).hexdigest())
    )
    tracemalloc.start()
    decoded_bytes = sum(len(chunk["data"]) for chunk in decode_records(stream, 2**16))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert decoded_bytes == len(content) and peak_bytes < 2**20


@pytest.mark.parametrize(
    ("end", "message"), [(None, "does not match"), (-6, "cut off")]
)
def test_corrupt_or_truncated_record_raises(end, message):
    with pytest.raises(ValueError, match=message):
        list(
            decode_records(
                io.BytesIO(make_resource_record(b"content", "0" * 64)[:end]), 4
            )
        )
