"""Web archives as a chunked record table, with one row per ``record_id`` and ``chunk_no``.

Every row repeats its record's header fields and stores at most ``chunk_bytes`` of the payload in
``data``; ``is_last`` marks the final chunk. Readers and writers compute digests incrementally and
never buffer a whole record, so a record may be larger than a task's memory.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.filesystem import FileSystem
from threadmill.llm.frames import skew_safe_join
from threadmill.llm.warc_format import decode_records, encode_records
from threadmill.session import shuffle_partitions
from threadmill.sources.zst import locate

CHUNK_BYTES = 2**16

_BATCH_BYTES = 2**22
_ROW_BYTES = 1024
_READ_SCHEMA = (
    "file string, record_id string, record_type string, date string, url string, page_id bigint, "
    "payload_bytes bigint, payload_digest string, refers_to bigint, refers_to_record string, "
    "chunk_no int, is_last boolean, data binary, running_digest string"
)


def chunk_pages(
    pages: DataFrame,
    captured: datetime,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` into the chunk rows of a WARC record.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` becomes
    the ``response``, and the rest are ``revisit`` records that refer to it and have one empty
    chunk. Null HTML becomes an empty payload and a null URL becomes ``about:blank``. A page without
    an id is always a response, duplicate rows give identical records, and other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias("url"),
        F.length(payload).cast("bigint").alias("payload_bytes"),
        F.concat(F.lit("sha256:"), F.sha2(payload, 256)).alias("payload_digest"),
        payload.alias("payload"),
    ).withColumn("record_id", _record_id("page_id", "url", "payload_digest"))
    originals = (
        records.where(
            (F.col("payload_bytes") >= min_revisit_bytes) & F.col("page_id").isNotNull()
        )
        .groupBy("payload_digest")
        .agg(
            F.min(F.struct("page_id", "record_id")).alias("first"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    joined_df = skew_safe_join(
        records, originals, "payload_digest", spread_by="page_id", how="left"
    )

    is_revisit = F.col("first.page_id") < F.col("page_id")
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.length("payload"), F.lit(1)), F.lit(chunk_bytes)
    )
    chunks = F.transform(
        chunk_starts, lambda start: F.substring("payload", start, chunk_bytes)
    )
    chunks_df = joined_df.withColumn("payload", stored_payload).select(
        "record_id",
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.lit(f"{captured.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        *("url", "page_id", "payload_bytes", "payload_digest"),
        F.when(is_revisit, F.col("first.page_id")).alias("refers_to"),
        F.when(is_revisit, F.col("first.record_id")).alias("refers_to_record"),
        F.size(chunk_starts).alias("chunks"),
        F.posexplode(chunks).alias("chunk_no", "data"),
    )
    return chunks_df.withColumn(
        "is_last", F.col("chunk_no") == F.col("chunks") - 1
    ).drop("chunks")


def regroup_record_chunks(chunks: DataFrame) -> DataFrame:
    """Repartition, deduplicate and sort chunks by record, e.g. after reading them from a table."""
    by_record = chunks.repartition("record_id").dropDuplicates(
        ["record_id", "chunk_no"]
    )
    return by_record.sortWithinPartitions("record_id", "chunk_no")


def write_archives(chunks: DataFrame, output_dir: str) -> None:
    """Write each partition of HTML chunk rows as one ``.warc.gz`` file in ``output_dir``.

    A record's chunks must be contiguous and ordered, as :func:`chunk_pages` returns them. Each file
    is renamed once complete and the directory is published last, so tasks are safe to retry.
    """
    fs = FileSystem(chunks.sparkSession, output_dir)
    with fs.staging_folder(output_dir.rstrip("/").rpartition("/")[0]) as staging_dir:
        staging_uri = fs.uri(staging_dir)
        fs.write_text(f"{staging_dir}/complete/_SUCCESS", "")

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrow_fs, root = locate(staging_uri)
            attempt_id = uuid.uuid4().hex
            filename = f"part-{TaskContext.get().partitionId():06}.warc.gz"
            rows = (row for batch in batches for row in _iter_rows(batch))
            with arrow_fs.open_output_stream(
                f"{root}/{attempt_id}", None, _BATCH_BYTES
            ) as output:
                bytes_written = sum(map(output.write, encode_records(rows)))
            if bytes_written:
                arrow_fs.move(f"{root}/{attempt_id}", f"{root}/complete/{filename}")
                yield pa.record_batch({"file": [filename]})

        chunks.mapInArrow(write_partition, "file string").write.format("noop").mode(
            "append"
        ).save()
        fs.publish(f"{staging_dir}/complete", output_dir)


def read_archives(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``input_dir`` as chunk rows, each in one task.

    ``running_digest`` is the SHA-256 of the record's stored payload up to the end of the chunk.
    Missing headers are null, a corrupt file fails the job, and an empty directory returns no rows.
    """
    schema = StructType.fromDDL(_READ_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (row["file_path"] for batch in batches for row in _iter_rows(batch)):
            arrow_fs, path = locate(uri)
            with io.BufferedReader(
                arrow_fs.open_input_stream(path, None), _BATCH_BYTES
            ) as raw:
                stream = gzip.open(raw) if path.endswith(".gz") else raw
                for chunk in decode_records(stream, chunk_bytes):
                    rows.append(chunk | {"file": uri})
                    if (
                        buffered_bytes := buffered_bytes
                        + _ROW_BYTES
                        + len(chunk["data"])
                    ) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    file_paths = (
        reader.format("binaryFile").load(input_dir).select("_metadata.file_path")
    )
    partitioned_paths = file_paths.repartitionByRange(
        shuffle_partitions(spark), "file_path"
    )
    return partitioned_paths.mapInArrow(read_partition, schema)


def _record_id(*key_columns: str) -> Column:
    """Build a name-based UUID (version 8), so that record ids are stable across task retries."""
    digest = F.sha2(F.to_json(F.struct(*key_columns)), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 64):
        yield from batch.slice(start, 64).to_pylist()
