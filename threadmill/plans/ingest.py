"""Ingest a folder of compressed dumps directly into cleaned records, with a per-file report."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from threadmill.filesystem import generate_unique_name
from threadmill.operators.cleaning import parse_and_clean
from threadmill.operators.dedup import last_by
from threadmill.operators.parsing import RECORD, REJECTED, outcome_counts
from threadmill.operators.skew import small_side
from threadmill.schemas import LINE_SCHEMA, RecordKind
from threadmill.sources.archive import union_by_kind
from threadmill.sources.batches import Batch, BatchFolder, batch_number
from threadmill.sources.store import Store
from threadmill.sources.zst import (
    DumpFile,
    compute_dump_digests,
    is_status_row,
    list_dumps,
    read_zst,
)

# Compressed bytes per commit, which bounds the work lost if the job is interrupted.
BATCH_BYTES = 2**40

_METRIC_COLUMNS = ["records", "blank_lines", "rejected_lines", "content_bytes"]
_REPORT_SCHEMA = (
    "file_name string, theme string, kind string, status string, records bigint, "
    "blank_lines bigint, rejected_lines bigint, content_bytes bigint, version string, "
    "digest string, action string"
)


class IngestedDumps:
    """The cleaned content of all dumps ingested into ``<root>/ingested``.

    Each batch holds ``<kind>/outcome=record`` and ``<kind>/outcome=rejected`` as Parquet, plus a
    per-file report in ``files``. The report determines which lines are visible: lines from corrupt
    files and superseded downloads are excluded.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._store = Store(spark, root)
        self._folder = BatchFolder(spark, f"{root}/ingested")

    def batches(self) -> list[Batch]:
        return self._folder.batches()

    def records(
        self, kind: RecordKind, batches: Sequence[Batch] | None = None
    ) -> DataFrame:
        """Return cleaned records with theme and line number from each dump's latest valid download.

        Records erased from the store under the same root are excluded, so no job publishes them.
        """
        records = self._lines(kind, RECORD, kind.cleaned_schema, batches)
        return self._store.tables()[kind].permitted(records)

    def version(self) -> str:
        """Return a fingerprint that changes whenever the records change."""
        erasures = [table.state.erasures for table in self._store.tables().values()]
        latest = [batch.name for batch in self.batches()[-1:]]
        return hashlib.sha256(repr([*latest, *erasures]).encode()).hexdigest()

    def rejected_lines(self, kind: RecordKind) -> DataFrame:
        """Return the lines that are not a single JSON object, with file name and line number."""
        schema = StructType([StructField("file_name", StringType()), *LINE_SCHEMA])
        return self._lines(kind, REJECTED, schema)

    def report(self) -> DataFrame:
        """Return each file's latest status (``ok``, ``damaged`` or ``ignored``) and line counts."""
        return self.attempts().select(
            "file_name", "theme", "kind", "status", *_METRIC_COLUMNS
        )

    def attempts(self) -> DataFrame:
        """Return each file's latest report entry, including its ``batch`` and ``action``.

        ``action`` is ``new``, ``replaced`` or ``unchanged`` for valid files, otherwise the status.
        """
        return last_by(self._log(), ["file_name"], "batch")

    def sound_files(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Return the report entry for each file's latest successfully decoded download."""
        log = self._log(batches)
        decoded = log.where((log.status == "ok") & ~log.action.eqNullSafe("unchanged"))
        return last_by(decoded, ["file_name"], "batch")

    def unfinished(self, dumps: Sequence[DumpFile]) -> list[DumpFile]:
        """Return the dumps that are new or whose size or mtime changed since the last attempt."""
        if not self.batches():
            return list(dumps)
        pending = self._listing(dumps).join(
            self.attempts(), ["file_name", "version"], "left_anti"
        )
        return _filter_dumps(dumps, pending)

    def add(self, dumps: Sequence[DumpFile]) -> None:
        """Decode, clean and commit ``dumps`` as one batch.

        Corrupt files and files with unchanged content produce no records.
        """
        ingested_files = self.sound_files()
        unchanged = set(self._unchanged(dumps))
        changed = [dump for dump in dumps if dump not in unchanged]
        with self._folder.commit(generate_unique_name()) as staging_dir:
            metrics = union_by_kind(
                lambda kind: self._write_kind(changed, kind, staging_dir)
            )
            unchanged_entries = ingested_files.join(
                self._listing(list(unchanged)), "file_name", "left_semi"
            )
            status = (
                F.when(F.col("kind").isNull(), "ignored")
                .when(F.col("content_bytes").isNull(), "damaged")
                .otherwise("ok")
            )
            action = (
                F.when(status != "ok", status)
                .when(F.col("before").isNull(), "new")
                .when(F.col("before.digest") == F.col("digest"), "unchanged")
                .otherwise("replaced")
            )
            previous_digests = ingested_files.select(
                "file_name", F.struct("digest").alias("before")
            )
            report = (
                self._listing(dumps)
                .join(
                    metrics.union(unchanged_entries.select(metrics.columns)),
                    ["theme", "kind"],
                    "left",
                )
                .join(previous_digests, "file_name", "left")
                .withColumns({"status": status, "action": action})
            )
            report.drop("before").write.parquet(f"{staging_dir}/files")

    def _unchanged(self, dumps: Sequence[DumpFile]) -> list[DumpFile]:
        """Find touched or re-downloaded dumps whose digest is unchanged, without decoding them."""
        if not self.batches() or not (
            known := _filter_dumps(dumps, self.sound_files())
        ):
            return []
        digests = compute_dump_digests(self._spark, known)
        return _filter_dumps(
            known,
            digests.join(self.sound_files(), ["file_name", "digest"], "left_semi"),
        )

    def _write_kind(
        self, dumps: Sequence[DumpFile], kind: RecordKind, staging_dir: str
    ) -> DataFrame:
        """Write the lines of ``kind`` partitioned by outcome and return metrics per valid file."""
        lines = read_zst(self._spark, [dump for dump in dumps if dump.kind is kind])
        parsed = parse_and_clean(lines, kind).withColumns(
            {
                "outcome": F.when(is_status_row(), "status").otherwise(
                    F.col("outcome")
                ),
                "file_name": F.concat("theme", F.lit(f"_{kind.name}.zst")),
            }
        )
        path = f"{staging_dir}/{kind.name}"
        parsed.write.partitionBy("outcome").parquet(path)
        schema = "theme string, content_bytes bigint, digest string, outcome string"
        status_aggs = (F.max(name).alias(name) for name in ("content_bytes", "digest"))
        by_theme = self._spark.read.schema(schema).parquet(path).groupBy("theme")
        return by_theme.agg(*outcome_counts(), *status_aggs).where(
            F.col("content_bytes").isNotNull()
        )

    def _lines(
        self,
        kind: RecordKind,
        outcome: str,
        schema: StructType,
        batches: Sequence[Batch] | None = None,
    ) -> DataFrame:
        lines = self._folder.read(schema, f"{kind.name}/outcome={outcome}", batches)
        valid_files = (
            self.sound_files(batches)
            .where(F.col("kind") == kind.name)
            .select("theme", "batch")
        )
        with_batch = lines.withColumn("batch", batch_number())
        return with_batch.join(
            small_side(valid_files), valid_files.columns, "left_semi"
        ).select(schema.names)

    def _log(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        entries = self._folder.read(_REPORT_SCHEMA, "files", batches)
        return entries.withColumn("batch", batch_number())

    def _listing(self, dumps: Sequence[DumpFile]) -> DataFrame:
        columns = {
            "file_name": pa.array((dump.name for dump in dumps), pa.string()),
            "theme": pa.array((dump.theme for dump in dumps), pa.string()),
            "kind": pa.array(
                (dump.kind and dump.kind.name for dump in dumps), pa.string()
            ),
            "version": pa.array((dump.version for dump in dumps), pa.string()),
        }
        return self._spark.createDataFrame(pa.table(columns))


def ingest_dumps(
    spark: SparkSession, folder: str, root: str, batch_bytes: int = BATCH_BYTES
) -> IngestedDumps:
    """Ingest new or replaced files from ``folder`` into ``root``. Reruns are idempotent."""
    ingested = IngestedDumps(spark, root)
    for dumps in _batch_dumps(
        ingested.unfinished(list_dumps(spark, folder)), batch_bytes
    ):
        ingested.add(dumps)
    return ingested


def _filter_dumps(dumps: Sequence[DumpFile], files: DataFrame) -> list[DumpFile]:
    names = {row.file_name for row in files.select("file_name").collect()}
    return [dump for dump in dumps if dump.name in names]


def _batch_dumps(
    dumps: Sequence[DumpFile], batch_bytes: int
) -> Iterator[list[DumpFile]]:
    """Batch dumps by size, largest first, so the slowest files are decoded in parallel."""
    batch, size = [], 0
    for dump in sorted(dumps, key=lambda dump: -dump.size):
        if batch and size + dump.size > batch_bytes:
            yield batch
            batch, size = [], 0
        batch.append(dump)
        size += dump.size
    if batch:
        yield batch
