"""Clean and store records as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from threadmill.operators.cleaning import parse_and_clean
from threadmill.operators.parsing import BLANK
from threadmill.plans.ingest import ingest_dumps
from threadmill.plans.load import load_records
from threadmill.plans.routes import load_ingested
from threadmill.schemas import RecordKind
from threadmill.sources.layout import table_path
from threadmill.streaming.runner import start_append_stream, start_foreach_batch


def start_cleaning(
    lines: DataFrame, output: str, kind: RecordKind, interval: str | None = None
) -> StreamingQuery:
    """Parse raw ``lines``, appending clean rows (``outcome=record``) and rejects to ``output``."""
    parsed = parse_and_clean(lines, kind).where(F.col("outcome") != BLANK)
    return start_append_stream(parsed, output, interval, "outcome")


def read_cleaning_output(
    spark: SparkSession, output: str, kind: RecordKind
) -> DataFrame:
    """Read committed :func:`start_cleaning` rows, for ``select_records`` and ``select_rejects``."""
    extra_fields = [
        StructField(name, StringType()) for name in ("json_line", "outcome")
    ]
    return spark.read.schema(StructType([*kind.cleaned_schema, *extra_fields])).parquet(
        output
    )


def start_loading(
    records: DataFrame, root: str, kind: RecordKind, interval: str | None = None
) -> StreamingQuery:
    """Load each micro-batch of cleaned ``records`` into the target table, skipping existing IDs.

    Records are deduplicated against the table itself, so the stream is stateless and also skips
    IDs written by earlier batch loads.
    """

    def load_batch(batch_df: DataFrame, commit_name: str) -> None:
        load_records(batch_df, root, kind, commit_name)

    return start_foreach_batch(records, load_batch, table_path(root, kind), interval)


def watch_dumps(
    spark: SparkSession, folder: str, root: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest and load each new or replaced dump in ``folder`` exactly once.

    Spark's file source ignores replaced files, empty files and files whose names start with
    ``_``. Each trigger therefore compares the folder listing with the ingestion report, which
    also makes replays idempotent. File contents are read on the executors.
    """

    def ingest_pending_dumps(_batch_df: DataFrame, _commit_name: str) -> None:
        load_ingested(spark, ingest_dumps(spark, folder, root), root)

    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start_foreach_batch(trigger_stream, ingest_pending_dumps, root, interval)
