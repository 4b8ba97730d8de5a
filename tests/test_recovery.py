"""Test that retrying partially completed tasks does not affect results or row counts."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from tests.builders import comments, read_output_json
from threadmill import COMMENTS
from threadmill.plans.load import load_records
from threadmill.scratch import materialize_with_count
from threadmill.session import map_concurrently
from threadmill.sources.jsonl import write_jsonl


@pytest.fixture
def flaky(spark, settings):
    """Return 300 comments, a third with null IDs. Each task fails once after emitting its rows."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    df = comments(
        spark, [{"id": str(n % 60) if n % 3 else None, "score": n} for n in range(300)]
    )
    return df.repartition(3, "line_no").mapInArrow(fail_first_attempt, df.schema)


def test_materialize_writes_and_counts_each_row_once_after_retry(flaky):
    materialized_df, count = materialize_with_count(flaky)
    assert count == materialized_df.count() == 300


def test_export_writes_each_row_once_after_retry(flaky, tmp_path):
    write_jsonl(flaky, str(tmp_path / "out.jsonl"), COMMENTS)
    assert sorted(
        record["score"] for record in read_output_json(tmp_path / "out.jsonl")
    ) == [*range(300)]


def test_load_deduplicates_by_id_and_keeps_null_ids_after_retry(flaky, tmp_path):
    assert load_records(flaky, str(tmp_path), COMMENTS).read().count() == 40 + 100


def test_map_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []

    def run_job(divisor):
        results.append(spark.range(10 // divisor).count())

    with pytest.raises(ZeroDivisionError):
        map_concurrently(run_job, [0, 2])
    assert results == [5]
