"""Tests for head sampling and random sampling."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.builders import (
    generate_rows,
    make_lines_df,
    read_output_lines,
    collect_tuples,
)
from threadmill import COMMENTS
from threadmill.operators.sampling import head_sample, random_sample
from threadmill.plans.samples import write_random_samples
from threadmill.queries.exports import random_record_sample
from threadmill.queries.profiles import cleaning_yield


def test_head_sample_is_exact_with_sparse_line_numbers(spark):
    df = generate_rows(
        spark, 20_000, line_no="-n * n * n", theme="if(n < 7, 'small', 'large')"
    )
    actual = collect_tuples(head_sample(df, 50), "theme", "place", "id")
    assert sorted(actual) == [
        *(("large", rank, str(20_000 - rank)) for rank in range(1, 51)),
        *(("small", rank, str(7 - rank)) for rank in range(1, 8)),
    ]


def test_random_sample_is_uniform_and_independent_of_partitioning(spark):
    df = generate_rows(spark, 8_000, theme="string(n % 20)", json_line="'{}'").drop(
        "id"
    )
    sample = sorted(collect_tuples(random_sample(df), "line_no", "theme_records"))
    assert len(sample) == 20 * 25 and {record_count for _, record_count in sample} == {
        400
    }
    assert sum(line_no < 4_000 for line_no, _ in sample) == pytest.approx(250, abs=40)
    assert (
        sorted(
            collect_tuples(random_sample(df.repartition(3)), "line_no", "theme_records")
        )
        == sample
    )


def test_random_sample_writes_only_valid_records_verbatim(spark, tmp_path):
    lines = [' {"b": 1,  "a": "\\u00e9"}', "", "[]", "{}", "{}"]
    write_random_samples(make_lines_df(spark, lines), str(tmp_path), COMMENTS)
    assert read_output_lines(tmp_path / "demo/demo_comments.random.jsonl") == [
        lines[0],
        "{}",
        "{}",
    ]


def test_random_sample_has_expected_size_for_every_dump(spark, mixed_archive):
    dump_sizes = collect_tuples(
        cleaning_yield(spark, mixed_archive), "kind", "theme", "records"
    )
    sample = collect_tuples(
        random_record_sample(spark, mixed_archive), "kind", "theme", "theme_records"
    )
    assert Counter(sample) == Counter({dump: min(25, dump[2]) for dump in dump_sizes})
