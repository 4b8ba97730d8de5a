"""Test that each named query matches its reference SQL, where one is defined."""

from __future__ import annotations

import pytest

from tests.builders import collect_tuples
from tests.comparison import assert_matches_sql, connect_duckdb
from threadmill.cli import main
from threadmill.queries.catalog import get_named_queries

EXACT_QUERIES = {
    name: query for name, query in get_named_queries().items() if query.sql
}


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, mixed_archive, like_a_cluster, name):
    query = EXACT_QUERIES[name]
    assert_matches_sql(query.run(spark, mixed_archive), query.sql, mixed_archive)


@pytest.mark.parametrize(
    "name", ["sort_summary", "first_seen_order", "write_sorted_tsv"]
)
def test_sort_order_matches_reference_sql(spark, mixed_archive, like_a_cluster, name):
    query = EXACT_QUERIES[name]
    with connect_duckdb(mixed_archive) as connection:
        expected = connection.sql(query.sql).fetchall()
    # Compare rows by repr because NaN does not equal itself.
    assert list(map(repr, collect_tuples(query.run(spark, mixed_archive)))) == list(
        map(repr, expected)
    )


def test_cli_lists_all_queries(capsys):
    assert main(["reports"]) == 0
    listed_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed_names == list(get_named_queries())
