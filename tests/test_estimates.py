"""Test that sketches stay within their error bounds on inputs large enough to be approximated."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.builders import comments, generate_rows, posts, collect_tuples
from tests.comparison import assert_matches_sql, connect_duckdb
from threadmill.analytics import estimates
from threadmill.queries import estimates as named
from threadmill.queries import sql_parts as sql
from threadmill.queries.summaries import USER_SUMMARY_SQL


def test_approx_distinct_post_count(spark):
    df = generate_rows(
        spark, 90_000, author="if(n < 3, 'few', 'many')", link_id="string(n div 2)"
    )
    edge_cases_df = comments(
        spark, [{"author": "few", "link_id": ""}, {"author": "", "link_id": "p"}]
    )
    result = estimates.approx_user_summary(
        df.unionByName(edge_cases_df.select(df.columns)),
        posts(spark, [{"author": "poster"}, {}]),
    )
    assert sorted(collect_tuples(result.drop("theme"))) == [
        ("few", 3, 0, 2),
        ("many", 89_997, 0, pytest.approx(45_000, rel=0.05)),
        ("poster", 0, 1, 0),
    ]


def test_active_user_sketches_merge_across_months_and_ignore_duplicates(spark):
    timestamp_expr = "1 + n div 60000 * 3000000"
    df = generate_rows(
        spark, 120_000, author="string(n % 90000)", created_utc=timestamp_expr
    )
    invalid_posts_df = posts(
        spark, [{"author": "x", "created_utc": 0}, {"created_utc": 5}]
    )

    def estimate_users(comments_df):
        cube_df = estimates.approx_active_users(
            estimates.monthly_user_sketches(comments_df, invalid_posts_df)
        )
        return {
            (row.theme, row.year_month): row.users_estimate for row in cube_df.collect()
        }

    users_by_month = {"1970-01": 60_000, "1970-02": 60_000, None: 90_000}
    expected = {
        (theme, month): n
        for theme in ("demo", None)
        for month, n in users_by_month.items()
    }
    actual = estimate_users(df)
    assert actual == pytest.approx(expected, rel=0.03)
    assert estimate_users(df.union(df).repartition(7)) == actual


def test_score_quantiles(spark):
    df = generate_rows(spark, 100_001, score="if(n > 0, n * 7919 % 100000 - 500, NULL)")
    duplicates_df = generate_rows(
        spark, 30_000, line_no="n + 1000000", score="1e9::bigint"
    )
    (row,) = estimates.approx_score_quantiles(df.union(duplicates_df)).collect()
    assert row[:4] == ("demo", 100_000, -500, 99_499)
    assert row[4:] == pytest.approx((49_500, 89_500, 98_500), abs=50)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    author_expr = """CASE WHEN n % 3 = 0 THEN '' WHEN n % 150 = 1 THEN 'regular'
        WHEN n % 600 = 2 THEN 'occasional' ELSE string(n) END"""
    df = generate_rows(
        spark, 300_000, author=author_expr, link_id="if(n % 2 = 0, 'thread', NULL)"
    )
    assert sorted(collect_tuples(estimates.approx_heavy_hitters(df))) == [
        ("author", "", pytest.approx(100_000, abs=150), 300_000),
        ("author", "regular", pytest.approx(2_000, abs=150), 300_000),
        ("link_id", "thread", 150_000, 150_000),
    ]


def query_duckdb(archive: str, query: str) -> list[tuple]:
    with connect_duckdb(archive) as connection:
        return connection.sql(query).fetchall()


def test_approx_user_summary_handles_edge_cases(spark, mixed_archive):
    result_df = named.approx_user_summary(spark, mixed_archive)
    columns = (
        "theme",
        "author",
        "comment_count",
        "unique_posts_estimate",
        "post_count",
    )
    expected = [
        (*exact_values, pytest.approx(unique_posts, rel=0.05), post_count)
        for *exact_values, unique_posts, post_count in sorted(
            query_duckdb(mixed_archive, USER_SUMMARY_SQL)
        )
    ]
    assert sorted(collect_tuples(result_df, *columns)) == expected


def test_active_users_are_exact_within_sketch_capacity(spark, mixed_archive):
    records_sql = sql.union_all_kinds(
        lambda kind: f"SELECT theme, author, created_utc FROM forum_{kind.table}"
    )
    expected_sql = f"""
        SELECT theme, {sql.MONTH} AS year_month, count(*) AS row_count,
            count(DISTINCT author) AS users_estimate
        FROM ({records_sql}) WHERE {sql.IS_USER} AND {sql.HAS_VALID_TIMESTAMP} GROUP BY CUBE (theme, year_month)"""
    assert_matches_sql(
        named.approx_active_users(spark, mixed_archive), expected_sql, mixed_archive
    )


def test_score_quantiles_handle_edge_cases(spark, mixed_archive):
    scores_sql = sql.union_all_kinds(
        lambda kind: f"""SELECT theme, list(score ORDER BY score)
            FROM {sql.deduplicate_by_id(f"forum_{kind.table}")} WHERE score IS NOT NULL GROUP BY theme"""
    )
    groups = {
        (kind, theme): scores
        for kind, theme, scores in query_duckdb(mixed_archive, scores_sql)
    }
    actual = named.approx_score_quantiles(spark, mixed_archive).collect()
    assert len(actual) == len(groups)
    for row in actual:
        scores = groups[row.kind, row.theme]
        assert row[2:5] == (len(scores), scores[0], scores[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[5:]):
            rank = quantile * len(scores)
            assert (
                bisect_left(scores, estimate) - 1
                <= rank
                <= bisect_right(scores, estimate) + 1
            )


def test_heavy_hitters_are_exact_within_sketch_capacity(spark, mixed_archive):
    expected_sql = """
        SELECT field_name, field_value, count(*) AS rows_estimate,
            CAST(sum(count(*)) OVER (PARTITION BY field_name) AS BIGINT) AS total_rows
        FROM forum_comments UNPIVOT (field_value FOR field_name IN (author, link_id))
        GROUP BY field_name, field_value QUALIFY rows_estimate >= 0.004 * total_rows"""
    assert_matches_sql(
        named.approx_heavy_hitters(spark, mixed_archive), expected_sql, mixed_archive
    )
