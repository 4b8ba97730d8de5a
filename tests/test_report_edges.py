"""Test report edge cases against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.builders import comments, posts, collect_tuples, write_archive
from threadmill.operators.activity import all_users
from threadmill.queries.catalog import get_named_queries

DAY = 86_400


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, comment_rows, post_rows=()):
        rows_with_defaults = (
            [
                {"id": str(n), "link_id": "p", "created_utc": 1} | row
                for n, row in enumerate(rows)
            ]
            for rows in (comment_rows, post_rows)
        )
        archive = write_archive(
            tmp_path, **dict(zip(("forum_comments", "forum_posts"), rows_with_defaults))
        )
        return get_named_queries()[name].run(spark, archive)

    return run_report


def test_score_profile_interpolates_median_and_breaks_ties_by_first_line(report):
    rows = [{"author": "ann", "score": score} for score in (9, 1, None, 2, 9)] + [
        {"author": "bob"}
    ]
    actual = collect_tuples(
        report("user_score_profile", rows), "author", "median_score", "best_comment_id"
    )
    assert sorted(actual) == [("ann", 5.5, "0"), ("bob", None, None)]


def test_activity_spikes_exclude_days_exactly_at_threshold(report):
    # Every other day has 10 comments: mean 5, standard deviation 5, threshold 20.
    days = {
        "on": [*range(0, 28, 2)] * 10 + [28] * 20,
        "above": [*range(0, 28, 2)] * 10 + [28] * 21,
    }
    days["young"] = [0] + [27] * 50
    rows = [
        {"theme": theme, "created_utc": day * DAY + 1}
        for theme in days
        for day in days[theme]
    ]
    assert collect_tuples(report("activity_spikes", rows)) == [
        ("above", date(1970, 1, 29), 21, 5.0, 5.0)
    ]


def test_rolling_active_user_windows_include_day_7_and_day_30(report):
    visits = [("ann", 0), ("bob", 6), ("bob", 7), ("bob", 29), ("bob", 30)]
    rows = [{"author": author, "created_utc": day * DAY + 1} for author, day in visits]
    actual = collect_tuples(
        report("rolling_active_users", rows).orderBy("utc_day"), "users_7d", "users_30d"
    )
    assert actual == [(1, 1), (2, 2), (1, 2), (1, 2), (1, 1)]


def test_cohort_retention_skips_inactive_months(report):
    visits = [("ann", 0), ("bob", 30), ("ann", 59), ("cy", 31)]
    rows = [{"author": author, "created_utc": day * DAY + 1} for author, day in visits]
    actual = collect_tuples(
        report("cohort_retention", rows), "cohort_month", "months_since", "retention"
    )
    assert sorted(actual) == [
        ("1970-01", 0, 1.0),
        ("1970-01", 2, 0.5),
        ("1970-02", 0, 1.0),
    ]


def test_participation_inequality_with_skewed_comment_counts(report):
    (actual,) = collect_tuples(
        report("participation_inequality", [{"author": name} for name in "abcccc"])
    )
    assert actual[1:] == pytest.approx((3, 6, 12 / 36, 4 / 6, 2 / 3))


def test_first_response_one_hour_threshold_is_inclusive(report):
    post_rows = [{"author": "ann"}] * 3
    responses = [("bob", 0, 3_600), ("bob", 1, 3_601), ("ann", 2, 5)]
    rows = [
        {"author": a, "link_id": f"t3_{n}", "created_utc": 1 + delay}
        for a, n, delay in responses
    ]
    actual = collect_tuples(report("first_response_times", rows, post_rows))
    assert actual == [("demo", "1970-01", 3, 2, 1, 3_600.5)]


def test_rollup_grand_total_counts_distinct_users_across_themes(report):
    rows = [{"author": "ann", "theme": theme, "score": 2} for theme in "ab"]
    total_df = report("activity_rollup", rows, [{}]).where(
        "theme IS NULL AND year_month IS NULL"
    )
    assert collect_tuples(total_df) == [(None, None, 2, 1, 4, 1)]


def test_all_users_includes_null_author_only_with_keep_null(spark):
    tables = comments(spark, [{"author": "ann"}, {}]), posts(spark, [{}])
    assert collect_tuples(all_users(*tables), "author") == [("ann",)]
    assert collect_tuples(all_users(*tables, keep_null=True).sort("author"), "author")[
        :1
    ] == [(None,)]
