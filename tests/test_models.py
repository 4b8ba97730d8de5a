"""Test the models on held-out records and degenerate input, and check for temporal data leakage."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from tests.builders import comments, posts, collect_tuples
from tests.comparison import connect_duckdb
from threadmill.models.controversy import predict_controversial_comments
from threadmill.models.engagement import predict_post_comments
from threadmill.models.recommendations import recommend_themes
from threadmill.models.segments import segment_users


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_controversy_model_learns_predictive_word_without_label_leakage(spark):
    def make_comments(timestamp, body, label, count=1):
        return [
            {"created_utc": timestamp, "body": body, "controversiality": label}
        ] * count

    rows = make_comments(1, "Pineapple!", 1, 30) + make_comments(1, "basil", 0, 30)
    rows += (
        make_comments(1, "basil", 7, 99)
        + make_comments(0, "basil", 1, 99)
        + make_comments(1, None, None)
    )
    rows += (
        make_comments(9, "pineapple", 0, 99)
        + make_comments(9, "basil", 1, 99)
        + make_comments(9, None, None)
    )
    comments_df = comments(spark, [row | {"id": str(n)} for n, row in enumerate(rows)])
    predictions = collect_tuples(
        predict_controversial_comments(comments_df, 9),
        "controversiality",
        "probability",
    )
    assert len(predictions) == 199
    assert dict(predictions) == pytest.approx({0: 1, 1: 0, None: 0.5}, abs=0.1)


def test_engagement_model_learns_question_mark_feature(spark):
    def make_posts(timestamp, title, num_comments, count=1):
        return [
            {"created_utc": timestamp, "title": title, "num_comments": num_comments}
        ] * count

    rows = (
        make_posts(1, "Why?", 50, 900)
        + make_posts(1, "Why", 0, 900)
        + make_posts(1, "Why?", -1, 900)
    )
    rows += (
        make_posts(1, None, None) + make_posts(9, "How?", 0) + make_posts(9, "How", 50)
    )
    posts_df = posts(spark, [row | {"id": str(n)} for n, row in enumerate(rows)])
    predictions = dict(
        collect_tuples(predict_post_comments(posts_df, 9), "num_comments", "prediction")
    )
    assert predictions[0] > math.log(51) - 1 and predictions[50] < 1


def test_recommendations_fall_back_to_popular_themes(spark):
    users_by_theme = {"big": "abcd", "mid": "ae", "tiny": "f"}
    rows = [
        {"id": theme + user, "theme": theme, "author": user, "created_utc": 1}
        for theme, users in users_by_theme.items()
        for user in users
    ]
    result_df = recommend_themes(comments(spark, rows), cutoff=2).where(
        "author IN ('a', 'f')"
    )
    assert sorted(collect_tuples(result_df)) == [
        ("a", 1, "tiny"),
        ("f", 1, "big"),
        ("f", 2, "mid"),
    ]


@pytest.mark.parametrize("points", [1, 3])
def test_segmentation_with_fewer_distinct_points_than_clusters(spark, points):
    rows = [
        {"author": f"{prefix}{n}"}
        for prefix in "ab"
        for n in range(points)
        for _ in range(n + 1)
    ]
    segments_df = segment_users(comments(spark, []), posts(spark, rows))
    pairs = set(collect_tuples(segments_df, "post_count", "segment"))
    assert sorted(segment for _, segment in pairs) == list(range(points))


def test_least_similar_related_theme_outranks_popularity_fallback(spark):
    shared_themes = [f"t{n}" for n in range(100)]
    themes_by_user = {
        "ann": shared_themes,
        "bob": [*shared_themes, "rare"],
        "cy": ["big"],
        "di": ["big"],
    }
    rows = [
        {"id": theme + user, "theme": theme, "author": user, "created_utc": 1}
        for user, themes in themes_by_user.items()
        for theme in themes
    ]
    result_df = recommend_themes(comments(spark, rows), cutoff=2).where(
        "author = 'ann'"
    )
    assert sorted(collect_tuples(result_df)) == [("ann", 1, "rare"), ("ann", 2, "big")]
