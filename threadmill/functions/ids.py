"""Ids as other records cite them: ``link_id`` and ``parent_id`` carry a type prefix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMENT_PREFIX = "t1_"
POST_PREFIX = "t3_"


def comment_key() -> Column:
    """The ``parent_id`` that a reply to this comment has."""
    return _prefixed_id(COMMENT_PREFIX)


def post_key() -> Column:
    """The ``link_id`` that a comment on this post has."""
    return _prefixed_id(POST_PREFIX)


def is_reply_to_comment() -> Column:
    return F.col("parent_id").startswith(COMMENT_PREFIX)


def is_reply_to_post() -> Column:
    return F.col("parent_id").startswith(POST_PREFIX)


def _prefixed_id(prefix: str) -> Column:
    """The prefixed id of a row that has one.

    The result is never null, so a join adds no null filter below it. Such a filter on one side
    of a self-join would keep the two sides from sharing their shuffle.
    """
    return F.concat_ws("", F.lit(prefix), "id")
