"""Predicates on cleaned columns. String comparisons are exact, and nulls never pass a filter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The forum's placeholders for deleted accounts or text, and for text removed by a moderator.
DELETED = "[deleted]"
REMOVED = "[removed]"

# Serialized JSON values indicating that a post has no media.
EMPTY_MEDIA = ("null", "{}", "[]", '""', "0", "false")


def is_user(author: str = "author") -> Column:
    """Check that the ``author`` column is neither empty nor the deleted-account placeholder."""
    return ~F.col(author).isin("", DELETED)


def has_link_id() -> Column:
    """Check that the comment references its post through a non-empty ``link_id``."""
    return F.col("link_id") != ""


def has_readable_body() -> Column:
    """Check that the comment body is not empty, deleted or removed."""
    return ~F.col("body").isin("", DELETED, REMOVED)


def has_media(media: Column) -> Column:
    return ~media.isin(*EMPTY_MEDIA)
