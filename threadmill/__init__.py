"""Threadmill: clean, store and analyse discussion-forum archives with PySpark."""

from threadmill.schemas import COMMENTS, KINDS, SUBMISSIONS, RecordKind
from threadmill.session import build_session

__all__ = ["COMMENTS", "KINDS", "SUBMISSIONS", "RecordKind", "build_session"]
