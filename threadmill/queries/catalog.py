"""Catalog of named queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from threadmill.queries import (
    audits,
    cleaning,
    content,
    estimates,
    exports,
    graphs,
    models,
    profiles,
    store,
    streams,
    summaries,
    threads,
    trends,
    users,
)

_QUERY_MODULES = (
    *(cleaning, summaries, exports, store, profiles, audits),
    *(users, trends, threads, content, graphs, estimates, models, streams),
)


@dataclass(frozen=True)
class NamedQuery:
    """A query function and, if its result is exact, its reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def get_named_queries() -> dict[str, NamedQuery]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: NamedQuery(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
