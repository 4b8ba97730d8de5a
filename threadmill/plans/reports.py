"""Run a named report with user-supplied parameters and an optional author list."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators.skew import small_side
from threadmill.sources.names import read_names


class ReportUsageError(ValueError):
    """Raised when a report gets an invalid parameter or an author list it does not support."""


def run_report(
    spark: SparkSession,
    report: Callable[..., DataFrame],
    folder: str,
    parameters: Mapping[str, str],
    authors: str | None = None,
) -> DataFrame:
    """Run ``report`` on an archive, or on the stored tables under ``folder``.

    Each parameter is a string cast to the type of its default; lists are comma-separated. The
    ``authors`` file supplies a lookup's requests, and filters any other report to those authors.
    """
    _, _, *options = inspect.signature(report).parameters.values()
    defaults = {option.name: option.default for option in options}
    if unknown := parameters.keys() - defaults.keys():
        known = ", ".join(defaults) or "none"
        raise ReportUsageError(
            f"{report.__name__} has no {min(unknown)}; its parameters: {known}"
        )
    kwargs = {
        name: _cast_parameter(name, text, defaults[name])
        for name, text in parameters.items()
    }
    if authors and "authors" in defaults:
        return report(spark, folder, **kwargs | {"authors": authors})

    result = report(spark, folder, **kwargs)
    if not authors:
        return result
    if "author" not in result.columns:
        raise ReportUsageError(f"{report.__name__} does not report by author")
    requested_authors = small_side(
        read_names(spark, authors).select("author").distinct()
    )
    return result.join(requested_authors, "author", "left_semi").select(*result.columns)


def _cast_parameter(name: str, text: str, default: Any) -> Any:
    if isinstance(default, tuple):
        return tuple(
            _cast_parameter(name, item, default[0]) for item in text.split(",")
        )
    try:
        return text if default is None else type(default)(text)
    except ValueError:
        raise ReportUsageError(f"{name} must be like {default}, not {text!r}") from None
