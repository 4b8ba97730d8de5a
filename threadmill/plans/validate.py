"""Validate raw lines before a load and quarantine invalid ones with a rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.json_values import (
    as_real,
    as_text,
    is_missing,
    is_number,
    is_string,
)
from threadmill.functions.times import is_valid_time
from threadmill.operators.parsing import BLANK, REJECTED, parse_records
from threadmill.schemas import RecordKind
from threadmill.sources.parquet import cluster_by_theme, replace_table


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines, with the first failed check in ``problem``.

    * ``blank``: only whitespace;
    * ``malformed``: not a single JSON object;
    * ``no_id``: the id is not a non-empty string;
    * ``bad_time``: ``created_utc`` is not a number in the valid range;
    * ``bad_score``: the score is present but not numeric.
    """
    record_id = F.col("id")
    created_utc = F.col("created_utc")
    score = F.col("score")
    has_valid_id = (
        record_id.isNotNull() & is_string(record_id) & (as_text(record_id) != "")
    )
    has_valid_timestamp = is_number(created_utc) & F.coalesce(
        is_valid_time(as_real(created_utc)), F.lit(False)
    )
    reason = (
        F.when(F.col("outcome") == BLANK, "blank")
        .when(F.col("outcome") == REJECTED, "malformed")
        .when(~has_valid_id, "no_id")
        .when(~has_valid_timestamp, "bad_time")
        .when(~is_missing(score) & ~is_number(score), "bad_score")
    )
    parsed_df = parse_records(lines, ["id", "created_utc", "score"])
    # Exploding an array of at most one reason drops valid lines and evaluates the checks only once.
    exploded_reason = F.explode(F.array_compact(F.array(reason)))
    return parsed_df.select(*lines.columns, exploded_reason.alias("problem"))


def quarantine(lines: DataFrame, folder: str, kind: RecordKind) -> DataFrame:
    """Overwrite the table ``<folder>/<kind>`` with the invalid lines, unchanged, and return it."""
    return replace_table(
        cluster_by_theme(find_invalid_lines(lines), "line_no"), f"{folder}/{kind.name}"
    )
