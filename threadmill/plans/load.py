"""Load records into the stored tables. The first record per id is kept and never updated.

Each job takes one or both record kinds. A load becomes visible atomically across both tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators.cleaning import parse_and_clean
from threadmill.operators.normalizing import normalize_cleaned, parse_and_normalize
from threadmill.operators.parsing import (
    select_records,
    select_rejects,
    require_no_rejects,
)
from threadmill.schemas import KINDS, RecordKind
from threadmill.scratch import materialize
from threadmill.session import map_concurrently
from threadmill.sources.dumps import read_dumps
from threadmill.sources.jsonl import object_format, read_cleaned, write_rejects
from threadmill.sources.layout import Themes, encode_theme, normalize_themes
from threadmill.sources.record_table import RecordTable
from threadmill.sources.store import Store
from threadmill.sources.theme_files import write_file

Kinds = RecordKind | Iterable[RecordKind]
Tables = dict[RecordKind, RecordTable]


def load_cleaned(
    spark: SparkSession,
    root: str,
    themes: Themes,
    kinds: Kinds = KINDS,
    load_id: str | None = None,
) -> Tables:
    """Load the themes' cleaned files and return the updated tables."""
    themes = normalize_themes(themes)
    records = _read_per_kind(
        kinds, lambda kind: read_cleaned(spark, root, themes, kind, numbered=True)
    )
    return load_together(records, root, load_id)


def load_raw(
    spark: SparkSession,
    root: str,
    themes: Themes,
    kinds: Kinds = KINDS,
    load_id: str | None = None,
    strict: bool = False,
) -> Tables:
    """Load the themes' raw dumps without cleaning them, so that missing keys get defaults.

    Malformed lines go to ``<theme>_<kind>.rejected.jsonl`` or, if ``strict``, fail the job
    before anything is written.
    """
    themes, store = normalize_themes(themes), Store(spark, root)
    parsed = _read_per_kind(
        kinds, lambda kind: read_dumps(spark, root, themes, kind, parse_and_normalize)
    )
    if strict:
        map_concurrently(require_no_rejects, parsed.values())
    map_concurrently(
        lambda kind: write_rejects(parsed[kind], root, themes, kind), parsed
    )
    store.load({kind: select_records(lines) for kind, lines in parsed.items()}, load_id)
    return store.tables()


def load_together(
    records: Mapping[RecordKind, DataFrame], root: str, load_id: str | None = None
) -> Tables:
    """Load one DataFrame of cleaned records per kind."""
    store = Store(next(iter(records.values())).sparkSession, root)
    store.load(
        {kind: normalize_cleaned(df, kind) for kind, df in records.items()}, load_id
    )
    return store.tables()


def load_records(
    records: DataFrame, root: str, kind: RecordKind, load_id: str | None = None
) -> RecordTable:
    """Load a DataFrame of cleaned records of a single kind."""
    load_together({kind: records}, root, load_id)
    return RecordTable(records.sparkSession, root, kind)


def load_delivery(
    lines: Mapping[RecordKind, DataFrame], root: str, load_id: str
) -> Tables:
    """Clean a delivery of raw lines from any themes and insert only the new records.

    Malformed lines go to ``<root>/rejected/<kind>.<load_id>.jsonl``.
    """

    def clean(kind: RecordKind) -> DataFrame:
        parsed = materialize(parse_and_clean(lines[kind], kind))
        rejects = select_rejects(parsed)
        path = f"{root}/rejected/{kind.name}.{encode_theme(load_id)}.jsonl"
        write_file(rejects.hint("rebalance"), path, object_format(rejects.columns))
        return select_records(parsed)

    return load_together(_read_per_kind(lines, clean), root, load_id)


def preview_load(records: DataFrame, table: RecordTable) -> DataFrame:
    """Dry-run a load of ``records`` and return row counts per theme, without modifying the table.

    ``offered_rows`` is the sum of ``erased_rows`` (blocked from reloading), ``repeated_rows``
    (duplicates of an earlier line's id), ``known_rows`` (already stored) and ``new_rows``.
    """
    projected = materialize(records.select("line_no", "theme", "id", "author"))
    permitted = table.permitted(projected)
    deduplicated, _ = table.offer(permitted.drop("author"))
    steps = (
        projected,
        permitted,
        deduplicated,
        deduplicated.where(~F.col("is_reserve")),
    )
    tagged_steps = [
        df.select("theme", F.lit(step).alias("step")) for step, df in enumerate(steps)
    ]
    input_count, permitted_count, distinct_count, new_count = (
        F.count_if(F.col("step") == step) for step in range(4)
    )
    by_theme = reduce(DataFrame.union, tagged_steps).groupBy("theme")
    return by_theme.agg(
        input_count.alias("offered_rows"),
        (input_count - permitted_count).alias("erased_rows"),
        (permitted_count - distinct_count).alias("repeated_rows"),
        (distinct_count - new_count).alias("known_rows"),
        new_count.alias("new_rows"),
    )


def _read_per_kind(
    kinds: Kinds, read: Callable[[RecordKind], DataFrame]
) -> dict[RecordKind, DataFrame]:
    kinds = [kinds] if isinstance(kinds, RecordKind) else list(kinds)
    return dict(zip(kinds, map_concurrently(read, kinds)))
