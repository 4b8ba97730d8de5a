"""Project raw dumps, which have about a hundred inconsistent keys, onto the cleaned schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators.cleaning import parse_and_clean, require_fields
from threadmill.operators.parsing import (
    select_records,
    select_rejects,
    require_no_rejects,
)
from threadmill.schemas import RecordKind
from threadmill.session import run_concurrently
from threadmill.sources.dumps import read_dumps
from threadmill.sources.jsonl import (
    object_format,
    scan_lines,
    write_cleaned,
    write_rejects,
)
from threadmill.sources.layout import Themes, normalize_themes
from threadmill.sources.positions import RUN, number_lines
from threadmill.sources.record_table import RecordTable
from threadmill.sources.theme_files import write_file
from threadmill.sources.tsv import write_tsv


def clean_to_jsonl(
    spark: SparkSession,
    root: str,
    themes: Themes,
    kind: RecordKind,
    strict: bool = False,
    single_file: bool = True,
) -> DataFrame:
    """Clean each theme's dump into ``<theme>_<kind>.jsonl``, preserving line order.

    Lines that are not a single JSON object go to ``<theme>_<kind>.rejected.jsonl`` or, if
    ``strict``, fail the job before anything is written. Records erased from the store under
    ``root`` are excluded. Returns the records with their raw line numbers.
    """
    themes = normalize_themes(themes)
    parsed = read_dumps(spark, root, themes, kind, parse_and_clean)
    if strict:
        require_no_rejects(parsed)
    records, table = select_records(parsed), RecordTable(spark, root, kind)
    if table.state.erasures:
        records = table.permitted(records.drop(RUN))
    run_concurrently(
        lambda: write_cleaned(records, root, themes, kind, single_file),
        lambda: write_rejects(parsed, root, themes, kind),
    )
    return records.to(kind.cleaned_schema)


def extract_to_tsv(
    spark: SparkSession,
    source: str,
    target: str,
    kind: RecordKind,
    strict: bool = False,
    single_file: bool = True,
) -> None:
    """Extract the fields of ``kind`` from the JSON Lines file ``source`` to the TSV ``target``.

    Unlike cleaning, this fails if a field is missing from every record. Malformed lines go
    to ``<target>.rejected.jsonl`` or, if ``strict``, fail the job before anything is written.
    """
    lines = scan_lines(spark, [source], F.lit(source))
    parsed = number_lines(parse_and_clean(lines, kind))
    if strict:
        require_no_rejects(parsed)
    require_fields(parsed, lines, kind)
    rejects_path = f"{target.rstrip('/')}.rejected.jsonl"
    rejects_format = object_format(["line_no", "json_line"])
    run_concurrently(
        lambda: write_tsv(
            select_records(parsed), target, kind.field_names, ["line_no"], single_file
        ),
        lambda: write_file(
            select_rejects(parsed), rejects_path, rejects_format, ["line_no"]
        ),
    )
