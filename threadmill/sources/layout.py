"""Path layout for theme files: ``<root>/<theme>/<theme>_<suffix>``.

Each path is either a single file or a folder of part files that, read in name order, make
up the file. Jobs read both forms.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.schemas import RecordKind

Themes = str | Iterable[str]
# File path per theme: a mapping, or a DataFrame of ``theme`` and ``path`` to avoid a collect.
ThemePaths = Mapping[str, str] | DataFrame

_EMPTY_THEME = "%"


def normalize_themes(themes: Themes) -> list[str]:
    """Return one or more themes as a deduplicated list."""
    return [themes] if isinstance(themes, str) else list(dict.fromkeys(themes))


def collect_themes(df: DataFrame) -> list[str]:
    """Collect the distinct themes in ``df``, for jobs that read each theme's files by name."""
    return sorted(row.theme for row in df.select("theme").distinct().toLocalIterator())


def encode_theme(theme: str) -> str:
    """Percent-encode a theme as a single path segment. Ordinary names are unchanged.

    Encoding prevents path traversal, glob expansion and names that Spark treats as hidden.
    """
    encoded = quote(theme, safe="")
    if encoded.startswith(("_", ".")):
        return f"%{ord(encoded[0]):02X}{encoded[1:]}"
    return encoded or _EMPTY_THEME


def encode_theme_column(theme: Column) -> Column:
    """Column version of :func:`encode_theme`. Spark's URL encoder differs in three characters."""
    encoded = F.url_encode(theme)
    for search, replacement in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(search), F.lit(replacement))
    prefix_escaped = F.regexp_replace(
        F.regexp_replace(encoded, r"\A_", "%5F"), r"\A\.", "%2E"
    )
    return F.when(theme == "", _EMPTY_THEME).otherwise(prefix_escaped)


def decode_theme_column(encoded: Column) -> Column:
    """Decode a column of path segments produced by :func:`encode_theme`."""
    decoded = F.when(encoded == _EMPTY_THEME, "").otherwise(F.url_decode(encoded))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)


def theme_folder(root: str, theme: str) -> str:
    return f"{root.rstrip('/')}/{encode_theme(theme)}"


def theme_path_column(root: str, file_name: Column) -> Column:
    """Build the ``path`` column for ``file_name`` in each row's theme folder."""
    folder = encode_theme_column(F.col("theme"))
    return F.concat_ws("/", F.lit(root.rstrip("/")), folder, file_name).alias("path")


def build_theme_paths_df(df: DataFrame, root: str, suffix: str) -> DataFrame:
    """DataFrame version of :func:`theme_paths`, for all distinct themes in ``df``."""
    file_name = F.concat(encode_theme_column(F.col("theme")), F.lit(f"_{suffix}"))
    return (
        df.select("theme")
        .distinct()
        .select("theme", theme_path_column(root, file_name))
    )


def theme_paths(root: str, themes: Themes, suffix: str) -> dict[str, str]:
    """Map each theme to the path of its file with the given suffix."""
    return {
        theme: f"{theme_folder(root, theme)}/{encode_theme(theme)}_{suffix}"
        for theme in normalize_themes(themes)
    }


def raw_paths(root: str, themes: Themes, kind: RecordKind) -> dict[str, str]:
    return theme_paths(root, themes, kind.name)


def cleaned_paths(root: str, themes: Themes, kind: RecordKind) -> dict[str, str]:
    return theme_paths(root, themes, f"{kind.name}.jsonl")


def rejected_paths(root: str, themes: Themes, kind: RecordKind) -> dict[str, str]:
    return theme_paths(root, themes, f"{kind.name}.rejected.jsonl")


def store_path(root: str) -> str:
    """Return the parent folder of both stored tables."""
    return f"{root.rstrip('/')}/tables"


def table_path(root: str, kind: RecordKind) -> str:
    """Return the path of the stored table for ``kind``, shared by all themes."""
    return f"{store_path(root)}/{kind.table}"
