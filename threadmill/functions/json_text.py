"""Expressions on raw JSON text, for cases where parsing would change its representation.

VARIANT sorts keys and reformats numbers. These patterns are only applied to lines that also go
through the JSON parser, which remains the source of truth for validity and values.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.functions.json_values import is_missing

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_BARE_LITERAL_PATTERN = r"[-+.\w]++"
# Randomly generated in each process so that it cannot collide with input data.
_SENTINEL = f"mark_{uuid.uuid4().hex}"


def is_single_json_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value and can be safely embedded in a line."""
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]'))
    )
    return F.try_variant_get(parsed_array, "$[1]", "string").eqNullSafe(_SENTINEL)


def extract_raw_value(line: Column, key: str, parsed_value: Column) -> Column:
    """Extract the raw JSON text of the top-level ``key``'s value from ``line``.

    The line is tokenized on brackets and on the key, including its escaped forms. Tracking the
    nesting depth distinguishes the key from nested keys of the same name and locates the end of
    its value, however deeply nested. For duplicate keys, the last occurrence is used. Lines whose
    ``parsed_value`` is missing are not scanned.
    """
    key_pattern = rf'"{"".join(map(_json_char_pattern, key))}"\s*+:\s*+'
    content_pattern = rf'(?:(?!{key_pattern}){_STRING_PATTERN}|[^"\[\]{{}}]++)++'
    tokens = F.regexp_extract_all(
        line, F.lit(rf"{key_pattern}|[\[\]{{}}]|{content_pattern}"), 0
    )

    def scan_token(state: Column, token: Column) -> Column:
        offset = state["read"] + F.length(token)
        depth_delta = (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        depth = state["depth"] + depth_delta
        end = F.when((state["end"] == 0) & (depth == 1), offset).otherwise(state["end"])
        is_key = (
            (state["depth"] == 1)
            & token.startswith('"')
            & token.rlike(rf"\A{key_pattern}")
        )
        return F.when(is_key, _scan_state(offset, depth, offset, F.lit(0))).otherwise(
            _scan_state(offset, depth, state["start"], end)
        )

    def extract_value(state: Column) -> Column:
        text = F.substr(line, state["start"] + 1, state["end"] - state["start"])
        return F.regexp_extract(
            text, rf"(?s)\A(?:[\[{{].*|{_STRING_PATTERN}|{_BARE_LITERAL_PATTERN})", 0
        )

    raw_value = F.aggregate(
        tokens, _scan_state(*[F.lit(0)] * 4), scan_token, extract_value
    )
    return F.when(~is_missing(parsed_value), raw_value)


def canonicalize_json(text: Column) -> Column:
    """Compact valid JSON, sorting keys, unescaping non-ASCII and preserving numeric literals."""
    number_pattern = rf'\G((?:{_STRING_PATTERN}|[^"0-9-]++)*+)({_BARE_LITERAL_PATTERN})'
    with_quoted_numbers = F.regexp_replace(text, number_pattern, f'$1"{_SENTINEL}$2"')
    return F.regexp_replace(
        F.to_json(F.try_parse_json(with_quoted_numbers)), f'"{_SENTINEL}([^"]+)"', "$1"
    )


def truncate_long_numbers(line: Column) -> Column:
    """Truncate very long numeric literals in ``line`` so that every integer fits in 64 bits."""
    prefix_pattern = rf'(?:{_STRING_PATTERN}|[^"0-9]++|[0-9]{{1,17}}+(?![0-9]))*+'
    truncated = F.regexp_replace(line, rf"\G({prefix_pattern}[0-9]{{2}})[0-9]++", "$1")
    return F.when(line.rlike("[0-9]{18}") & F.is_valid_utf8(line), truncated).otherwise(
        line
    )


def _json_char_pattern(character: str) -> str:
    return rf"(?:{re.escape(character)}|\\u(?i:{ord(character):04x}))"


def _scan_state(offset: Column, depth: Column, start: Column, end: Column) -> Column:
    """Build a struct of character offset, nesting depth and value span (``end`` is 0 if unknown)."""
    fields = {"read": offset, "depth": depth, "start": start, "end": end}
    return F.struct(*(value.alias(name) for name, value in fields.items()))
