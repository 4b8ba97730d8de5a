"""Text validation and tokenization."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def is_utf8(text: Column) -> Column:
    """Validate UTF-8 by round-trip decoding. Much faster than ``is_valid_utf8`` on long lines."""
    return F.format_string("%s", text) == text


def words(text: Column) -> Column:
    """Tokenize into lowercase runs of letters, marks and digits. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )


def find_terms(text: Column, terms: Sequence[str]) -> Column:
    """Return the lowercase ``terms`` that occur as whole words; null or empty if none match.

    A substring pre-filter skips tokenization for most rows, since few contain any of the terms.
    """
    has_substring_match = reduce(or_, (F.lower(text).contains(term) for term in terms))
    return F.when(
        has_substring_match, F.array_intersect(words(text), F.array(*map(F.lit, terms)))
    )
