"""Splitting multi-valued text and tokenising prose."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space used to separate words: the characters Python's
# str.split() treats as white space.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000"
)

# A word: a maximal run of characters that are not white space.
WORD_PATTERN = f"[^{WHITESPACE_CLASS}]+"


def split_literal(col: Column, sep: str = "/") -> Column:
    """Split text at every literal ``sep``; k separators give k+1 tokens."""
    return F.split(col, re.escape(sep), -1)


def words(col: Column) -> Column:
    """Array of lower-cased words of ``col`` (punctuation stays in words)."""
    return F.regexp_extract_all(F.lower(col), F.lit(WORD_PATTERN), 0)
