"""Text column functions shared by chunking, encoding and question handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 whitespace code points of Python's argument-free str.split(), as a Java regex class:
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000. U+200B (zero-width space) is deliberately not in it.
WHITESPACE_CLASS = (
    "[\\x{0009}-\\x{000D}\\x{001C}-\\x{0020}\\x{0085}\\x{00A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Maximal runs of non-whitespace characters; case and punctuation are kept.

    A NULL text gives NULL; an empty or blank text gives an empty array.
    """
    return F.array_remove(F.split(_col(text), WHITESPACE_RUN, -1), "")


def word_count(text: Column | str) -> Column:
    return F.size(words(text))


def normalize_question(text: Column | str) -> Column:
    """Collapse whitespace runs to one space, strip both ends, then full Unicode lower case."""
    collapsed = F.regexp_replace(_col(text), WHITESPACE_RUN, " ")
    return F.lower(F.trim(collapsed))


def source_name(path: Column | str) -> Column:
    """Last path segment, extension included."""
    return F.substring_index(_col(path), "/", -1)
