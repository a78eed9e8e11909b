"""Tokenizing message text with built-in Spark expressions.

A message is split on ASCII white space; each piece loses the ASCII
punctuation at both of its ends unless fewer than two characters would remain
(so emoticons such as ``:)`` survive); pieces shorter than two characters are
dropped. Other white space (no-break, zero-width, ideographic) does not split.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, carriage return, vertical tab and form feed.
ASCII_WHITE_SPACE = r"[ \t\n\r\x0B\f]+"

# All ASCII punctuation.
PUNCTUATION = string.punctuation
_AT_AN_EDGE = r"\A\p{Punct}|\p{Punct}\z"


def _strip_edges(piece: Column) -> Column:
    stripped = F.btrim(piece, F.lit(PUNCTUATION))
    # Most pieces have none, and trimming costs far more than this test.
    return F.when(piece.rlike(_AT_AN_EDGE) & (F.length(stripped) >= 2), stripped).otherwise(piece)


def tokenize(text: Column) -> Column:
    """Tokens of ``text`` as ``array<string>``, in order; null text gives null."""
    pieces = F.filter(F.split(text, ASCII_WHITE_SPACE), lambda piece: F.length(piece) >= 2)
    return F.transform(pieces, _strip_edges)


def is_all_capitals(token: Column) -> Column:
    """True when the token has a cased letter and no lower-case one."""
    return (F.lower(token) != token) & (F.upper(token) == token)  # most tokens fail the first test


def count_char(text: Column, char: str) -> Column:
    """Occurrences of one character in ``text`` (0 for null text)."""
    return F.coalesce(F.length(text) - F.length(F.replace(text, F.lit(char), F.lit(""))), F.lit(0))
