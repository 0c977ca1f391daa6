"""Column expressions that cut text into lines and tokens.

Line breaks are LF, CR or CRLF, and a break at the very end of a text adds no
line, as Hadoop's line reader does. Tokens follow Java's ``String.split`` with a
single-character separator: leading and interior empty pieces are kept,
trailing ones dropped, and a text without the separator is one piece.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three line terminators, longest first so CRLF counts as one break.
LINE_BREAK = r"\r\n|\r|\n"

_REGEX_SPECIAL = set(".$^{}[]()|*+?\\")


def _literal(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError("the separator must be one character")
    return "\\" + sep if sep in _REGEX_SPECIAL else sep


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def split_lines(text: Column) -> Column:
    """Array of the lines of ``text``; null or empty text has no lines."""
    parts = F.split(text, LINE_BREAK, -1)
    return (
        F.when(text.isNull(), empty_strings())
        .when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )


def split_pieces(text: Column, sep: str = " ") -> Column:
    """Array of the ``sep``-separated pieces of ``text``, Java split style.

    An empty text gives one empty piece; a text made only of separators gives
    none; null gives none.
    """
    pattern = _literal(sep)
    trimmed = F.rtrim(text, F.lit(sep))
    return (
        F.when(text.isNull(), empty_strings())
        .when(text == "", F.array(F.lit("")))
        .when(trimmed == "", empty_strings())
        .otherwise(F.split(trimmed, pattern, -1))
    )


def split_tokens(line: Column) -> Column:
    """Tokens of a line, cut at each single space U+0020."""
    return split_pieces(line, " ")
