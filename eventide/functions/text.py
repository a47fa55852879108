"""Text helpers with Java-like semantics, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020 (space and control characters), as Java's
# String.trim() removes them.
_CTRL_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"
# Unicode white space plus the ASCII separators Java treats as white space.
_BLANK = r"^[\p{IsWhite_Space}\x1c-\x1f]*$"
# Surrounding white space for number parsing.
_WS_TRIM = r"^[\p{IsWhite_Space}\x00-\x20]+|[\p{IsWhite_Space}\x00-\x20]+$"


def trim_control(c: Column) -> Column:
    """Remove leading and trailing characters with code point U+0020 or below."""
    return F.regexp_replace(c, _CTRL_TRIM, "")


def trim_space(c: Column) -> Column:
    """Remove surrounding white space (Unicode white space and controls)."""
    return F.regexp_replace(c, _WS_TRIM, "")


def is_blank(c: Column) -> Column:
    """True when the text is empty or only white space."""
    return c.rlike(_BLANK)


def split_keep_inner(c: Column, sep: str = ",") -> Column:
    """Split on ``sep`` and drop empty tokens at the end only, as Java's split.

    An empty text gives one empty token; a text of only separators gives none.
    """
    parts = F.split(c, sep, -1)
    # Index of the last non-empty token; every token after it is dropped.
    last = F.aggregate(F.transform(parts, lambda x, i: F.when(x != "", i + 1).otherwise(0)),
                       F.lit(0), lambda acc, x: F.greatest(acc, x))
    return F.when(c == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, last))
