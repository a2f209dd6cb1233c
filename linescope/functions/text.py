"""Text helpers that keep string handling inside Spark's native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when stripping text: ASCII tab to carriage
# return, the information separators 0x1C-0x1F, space, next-line, no-break space,
# ogham space, the Unicode spaces U+2000-U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column) -> Column:
    """Remove all Unicode white space from both ends (Spark's plain trim only removes spaces)."""
    return F.btrim(col, F.lit(WHITE_SPACE_CHARS))


def compound_key(col: Column) -> Column:
    """Lookup key of a compound name: surrounding white space removed, then lower-cased.

    Inner spaces and punctuation are kept, so `HDPE 50` and `HDPE-50` stay different keys.
    """
    return F.lower(strip_ws(col))
