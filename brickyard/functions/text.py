"""Text clean-up rules, all ``Column -> Column`` and JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing spaces (U+0020 only); CR, LF and tabs stay."""
    return F.trim(col(c))


def strip_line_breaks(c: ColumnOrName) -> Column:
    """Delete every carriage return and line feed anywhere in the value."""
    return F.translate(col(c), "\r\n", "")


def is_untrimmed(c: ColumnOrName) -> Column:
    """True when the value has outer spaces; NULL values are not untrimmed."""
    c = col(c)
    return F.coalesce(c != F.trim(c), F.lit(False))


def contains_ignore_case(c: ColumnOrName, text: str) -> Column:
    """Substring match ignoring letter case; NULL never matches."""
    return F.coalesce(F.lower(col(c)).contains(text.lower()), F.lit(False))
