"""Key conforming rules that make the CRM and ERP keys joinable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brickyard.functions.text import ColumnOrName, col

# Leading marker on some ERP demographics customer numbers.
DEMOGRAPHICS_PREFIX = "NAS"


def category_id(raw_key: ColumnOrName) -> Column:
    """Characters 1-5 of the composite product key, hyphens turned to underscores."""
    return F.replace(F.substring(col(raw_key), 1, 5), F.lit("-"), F.lit("_"))


def product_number(raw_key: ColumnOrName) -> Column:
    """Characters 7 onward of the composite product key (empty when shorter)."""
    return F.substr(col(raw_key), F.lit(7))


def strip_prefix(c: ColumnOrName, prefix: str = DEMOGRAPHICS_PREFIX) -> Column:
    """Remove one leading ``prefix``, matched in any letter case."""
    c = col(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper()),
                  F.substr(c, F.lit(n + 1))).otherwise(c)


def strip_separator(c: ColumnOrName, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(col(c), F.lit(sep), F.lit(""))


def fill_default(c: ColumnOrName, value) -> Column:
    """Replace NULL with ``value``; other values, negatives included, stay."""
    return F.coalesce(col(c), F.lit(value))


def join_key(c: ColumnOrName) -> Column:
    """Case-insensitive form of a text key, used on both sides of an equi-join."""
    return F.upper(col(c))
