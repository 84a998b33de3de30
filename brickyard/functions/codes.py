"""Code decoding and alias normalisation.

The maps below are the warehouse's published labels; they are matched after
trimming outer spaces and upper-casing, so ``' m'`` decodes like ``'M'``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from brickyard.functions.text import ColumnOrName, col, strip_line_breaks, trim_spaces

# Label for a missing or unrecognised code.
UNKNOWN = "n/a"

# CRM marital status codes.
MARITAL_STATUS = {"M": "Married", "S": "Single"}

# CRM gender codes (letters only).
CRM_GENDER = {"M": "Male", "F": "Female"}

# CRM product line codes.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender text: letters or whole words.
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}

# ERP country codes that are replaced by a country name; other values pass through.
COUNTRY_ALIASES = {"US": "United States", "USA": "United States", "DE": "Germany"}

# Accepted values of the category maintenance flag (compared ignoring case).
MAINTENANCE_FLAGS = ("Yes", "No")

# Labels a cleaned gender may take.
GENDER_LABELS = ("Male", "Female", UNKNOWN)


def _lookup(key: Column, mapping: Mapping[str, str], otherwise: Column) -> Column:
    expr = None
    for code, label in mapping.items():
        expr = (F.when(key == F.lit(code), F.lit(label)) if expr is None
                else expr.when(key == F.lit(code), F.lit(label)))
    return otherwise if expr is None else expr.otherwise(otherwise)


def decode_codes(c: ColumnOrName, mapping: Mapping[str, str], default: str = UNKNOWN,
                 strip_breaks: bool = False) -> Column:
    """Closed mapping: trimmed, upper-cased code to label; anything else is ``default``.

    With ``strip_breaks`` CR and LF are deleted before trimming (ERP text).
    """
    c = col(c)
    if strip_breaks:
        c = strip_line_breaks(c)
    key = F.upper(trim_spaces(c))
    return _lookup(key, {k.upper(): v for k, v in mapping.items()}, F.lit(default))


def normalize_aliases(c: ColumnOrName, mapping: Mapping[str, str], blank: str = UNKNOWN) -> Column:
    """Open mapping: CR/LF removed and trimmed; known aliases (any case) replaced,
    NULL or empty becomes ``blank``, other values pass through cleaned, keeping case."""
    cleaned = trim_spaces(strip_line_breaks(col(c)))
    key = F.upper(cleaned)
    mapped = _lookup(key, {k.upper(): v for k, v in mapping.items()}, cleaned)
    return F.when(cleaned.isNull() | (cleaned == F.lit("")), F.lit(blank)).otherwise(mapped)


def marital_status(c: ColumnOrName) -> Column:
    return decode_codes(c, MARITAL_STATUS)


def crm_gender(c: ColumnOrName) -> Column:
    return decode_codes(c, CRM_GENDER)


def product_line(c: ColumnOrName) -> Column:
    return decode_codes(c, PRODUCT_LINE)


def erp_gender(c: ColumnOrName) -> Column:
    return decode_codes(c, ERP_GENDER, strip_breaks=True)


def country(c: ColumnOrName) -> Column:
    return normalize_aliases(c, COUNTRY_ALIASES)


def prefer_source(primary: ColumnOrName, fallback: ColumnOrName, unknown: str = UNKNOWN) -> Column:
    """The primary value unless it is unknown or NULL, then the fallback, then unknown."""
    return F.coalesce(F.nullif(col(primary), F.lit(unknown)), col(fallback), F.lit(unknown))
