"""Column-level cleansing rules (``Column -> Column``), all built-in Spark expressions."""

from brickyard.functions import amounts, codes, dates, keys, text

__all__ = ["amounts", "codes", "dates", "keys", "text"]
