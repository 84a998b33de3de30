"""Sales amount and price repair.

The load rules read the *raw* amount and price, so they must be applied in one
``select`` over the raw columns (chained ``withColumn`` calls would feed one
repair into the other).  All arithmetic is exact decimal: integers are cast to
decimals before dividing, and rounding is half away from zero before any cast
to an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brickyard.functions.text import ColumnOrName, col

WHOLE = "decimal(20,0)"


def price_usable(price: ColumnOrName) -> Column:
    """A price is usable when it is neither NULL nor 0."""
    price = col(price)
    return price.isNotNull() & (price != F.lit(0))


def _line_value(quantity: Column, price: Column) -> Column:
    return quantity.cast(WHOLE) * F.abs(price)


def repair_amount(amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Loaded amount.

    * a raw amount above 0 is kept (even if it is not quantity x price);
    * otherwise, with a usable price, quantity x |price| rounded to a whole number
      (NULL when it is too large for the column);
    * otherwise the raw amount, or NULL when quantity is 0 or NULL.
    """
    amount, quantity, price = col(amount), col(quantity), col(price)
    recomputed = F.round(_line_value(quantity, price), 0).try_cast("bigint")
    kept = F.when(quantity.isNotNull() & (quantity != F.lit(0)), amount)
    return (F.when(amount > F.lit(0), amount)
             .when(price_usable(price), recomputed)
             .otherwise(kept))


def repair_price(amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Loaded price.

    * a usable price becomes |price|;
    * otherwise 0 when quantity is 0;
    * otherwise amount / quantity rounded to 2 places (may be negative or NULL).
    """
    amount, quantity, price = col(amount), col(quantity), col(price)
    derived = F.round(amount.cast(WHOLE) / quantity.cast(WHOLE), 2)
    return (F.when(price_usable(price), F.abs(price))
             .when(quantity == F.lit(0), F.lit(0))
             .otherwise(derived)).try_cast("decimal(10,2)")


def amount_mismatch(amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName,
                    absolute_price: bool = False) -> Column:
    """True when the amount is NULL, at most 0, or differs exactly from quantity x price.

    A NULL product never differs, so a positive amount with a NULL price or
    quantity is not flagged.
    """
    amount, quantity, price = col(amount), col(quantity), col(price)
    p = F.abs(price) if absolute_price else price
    product = quantity.cast(WHOLE) * p
    return amount.isNull() | (amount <= F.lit(0)) | F.coalesce(amount != product, F.lit(False))


def strict_amount(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Strict alternative amount: quantity x |price|, not rounded."""
    return _line_value(col(quantity), col(price)).cast("decimal(22,2)")


def strict_price(amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Strict alternative price: amount / quantity to 4 places when the price is
    NULL or not positive (NULL for a 0 or NULL quantity), else the raw price."""
    amount, quantity, price = col(amount), col(quantity), col(price)
    derived = F.when(quantity != F.lit(0),
                     F.round(amount.cast(WHOLE) / quantity.cast(WHOLE), 4))
    return (F.when(price.isNull() | (price <= F.lit(0)), derived)
             .otherwise(price)).try_cast("decimal(24,4)")
