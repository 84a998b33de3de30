"""Date rules: strict parsing of delivered date texts and future-date removal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from brickyard.functions.text import ColumnOrName, col

def parse_date_text(c: ColumnOrName) -> Column:
    """A date if the text reads yyyyMMdd or yyyy-MM-dd and names a real day, else NULL.

    Only eight characters are a compact date, so texts such as ``5489`` are never read as a year.  The
    cast refuses anything but digits in them, except for what may follow a day of one digit, so the last
    is checked.  Casts read a date in less time than patterns do, and ``try_cast`` turns impossible days
    (``20230230``) into NULL instead of failing the job.
    """
    c = col(c)
    digits = F.substring(c, 8, 1).between("0", "9")
    dashed = F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"), F.substring(c, 7, 2))
    return (F.when(F.length(c) == 8, F.when(digits, dashed.try_cast("date")))
             .when((F.length(c) == 10) & c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date")))


def is_present_text(c: ColumnOrName) -> Column:
    """True for text that is neither NULL nor blank."""
    c = col(c)
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def failed_date_text(c: ColumnOrName) -> Column:
    """True when a present date text does not give a date."""
    return is_present_text(c) & parse_date_text(c).isNull()


def as_of_date(as_of: dt.datetime) -> Column:
    """The UTC calendar date of the run's reference time, as a literal."""
    return F.lit(as_of.astimezone(dt.timezone.utc).date())


def null_future_dates(c: ColumnOrName, as_of: dt.datetime) -> Column:
    """NULL for dates later than ``as_of``; there is no lower bound."""
    c = col(c)
    return F.when(c <= as_of_date(as_of), c)


def month_start(c: ColumnOrName) -> Column:
    """First day of the date's month."""
    return F.trunc(col(c), "month")


def month_index(c: ColumnOrName) -> Column:
    """12 x year + month, for whole-month differences."""
    c = col(c)
    return F.year(c) * 12 + F.month(c)
