"""Date expressions: birth-date cutoffs and lenient-but-exact birthday parsing."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Birthday text is accepted in exactly these two shapes (two-digit month and
# day, four-digit year, nothing around them); each must also be a real date.
BIRTHDAY_FORMATS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
)

# Years are counted as 365.25 days; the cutoff drops any fraction of a day.
DAYS_PER_YEAR_X4 = 1461


def cutoff_days(n: int) -> int:
    """Whole days in ``n`` years of 365.25 days, rounded down."""
    return math.floor(n * DAYS_PER_YEAR_X4 / 4)


def cutoff_date(n: int, as_of: dt.date) -> dt.date:
    """Birth-date cutoff for age ``n`` on ``as_of``: as_of minus floor(365.25 n) days."""
    return as_of - dt.timedelta(days=cutoff_days(n))


def dob_cutoff(n: Column, as_of: Column) -> Column:
    """Column form of :func:`cutoff_date` for an integer age column."""
    days = F.floor(n.cast("long") * DAYS_PER_YEAR_X4 / 4).cast("int")
    return F.date_sub(as_of, days)


def age_limits(born: Column, as_of: dt.date) -> tuple[Column, Column]:
    """The highest age whose cutoff a birth date reaches, and the lowest whose cutoff it does not pass.

    Both count by :func:`cutoff_date`. Someone born on the cutoff of an age
    counts as that old and as younger, so the two may be equal.
    """
    quarters = F.date_diff(F.lit(as_of), born).cast("long") * 4
    return (F.floor((quarters + 3) / DAYS_PER_YEAR_X4), F.ceil(quarters / DAYS_PER_YEAR_X4))


def parse_birthday(text: Column) -> Column:
    """Date denoted by free birthday text, NULL unless it has an accepted shape and is a real date."""
    expr = None
    for pattern, fmt in BIRTHDAY_FORMATS:
        branch = F.try_to_date(text, fmt)
        expr = F.when(text.rlike(pattern), branch) if expr is None else expr.when(text.rlike(pattern), branch)
    return expr.otherwise(F.lit(None).cast("date"))
