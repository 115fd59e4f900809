"""String expressions over e-mails, state lists and name parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_email(c: Column) -> Column:
    """Remove leading and trailing spaces; case is kept."""
    return F.trim(c)


def email_md5(c: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of the trimmed, lower-cased e-mail."""
    return F.md5(F.lower(F.trim(c)))


def comma_items(c: Column) -> Column:
    """Split comma-separated text into trimmed, upper-cased, non-empty items (order and repeats kept).

    NULL text gives an empty array.
    """
    items = F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda x: F.upper(F.trim(x)))
    return F.filter(items, lambda x: x != F.lit(""))


def normalize_states(c: Column) -> Column:
    """State codes a request asks for: the non-empty trimmed items, upper-cased."""
    return comma_items(c)


def safe_name(c: Column) -> Column:
    """Replace every character that is not a Unicode letter or digit, '-' or '_' with '_'."""
    return F.regexp_replace(c, r"[^\p{L}\p{N}_-]", "_")


def digits_only(c: Column) -> Column:
    """True when the text is one or more ASCII digits."""
    return F.coalesce(c.rlike(r"^[0-9]+\z"), F.lit(False))
