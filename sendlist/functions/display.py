"""Display expressions: percentages, human-readable sizes and ledger text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KIB = 1024


def percent(part: Column, total: Column) -> Column:
    """Whole percent of ``part`` in ``total``, halves to even; 0 when the total is 0."""
    exact = part.cast("decimal(38,0)") * F.lit(100) / F.nullif(total, F.lit(0)).cast("decimal(38,0)")
    return F.coalesce(F.bround(exact, 0).cast("int"), F.lit(0))


def format_size(v: Column) -> Column:
    """Size text in base 1024: 'N B', or one decimal and KB, MB or GB; NULL or 0 is '0 B'."""

    def scaled(power: int, unit: str) -> Column:
        # Dividing by a power of two is exact in double precision, and bround
        # rounds that exact value half to even before it is formatted.
        quotient = v.cast("double") / F.lit(float(KIB**power))
        return F.format_string(f"%.1f {unit}", F.bround(quotient, 1))

    return (
        F.when(v.isNull() | (v == 0), F.lit("0 B"))
        .when(v < KIB, F.concat(v.cast("string"), F.lit(" B")))
        .when(v < KIB**2, scaled(1, "KB"))
        .when(v < KIB**3, scaled(2, "MB"))
        .otherwise(scaled(3, "GB"))
    )


def timestamp_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (fraction dropped), or '' when NULL."""
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit(""))


def count_text(c: Column) -> Column:
    """Row-count text with thousands commas removed, as a number when only ASCII digits remain."""
    cleaned = F.regexp_replace(c, ",", "")
    return F.when(cleaned.rlike(r"^[0-9]+\z"), cleaned.try_cast("long"))
