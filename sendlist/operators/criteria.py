"""Request criteria as row selections.

A :class:`Criterion` is one request's condition: an age threshold, a list of
state codes or a ZIP list, with its comparison. It knows how to select rows
from a source given the names of that source's columns, and which column
becomes the extract's ``condition_field``.

Comparisons, exactly as requests define them:

* age on a stored integer age: ``greater`` keeps ``age >= n``, ``less`` keeps
  ``age < n`` (the two split the non-NULL ages cleanly);
* age on a birth date: ``greater`` keeps dates on or before the cutoff,
  ``less`` keeps dates on or after it (someone born on the cutoff is in both);
* state: ``include`` keeps stored states equal to a listed code,
  ``exclude`` keeps non-NULL states equal to none; stored states are never
  normalised;
* zips: ZIP-list membership or non-membership (see :mod:`sendlist.operators.zips`).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendlist.functions.dates import cutoff_date
from sendlist.operators.zips import ZipList, zip_exclude, zip_include

AGE, STATE, ZIPS = "age", "state", "zips"
GREATER, LESS, INCLUDE, EXCLUDE = "greater", "less", "include", "exclude"
COMPARISONS = {AGE: (GREATER, LESS), STATE: (INCLUDE, EXCLUDE), ZIPS: (INCLUDE, EXCLUDE)}


class CriterionError(ValueError):
    """A criterion that cannot be applied to a source or is malformed."""


@dataclass
class Criterion:
    kind: str
    comparison: str
    age: int | None = None
    states: tuple[str, ...] = ()
    zips: ZipList | None = field(default=None, repr=False)
    as_of: dt.date = dt.date(2026, 6, 1)

    def __post_init__(self) -> None:
        if self.kind not in COMPARISONS:
            raise CriterionError(f"unknown criteria type {self.kind!r}")
        if self.comparison not in COMPARISONS[self.kind]:
            raise CriterionError(f"comparison {self.comparison!r} does not fit criteria {self.kind!r}")
        if self.kind == AGE and self.age is None:
            raise CriterionError("an age criterion needs an age")
        if self.kind == ZIPS and self.zips is None:
            raise CriterionError("a zips criterion needs a loaded ZIP list")

    # -- constructors -------------------------------------------------
    @classmethod
    def age_at_least(cls, n: int, as_of: dt.date = dt.date(2026, 6, 1)) -> "Criterion":
        return cls(AGE, GREATER, age=n, as_of=as_of)

    @classmethod
    def age_below(cls, n: int, as_of: dt.date = dt.date(2026, 6, 1)) -> "Criterion":
        return cls(AGE, LESS, age=n, as_of=as_of)

    @classmethod
    def state_in(cls, *states: str) -> "Criterion":
        return cls(STATE, INCLUDE, states=tuple(states))

    @classmethod
    def state_not_in(cls, *states: str) -> "Criterion":
        return cls(STATE, EXCLUDE, states=tuple(states))

    @classmethod
    def zip_in(cls, zips: ZipList) -> "Criterion":
        return cls(ZIPS, INCLUDE, zips=zips)

    @classmethod
    def zip_not_in(cls, zips: ZipList) -> "Criterion":
        return cls(ZIPS, EXCLUDE, zips=zips)

    # -- predicates ---------------------------------------------------
    @property
    def cutoff(self) -> dt.date:
        return cutoff_date(int(self.age), self.as_of)

    def age_predicate(self, age: Column) -> Column:
        """Filter on a stored integer age."""
        n = F.lit(int(self.age))
        return age >= n if self.comparison == GREATER else age < n

    def birth_date_predicate(self, born: Column) -> Column:
        """Filter on a birth date against the cutoff; the cutoff day is in both audiences."""
        cutoff = F.lit(self.cutoff)
        return born <= cutoff if self.comparison == GREATER else born >= cutoff

    def state_predicate(self, state: Column) -> Column:
        listed = state.isin(*self.states) if self.states else F.lit(False)
        return listed if self.comparison == INCLUDE else state.isNotNull() & ~listed

    def select_rows(
        self,
        df: DataFrame,
        *,
        age: str | None = None,
        birth_date: Column | None = None,
        state: str | None = None,
        zip_code: str | None = None,
    ) -> DataFrame:
        """Rows of ``df`` meeting the criterion, using whichever column the source has for it."""
        if self.kind == AGE:
            if age is not None:
                return df.filter(self.age_predicate(F.col(age)))
            if birth_date is not None:
                return df.filter(self.birth_date_predicate(birth_date))
            raise CriterionError("source has no age or birth date")
        if self.kind == STATE:
            if state is None:
                raise CriterionError("source has no state")
            return df.filter(self.state_predicate(F.col(state)))
        if zip_code is None:
            raise CriterionError("source has no ZIP")
        if self.comparison == INCLUDE:
            return zip_include(df, zip_code, self.zips)
        return zip_exclude(df, zip_code, self.zips)
