"""Latest matching transaction per person.

For each non-NULL e-mail, ``m`` is the greatest non-NULL ``created_at`` among
its rows that meet the criterion. The result is every row of that e-mail at
time ``m`` - matching or not - so ties and repeated rows all survive. The
criterion filters only the rows that define ``m``.

Plan shape, chosen for skewed feeds (one guest address may hold a large share
of all rows): ``m`` is a grouped ``max`` with map-side partial aggregation, so a
hot e-mail collapses to one row per input partition before any shuffle. The
join back to the rows is on (e-mail, time), so a hot e-mail's rows spread over
many partitions instead of landing in one task, as a window over the e-mail
would force.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMAIL, TIME = "email_address", "created_at"


def last_match_time(
    rows: DataFrame,
    select_matching: Callable[[DataFrame], DataFrame],
    email: str = EMAIL,
    time: str = TIME,
) -> DataFrame:
    """(email, latest_at): the latest matching time per e-mail."""
    keyed = rows.filter(F.col(email).isNotNull() & F.col(time).isNotNull())
    return select_matching(keyed).groupBy(email).agg(F.max(time).alias("latest_at"))


def latest_matching(
    rows: DataFrame,
    select_matching: Callable[[DataFrame], DataFrame],
    email: str = EMAIL,
    time: str = TIME,
) -> DataFrame:
    """Every row at its e-mail's latest matching time, with the row's own columns."""
    latest = last_match_time(rows, select_matching, email, time)
    keyed = rows.filter(F.col(email).isNotNull() & F.col(time).isNotNull())
    on = (keyed[email] == latest[email]) & (keyed[time] == latest["latest_at"])
    return keyed.join(latest, on, "left_semi")
