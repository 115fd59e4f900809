"""List jobs against their SQL statements, and estimates against exact counts."""

from __future__ import annotations

import pytest

from sendlist.jobs import lists as L
from tests.conftest import assert_same_bag, rows_of_sql

CASES = [
    (L.orange_final_pairs, L.ORANGE_FINAL_PAIRS_SQL),
    (L.orange_account_counts, L.ORANGE_ACCOUNT_COUNTS_SQL),
    (L.audience_accounts, L.AUDIENCE_ACCOUNTS_SQL),
    (L.clean_feed_accounts, L.CLEAN_FEED_ACCOUNTS_SQL),
    (L.combined_emails, L.COMBINED_EMAILS_SQL),
    (L.hashed_subscriber_emails, L.HASHED_SUBSCRIBER_EMAILS_SQL),
    (L.zip_request_overlap, L.ZIP_REQUEST_OVERLAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_list_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(job(spark, data_dir), data_dir, sql)


def test_estimates_within_five_percent(spark, sf_odd):
    from sendlist.jobs.audiences import GREEN_AGE_COMPLETE_SQL, ORANGE_AGE_COMPLETE_SQL, SUBSCRIBER_AGE_GREATER_COMPLETE_SQL

    blue = GREEN_AGE_COMPLETE_SQL.replace("profile_green", "profile_blue")
    exact_sql = {
        "GREEN": f"SELECT count(*) FROM (SELECT DISTINCT email FROM ({GREEN_AGE_COMPLETE_SQL}))",
        "BLUE": f"SELECT count(*) FROM (SELECT DISTINCT email FROM ({blue}))",
        "ARCAMAX": f"SELECT count(*) FROM (SELECT DISTINCT email FROM ({SUBSCRIBER_AGE_GREATER_COMPLETE_SQL}))",
        "ORANGE": f"SELECT count(*) FROM (SELECT DISTINCT email, account_name FROM ({ORANGE_AGE_COMPLETE_SQL}))",
    }
    got = {r.channel: r.estimate for r in L.approx_audience_size(spark, sf_odd).collect()}
    assert set(got) == set(exact_sql)
    for channel, sql in exact_sql.items():
        exact = rows_of_sql(sf_odd, sql)[0][0]
        assert abs(got[channel] - exact) <= 0.05 * exact, (channel, got[channel], exact)
