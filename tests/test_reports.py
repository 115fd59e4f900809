"""Planning reports: channel mix against SQL, run-duration quantiles against exact ranks."""

from __future__ import annotations

import re

import pytest

from sendlist.jobs import reports as Rp
from tests.conftest import assert_same_bag, rows_of_sql


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_channel_mix_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(Rp.audience_channel_mix(spark, data_dir), data_dir, Rp.AUDIENCE_CHANNEL_MIX_SQL)


def test_channel_mix_totals_equal_distinct_emails(spark, sf_odd):
    total = sum(r.emails for r in Rp.audience_channel_mix(spark, sf_odd).collect())
    distinct = Rp.AUDIENCE_CHANNEL_MIX_SQL.split("e AS (")[0].rstrip(", ") + " SELECT count(DISTINCT trim(email)) FROM t"
    assert total == rows_of_sql(sf_odd, distinct)[0][0]


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_duration_quantiles_hold_their_rank(spark, request, which):
    data_dir = request.getfixturevalue(which)
    sql = (
        "SELECT request_type, overall_status, epoch_us(finished_at) - epoch_us(started_at) AS us FROM requests "
        "WHERE started_at IS NOT NULL AND finished_at IS NOT NULL"
    )
    groups: dict = {}
    for t, s, us in rows_of_sql(data_dir, sql):
        groups.setdefault((t, s), []).append(us / 1e6)
    got = Rp.request_durations(spark, data_dir).collect()
    assert {(r.request_type, r.overall_status) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r.request_type, r.overall_status)])
        assert r.requests == len(values)
        for q, v in ((0.5, r.median_seconds), (0.9, r.p90_seconds)):
            assert v in values
            below = sum(x <= v for x in values) / len(values)
            assert below >= q - 1e-9 and sum(x < v for x in values) / len(values) <= q + 1e-9


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_account_spread_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(Rp.transaction_account_spread(spark, data_dir), data_dir, Rp.TRANSACTION_ACCOUNT_SPREAD_SQL)


def test_inventory_shuffles_each_email_of_a_channel_once(spark, sf_small):
    plan = Rp.audience_inventory(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r" Exchange hashpartitioning\((channel#.*)", plan)
    assert len([k for k in keys if re.search(r"\bemail#", k)]) == 1
