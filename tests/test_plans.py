"""Physical plans: no Python UDFs, no cartesian products, pushed filters and pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from sendlist.jobs import audiences as A
from sendlist.jobs import ledger as J
from sendlist.jobs import lists as L

JOBS = [
    A.green_age_complete, A.green_zip_include_complete, A.blue_zip_exclude_complete, A.subscriber_age_greater_complete,
    A.app_zip_exclude_complete, A.orange_age_complete, A.orange_state_complete, A.orange_zip_exclude_complete,
    L.combined_emails, L.hashed_subscriber_emails, L.zip_request_overlap, L.orange_account_counts, L.approx_audience_size,
    J.validate_requests, J.dashboard_report, J.recent_requests, J.chart_series, J.request_totals, J.enrich_manifest,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian_operators(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_age_filter_reaches_the_scan(spark, sf_small):
    plan = plan_of(A.green_age_complete(spark, sf_small))
    assert "GreaterThanOrEqual(age,50)" in plan
    assert "ReadSchema: struct<email_md5:string,age:int>" in plan
    assert "ReadSchema: struct<email:string,md5hash:string>" in plan


def test_latest_matching_avoids_a_window_over_emails(spark, sf_small):
    plan = plan_of(A.orange_age_complete(spark, sf_small))
    assert "Window" not in plan
    assert "partial_max(created_at" in plan
    assert "LessThanOrEqual(dob,1976-06-01)" in plan


def test_zip_list_is_broadcast_after_its_size_check(spark, sf_small):
    plan = plan_of(A.green_zip_include_complete(spark, sf_small))
    assert "BroadcastHashJoin LeftSemi" in plan
