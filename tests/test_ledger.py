"""Ledger reports against their SQL statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from sendlist.jobs import ledger as J
from sendlist.jobs import manifests as M
from tests.conftest import assert_same_bag

CASES = [
    (J.requests_with_owner, J.REQUESTS_WITH_OWNER_SQL),
    (J.visible_requests, J.VISIBLE_REQUESTS_SQL),
    (J.search_requests, J.SEARCH_REQUESTS_SQL),
    (J.request_states, J.REQUEST_STATES_SQL),
    (J.dob_cutoffs, J.DOB_CUTOFFS_SQL),
    (J.channel_status_rows, J.CHANNEL_STATUS_ROWS_SQL),
    (J.artifact_status, J.ARTIFACT_STATUS_SQL),
    (J.overall_request_status, J.OVERALL_REQUEST_STATUS_SQL),
    (J.request_view, J.REQUEST_VIEW_SQL),
    (J.formatted_sizes, J.FORMATTED_SIZES_SQL),
    (J.channel_from_file, J.CHANNEL_FROM_FILE_SQL),
    (J.request_totals, J.REQUEST_TOTALS_SQL),
    (J.enrich_manifest, J.ENRICH_MANIFEST_SQL),
    (J.dashboard_totals, J.DASHBOARD_TOTALS_SQL),
    (J.requests_by_type, J.REQUESTS_BY_TYPE_SQL),
    (J.requests_by_criteria, J.REQUESTS_BY_CRITERIA_SQL),
    (J.requests_by_channel, J.REQUESTS_BY_CHANNEL_SQL),
    (J.status_percentages, J.STATUS_PERCENTAGES_SQL),
    (J.dashboard_report, J.DASHBOARD_REPORT_SQL),
    (J.recent_requests, J.RECENT_REQUESTS_SQL),
    (J.request_channels, J.REQUEST_CHANNELS_SQL),
    (J.normalize_requests, J.NORMALIZE_REQUESTS_SQL),
    (J.validate_requests, J.VALIDATE_REQUESTS_SQL),
    (J.request_output_names, J.REQUEST_OUTPUT_NAMES_SQL),
    (J.request_intake, J.REQUEST_INTAKE_SQL),
    (J.chart_series, J.CHART_SERIES_SQL),
]


CASES.append((M.manifest_entries, M.MANIFEST_ENTRIES_SQL))
CASES.append((M.reconcile_manifest, M.RECONCILE_MANIFEST_SQL))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_ledger_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(job(spark, data_dir), data_dir, sql)
