"""Channel extracts against their SQL statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from sendlist.jobs import audiences as A
from tests.conftest import assert_same_bag

CASES = [
    (A.green_age_final, A.GREEN_AGE_FINAL_SQL),
    (A.green_age_complete, A.GREEN_AGE_COMPLETE_SQL),
    (A.blue_age_less_complete, A.BLUE_AGE_LESS_COMPLETE_SQL),
    (A.green_state_include_complete, A.GREEN_STATE_INCLUDE_COMPLETE_SQL),
    (A.blue_state_exclude_final, A.BLUE_STATE_EXCLUDE_FINAL_SQL),
    (A.green_zip_include_complete, A.GREEN_ZIP_INCLUDE_COMPLETE_SQL),
    (A.blue_zip_exclude_complete, A.BLUE_ZIP_EXCLUDE_COMPLETE_SQL),
    (A.subscriber_age_greater_complete, A.SUBSCRIBER_AGE_GREATER_COMPLETE_SQL),
    (A.subscriber_age_less_final, A.SUBSCRIBER_AGE_LESS_FINAL_SQL),
    (A.subscriber_state_exclude_complete, A.SUBSCRIBER_STATE_EXCLUDE_COMPLETE_SQL),
    (A.subscriber_zip_include_final, A.SUBSCRIBER_ZIP_INCLUDE_FINAL_SQL),
    (A.app_zip_include_complete, A.APP_ZIP_INCLUDE_COMPLETE_SQL),
    (A.app_zip_exclude_complete, A.APP_ZIP_EXCLUDE_COMPLETE_SQL),
    (A.subscriber_birthdays, A.SUBSCRIBER_BIRTHDAYS_SQL),
    (A.zip_list_clean, A.ZIP_LIST_CLEAN_SQL),
    (A.orange_latest_matching, A.ORANGE_LATEST_MATCHING_SQL),
    (A.orange_age_complete, A.ORANGE_AGE_COMPLETE_SQL),
    (A.orange_state_complete, A.ORANGE_STATE_COMPLETE_SQL),
    (A.orange_zip_exclude_complete, A.ORANGE_ZIP_EXCLUDE_COMPLETE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_extract_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(job(spark, data_dir), data_dir, sql)
