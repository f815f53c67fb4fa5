"""Cohort and series jobs against their reference SQL."""

import os

import pytest

from clipmetrics.plans import tracking as Q
from tests.oracle import assert_matches, duck

CASES = [
    (Q.cohort_status, Q.COHORT_STATUS_SQL, ["cohort_id"]),
    (Q.pending_timepoints, Q.PENDING_TIMEPOINTS_SQL, ["cohort_id"]),
    (Q.cohort_members, Q.COHORT_MEMBERS_SQL, ["cohort_id", "video_id"]),
    (Q.series_summary, Q.SERIES_SUMMARY_SQL, ["cohort_id"]),
    (Q.combine_cohorts, Q.COMBINE_COHORTS_SQL, []),
    (Q.horizon_pairs, Q.HORIZON_PAIRS_SQL, ["cohort_id", "video_id"]),
    (Q.video_series_growth, Q.VIDEO_SERIES_GROWTH_SQL, ["cohort_id", "video_id"]),
    (Q.series_quality, Q.SERIES_QUALITY_SQL, ["cohort_id", "video_id"]),
    (Q.cohort_timepoint_curve, Q.COHORT_TIMEPOINT_CURVE_SQL, ["cohort_id", "timepoint"]),
    (Q.creator_growth, Q.CREATOR_GROWTH_SQL, ["creator_username"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_tracking_job_matches_sql(spark, data_dir, folder, job, sql, key, tmp_path):
    root = os.path.join(data_dir, folder)
    kwargs = {"out": str(tmp_path / "out")} if job is Q.cohort_members else {}
    assert_matches(job(spark, root, **kwargs), duck(root, sql), key)
