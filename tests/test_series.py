import datetime as dt
import os

import pytest
from clipmetrics.plans import tracking
from tests.oracle import assert_matches, duck

SNAP_SCHEMA = ("cohort_id string, video_id string, timepoint string, hours_since_upload double, "
               "views long, likes long, collection_timestamp timestamp, engagement_rate double")


def _rows(cohort, video, points):
    base = dt.datetime(2025, 4, 1)
    return [(cohort, video, tp, h, v, lk, base + dt.timedelta(hours=i), 5.0)
            for i, (tp, h, v, lk) in enumerate(points)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fastest_growing_matches_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = tracking.fastest_growing_videos(spark, root)
    assert_matches(got, duck(root, tracking.FASTEST_GROWING_VIDEOS_SQL), ["rank"])
