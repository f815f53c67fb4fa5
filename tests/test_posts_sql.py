"""Each post job against its reference SQL, on the regular and the odd tables."""

import os

import pytest

from clipmetrics.plans import posts as Q
from tests.oracle import assert_matches, duck

CASES = [
    (Q.post_virality, Q.POST_VIRALITY_SQL, ["post_id"]),
    (Q.post_text_features, Q.POST_TEXT_FEATURES_SQL, ["post_id"]),
    (Q.post_calendar_features, Q.POST_CALENDAR_FEATURES_SQL, ["post_id"]),
    (Q.key_posts_by_url, Q.KEY_POSTS_BY_URL_SQL, ["post_id"]),
    (Q.percentile_table, Q.PERCENTILE_TABLE_SQL, ["percentile"]),
    (Q.describe_numeric, Q.DESCRIBE_NUMERIC_SQL, ["column_name"]),
    (Q.correlation_matrix, Q.CORRELATION_MATRIX_SQL, ["x", "y"]),
    (Q.value_counts, Q.VALUE_COUNTS_SQL, ["column_name", "value"]),
    (Q.group_performance, Q.GROUP_PERFORMANCE_SQL, ["dimension", "value"]),
    (Q.temporal_profile, Q.TEMPORAL_PROFILE_SQL, ["grain", "value"]),
    (Q.weekend_lift, Q.WEEKEND_LIFT_SQL, []),
    (Q.date_coverage, Q.DATE_COVERAGE_SQL, []),
    (Q.duration_profile, Q.DURATION_PROFILE_SQL, ["length_category"]),
    (Q.outlier_report, Q.OUTLIER_REPORT_SQL, ["column_name"]),
    (Q.tier_labels, Q.TIER_LABELS_SQL, ["post_id"]),
    (Q.tier_profile, Q.TIER_PROFILE_SQL, ["viral_tier"]),
    (Q.box_stats, Q.BOX_STATS_SQL, ["viral_tier"]),
    (Q.top_posts, Q.TOP_POSTS_SQL, ["metric", "rank"]),
    (Q.top_creators, Q.TOP_CREATORS_SQL, ["rank"]),
    (Q.category_leaderboards, Q.CATEGORY_LEADERBOARDS_SQL, ["metric", "rank"]),
    (Q.drop_unlabelled, Q.DROP_UNLABELLED_SQL, ["post_id"]),
    (Q.target_encode_subcategory, Q.TARGET_ENCODE_SUBCATEGORY_SQL, ["subcategory"]),
    (Q.standardize_features, Q.STANDARDIZE_FEATURES_SQL, ["feature"]),
    (Q.time_split, Q.TIME_SPLIT_SQL, ["post_id"]),
    (Q.impute_posts, Q.IMPUTE_POSTS_SQL, ["post_id"]),
    (Q.one_hot_categories, Q.ONE_HOT_CATEGORIES_SQL, ["post_id", "feature_name"]),
    (Q.scaling_audit, Q.SCALING_AUDIT_SQL, ["column_name"]),
    (Q.text_profile, Q.TEXT_PROFILE_SQL, []),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_post_job_matches_sql(spark, data_dir, folder, job, sql, key):
    root = os.path.join(data_dir, folder)
    assert_matches(job(spark, root), duck(root, sql), key, rel=1e-6)
