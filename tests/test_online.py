from frames import SMALL, assert_frames_match

from skipwise.plans import jobs, reference_sql


def test_online_materialize_matches(spark, duck):
    got = jobs.online_materialize(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("online_materialized_views"), ["view_name", "entity_id"])


def test_push_online_table_matches(spark, duck):
    got = jobs.push_online_table(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("newest_push_per_track"), ["track_id"])


def test_incremental_materialize_matches_closed_form(spark, duck):
    got = jobs.online_materialize_incremental(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("incremental_online_table"), ["track_id"])


def test_online_lookup_matches(spark, duck):
    got = jobs.online_feature_lookup(spark, SMALL)
    key = ["request_id", "request_ts_epoch", "user_id", "track_id", "user_plays_7d", "track_lifetime_plays"]
    assert_frames_match(got, duck, reference_sql("online_request_lookup"), key)
