from frames import SMALL, assert_frames_match

from skipwise.plans import jobs, reference_sql


def test_play_table_validate_matches(spark, duck):
    got = jobs.play_table_validate(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("play_validation"), ["event_id"])


def test_events_adapter_matches(spark, duck):
    got = jobs.events_to_plays_adapter(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("events_as_plays"), ["event_id", "event_timestamp", "user_id"])


def test_json_decode_matches(spark, duck):
    got = jobs.play_json_decode(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("play_message_decode"), ["topic_partition", "msg_offset"])


def test_sliding_counts_match(spark, duck):
    got = jobs.track_sliding_hour_counts(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("minute_sliding_counts"), ["track_id", "event_timestamp"])


def test_archive_backfill_matches(spark, duck):
    got = jobs.archived_plays_backfill(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("archived_hourly_counts"), ["track_id", "event_timestamp"])
