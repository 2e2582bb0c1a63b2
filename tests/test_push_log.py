"""Folding a push log: nothing lost or counted twice, however the log is cut."""

from datetime import datetime, timedelta, timezone

from frames import SMALL, assert_frames_match, rows_of

from skipwise.plans import jobs, reference_sql

KEY = ["track_id", "event_timestamp"]
NOON = datetime(2026, 4, 28, 12, tzinfo=timezone.utc)


def push(track, minute, plays, batch, later=0):
    """A made-up window that ends ``minute`` minutes after noon."""
    end = NOON + timedelta(minutes=minute)
    return track, end, plays, 0, batch, end + timedelta(seconds=40 + later)


def test_compaction_matches(spark, duck):
    got = jobs.push_log_compaction(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("folded_pushes"), KEY)
    current = got.where("is_current").select("track_id", "event_timestamp", "track_plays_last_1h", "track_skips_last_1h")
    table = jobs.push_online_table(spark, SMALL)
    assert rows_of(current, KEY) == rows_of(table.select(*current.columns), KEY)
