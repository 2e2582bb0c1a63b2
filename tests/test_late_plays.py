"""Stored feature rows corrected for plays that arrived after they were computed."""

from datetime import datetime, timedelta, timezone

from frames import SMALL, assert_frames_match
from pyspark.sql import functions as F

from skipwise.definitions import SKIP_V1, TRACK_STATS
from skipwise.plans import jobs, late_plays, reference_sql, views
from skipwise.session import store_root
from skipwise.sources.store import TableStore


def stored_rows(store):
    return {v.name: {(r[0], r[1]): tuple(r[2:]) for r in views.read_stored_view(store, v).collect()}
            for v in SKIP_V1.stored_views}


def test_repair_matches_and_leaves_other_rows(spark, duck):
    jobs.offline_feature_backfill(spark, SMALL)
    store = TableStore(spark, store_root(spark))
    before = stored_rows(store)
    got = jobs.late_play_repair(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("late_play_corrections"), ["view_name", "entity_id", "event_timestamp"])
    after = stored_rows(store)
    repaired = got.collect()
    assert {r.view_name for r in repaired} == set(before)
    for view in SKIP_V1.stored_views:
        rows = {(r.entity_id, r.event_timestamp): tuple(r[f] for f in view.feature_names)
                for r in repaired if r.view_name == view.name}
        assert after[view.name] == before[view.name] | rows


def test_an_event_is_late_only_for_rows_computed_before_it_came(spark):
    """Events are made up: one on time, one exactly at the delay, one three days late, one without a user."""
    at = datetime(2026, 4, 10, 22, 15, tzinfo=timezone.utc)
    midnight = datetime(2026, 4, 11, tzinfo=timezone.utc)
    rows = [("a", "u", "t", None), ("b", "u", "t", midnight + timedelta(seconds=30)),
            ("c", "u", "t", midnight + timedelta(days=2, seconds=31)), ("d", None, "t", midnight + timedelta(seconds=31))]
    events = spark.createDataFrame(rows, "event_id string, user_id string, track_id string, arrived_at timestamp"
                                   ).withColumn("event_timestamp", F.lit(at))
    hours = F.timestamp_diff("HOUR", F.lit(at.replace(hour=23, minute=0)), "event_timestamp").alias("hours")
    counts = late_plays.late_counts(events).select("view_name", "entity_id", hours, "late_plays")
    got = {(r.view_name, r.entity_id, r.hours): r.late_plays for r in counts.collect()}
    assert got == {("user_stats", "u", 1): 1, ("user_stats", "u", 25): 1, ("user_stats", "u", 49): 1,
                   ("track_stats", "t", 1): 2, ("track_stats", "t", 25): 1, ("track_stats", "t", 49): 1,
                   ("track_realtime", "t", 0): 3}


def test_without_late_events_nothing_changes(spark, tmp_path):
    plays = jobs.read_table(spark, SMALL, "plays")
    events = views.shared_events(plays).withColumn("arrived_at", F.lit(None).cast("timestamp"))
    genres = jobs.read_table(spark, SMALL, "genre_codes")
    rows = late_plays.repaired_rows(events, genres)
    assert rows.count() == 0
    store = TableStore(spark, str(tmp_path / "views"))
    stored = views.publish_view(store, TRACK_STATS, views.build_track_stats(plays, genres)).count()
    views.replace_rows(store, TRACK_STATS, rows.withColumnRenamed("entity_id", "track_id").select(*TRACK_STATS.columns))
    assert views.read_stored_view(store, TRACK_STATS).count() == stored > 0
