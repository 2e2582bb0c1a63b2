"""Edge cases on small hand-built play tables: window and TTL edges, idle days,
mode ties, unknown genres, nulls and repeated rows. The plays are made up for
the tests."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from skipwise.definitions import USER_STATS
from skipwise.functions.time import calendar_features, utc
from skipwise.operators.asof import AsOfSide, asof_join
from skipwise.plans import views
from skipwise.sources.plays import PLAY_SCHEMA

START, END = utc("2024-01-01"), utc("2024-02-01")


def ts(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


EVENTS = [
    ("e1", "u1", "tA", "jazz", ts("2024-01-01 00:00:00"), 10000, 200000, True, "ios"),
    ("e2", "u1", "tA", "pop", ts("2024-01-01 10:59:59.999999"), 100000, 200000, False, "ios"),
    ("e3", "u1", "tA", "pop", ts("2024-01-01 11:00:00"), 40000, 200000, False, "ios"),
    ("e4", "u2", "tB", "techno", ts("2024-01-02 12:00:00"), 20000, 200000, True, "ios"),
    ("e5", "u1", "tA", "jazz", ts("2024-01-08 00:00:00"), 60000, 200000, False, "ios"),
    ("e6", "u2", "tB", "techno", ts("2024-01-10 09:00:00"), 90000, 200000, False, "ios"),
]


@pytest.fixture(scope="module")
def plays(spark):
    return spark.createDataFrame(EVENTS, PLAY_SCHEMA)


@pytest.fixture(scope="module")
def codes(spark):
    return spark.createDataFrame(
        [("classical", 0), ("electronic", 1), ("hip-hop", 2), ("jazz", 3), ("pop", 4), ("rock", 5)],
        "genre string, code int",
    )


def test_trailing_week_edges_and_idle_days(plays):
    rows = {(r.user_id, r.event_timestamp.date().isoformat()): r
            for r in views.build_user_stats(plays, START, END).collect()}
    assert sorted(rows) == [("u1", "2024-01-08"), ("u1", "2024-01-09"), ("u1", "2024-01-10"),
                            ("u2", "2024-01-08"), ("u2", "2024-01-09")]
    first = rows[("u1", "2024-01-08")]
    assert first.user_plays_7d == 3 and first.user_avg_play_ms == 50000.0
    assert first.user_skip_rate_7d == pytest.approx(1 / 3)
    assert rows[("u1", "2024-01-09")].user_plays_7d == 1
    assert rows[("u1", "2024-01-09")].user_avg_play_ms == 60000.0
    assert rows[("u2", "2024-01-09")].user_skip_rate_7d == 1.0


def test_lifetime_carry_forward_mode_tie_and_unknown_genre(plays, codes):
    out = views.build_track_stats(plays, codes, START, END).collect()
    assert len(out) == 17
    by = {(r.track_id, r.event_timestamp.date().isoformat()): r for r in out}
    assert by[("tA", "2024-01-02")].track_lifetime_plays == 3 and by[("tA", "2024-01-02")].genre == 4
    assert by[("tA", "2024-01-08")].genre == 4
    assert by[("tA", "2024-01-09")].track_lifetime_plays == 4 and by[("tA", "2024-01-09")].genre == 3
    assert by[("tB", "2024-01-10")].genre == -1 and by[("tB", "2024-01-10")].track_lifetime_plays == 1
    assert ("tB", "2024-01-02") not in by
    assert 60 <= by[("tA", "2024-01-02")].tempo < 180


def test_hour_end_stamps(plays):
    out = {(r.track_id, r.event_timestamp.isoformat()[:19]) for r in views.build_track_realtime(plays, START, END).collect()}
    assert ("tA", "2024-01-01T11:00:00") in out and ("tA", "2024-01-01T12:00:00") in out
    assert len(out) == 6


def test_asof_ttl_edges(spark, plays):
    stats = views.build_user_stats(plays, START, END)
    left = spark.createDataFrame(
        [("a", "u1", ts("2024-01-07 23:59:59")), ("b", "u1", ts("2024-01-08 00:00:00")),
         ("c", "u2", ts("2024-01-11 00:00:00")), ("d", "u2", ts("2024-01-11 00:00:01")),
         ("e", "u9", ts("2024-01-09 00:00:00")), ("f", None, ts("2024-01-09 00:00:00")),
         ("b", "u1", ts("2024-01-08 00:00:00"))],
        "id string, user_id string, event_timestamp timestamp",
    )
    side = AsOfSide(stats, "user_id", tuple(USER_STATS.feature_names), USER_STATS.ttl, "feature_ts")
    got = asof_join(left, [side], "event_timestamp", USER_STATS.ttl).collect()
    assert len(got) == 7
    plays_of = {}
    for r in got:
        plays_of.setdefault(r.id, []).append(r.user_plays_7d)
    assert plays_of["a"] == [None]
    assert plays_of["b"] == [3, 3]
    assert plays_of["c"] == [1]
    assert plays_of["d"] == [None]
    assert plays_of["e"] == [None] and plays_of["f"] == [None]


def test_asof_never_fills_null_feature_from_older_row(spark):
    rows = spark.createDataFrame(
        [("u1", ts("2024-01-01 00:00:00"), 0.5, 3, 100.0), ("u1", ts("2024-01-02 00:00:00"), 0.25, 4, None)],
        "user_id string, event_timestamp timestamp, user_skip_rate_7d float, user_plays_7d bigint, user_avg_play_ms float",
    )
    left = spark.createDataFrame([("u1", ts("2024-01-02 06:00:00"))], "user_id string, event_timestamp timestamp")
    side = AsOfSide(rows, "user_id", tuple(USER_STATS.feature_names), USER_STATS.ttl)
    r = asof_join(left, [side], "event_timestamp", USER_STATS.ttl).first()
    assert r.user_plays_7d == 4 and r.user_avg_play_ms is None


def test_calendar_edges(spark):
    df = spark.createDataFrame([(1704499199,), (1704499200,), (1704671999,), (1704672000,)], "e bigint")
    got = [tuple(r) for r in df.select(*[c.alias(n) for n, c in calendar_features("e").items()]).collect()]
    assert got == [(23, False), (0, True), (23, True), (0, False)]


def test_nulls_and_repeats_count_once(spark, codes):
    rows = EVENTS + [EVENTS[0], ("e7", "u1", "tA", None, ts("2024-01-03 00:00:00"), None, 200000, None, "ios"),
                     ("e8", None, None, "pop", ts("2024-01-03 00:00:00"), 1, 2, True, "ios")]
    plays = spark.createDataFrame(rows, PLAY_SCHEMA)
    u = {r.event_timestamp.date().isoformat(): r for r in views.build_user_stats(plays, START, END).where("user_id = 'u1'").collect()}
    # e1 counted once; e7 counts as a play, not a skip, and has no play time.
    assert u["2024-01-08"].user_plays_7d == 4
    assert u["2024-01-08"].user_skip_rate_7d == pytest.approx(1 / 4)
    assert u["2024-01-08"].user_avg_play_ms == 50000.0
    t = {r.event_timestamp.date().isoformat(): r for r in views.build_track_stats(plays, codes, START, END).where("track_id = 'tA'").collect()}
    assert t["2024-01-04"].track_lifetime_plays == 4 and t["2024-01-04"].genre == 4


def test_short_history_gives_no_snapshots(spark):
    rows = [("x1", "u1", "tA", "pop", ts("2024-01-01 05:00:00"), 1, 2, True, "ios"),
            ("x2", "u1", "tA", "pop", ts("2024-01-03 05:00:00"), 1, 2, True, "ios")]
    plays = spark.createDataFrame(rows, PLAY_SCHEMA)
    assert views.build_user_stats(plays, START, END).count() == 0


def test_empty_input(spark, codes):
    plays = spark.createDataFrame([], PLAY_SCHEMA)
    assert views.build_user_stats(plays, START, END).count() == 0
    assert views.build_track_stats(plays, codes, START, END).count() == 0
    assert views.build_track_realtime(plays, START, END).count() == 0


def test_sliding_equals_tumbling_on_whole_hours(plays):
    from skipwise.operators.snapshots import sliding_hour_counts, tumbling_hour_counts
    from skipwise.sources.plays import used_events

    events = used_events(plays, ["track_id"], ["skipped"], START, END)
    sliding = sliding_hour_counts(events, "track_id").where(F.minute("event_timestamp") == 0)
    tumbling = tumbling_hour_counts(events, "track_id")
    joined = tumbling.join(sliding, ["track_id", "event_timestamp"], "left").collect()
    assert all(r[2] == r[4] and r[3] == r[5] for r in joined)
    assert sliding.where(F.col("plays") > 0).count() >= tumbling.count()


def test_snapshot_spine_spans_offset_to_last_day(plays):
    from skipwise.operators.snapshots import snapshot_spine

    days = [r.event_timestamp.date().isoformat() for r in snapshot_spine(plays, 7).orderBy("event_timestamp").collect()]
    assert days == ["2024-01-08", "2024-01-09", "2024-01-10"]
    assert snapshot_spine(plays.where(F.col("event_id") == "e1"), 7).count() == 0
