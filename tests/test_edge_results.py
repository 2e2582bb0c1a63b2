"""Results that are empty, repeated or late; all rows are made up for the tests."""

from datetime import date, datetime, timedelta, timezone

from frames import TINY
from pyspark.sql import functions as F

from skipwise.definitions import USER_STATS
from skipwise.operators.ranges import trailing_counts_at
from skipwise.plans import jobs, views
from skipwise.sources.plays import read_plays
from skipwise.sources.store import TableStore

VALUE = ('{"event_id":"e","user_id":"u","track_id":"t","genre":"jazz","event_timestamp":"2026-04-30T10:00:00Z",'
         '"played_ms":1,"track_len_ms":2,"skipped":true,"device":"ios"}')


def test_a_view_without_rows_is_stored_and_read(spark, tmp_path):
    plays = read_plays(spark, f"{TINY}/plays.parquet")
    start, end = (datetime(2026, 4, d, tzinfo=timezone.utc) for d in (1, 5))
    store = TableStore(spark, str(tmp_path / "views"))
    assert views.publish_view(store, USER_STATS, views.build_user_stats(plays, start, end)).count() == 0
    assert views.read_stored_view(store, USER_STATS).columns == USER_STATS.columns
    written = {r["view_name"]: r["rows_written"] for r in jobs.offline_feature_backfill(spark, TINY, start, end).collect()}
    assert written["user_stats"] == 0 < written["track_stats"]


def test_an_increment_without_rows_clears_its_day(spark, tmp_path):
    plays = read_plays(spark, f"{TINY}/plays.parquet")
    store = TableStore(spark, str(tmp_path / "views"))
    stored = views.publish_view(store, USER_STATS, views.build_user_stats(plays))
    day = date(2026, 4, 20)
    others = stored.where(F.to_date("event_timestamp") != day).count()
    rows = views.user_stats_at(plays, day)
    assert views.replace_snapshot(store, USER_STATS, rows, day).count() == rows.count() > 0
    assert views.replace_snapshot(store, USER_STATS, rows.limit(0), day).count() == 0
    assert views.read_stored_view(store, USER_STATS).count() == others


def test_counts_of_a_crowded_hour(spark):
    start = datetime(2026, 4, 1, tzinfo=timezone.utc)
    times = [start + timedelta(seconds=i // 3) for i in range(30_000)]
    plays = spark.createDataFrame([("t", t, i % 2 == 0) for i, t in enumerate(times)],
                                  "track_id string, event_timestamp timestamp, skipped boolean")
    points = plays.select("track_id", "event_timestamp").distinct()
    got = trailing_counts_at(points, plays, "track_id", timedelta(hours=1)).agg(F.max("plays"), F.sum("plays"), F.count("*"))
    assert got.first() == (10_800, sum(3 * min(s, 3600) for s in range(10_000)), 10_000)
