"""Why served values differ from those known at request time."""

from datetime import datetime, timedelta, timezone

from frames import SMALL, assert_frames_match
from pyspark.sql import functions as F

from skipwise.definitions import TRACK_REALTIME, Service
from skipwise.plans import jobs, monitoring, reference_sql
from skipwise.session import store_root
from skipwise.sources.store import TableStore


def test_causes_match(spark, duck):
    got = jobs.served_feature_skew_causes(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("served_value_causes"), ["request_id", "view_name"])
    assert {r.cause for r in got.select("cause").distinct().collect()} == {"none", "stale", "other"}


def test_each_cause_of_one_view(spark):
    """Rows and lines are made up: one track whose counts recur."""
    start = datetime(2026, 4, 1, tzinfo=timezone.utc)
    rows = [("t", start + timedelta(hours=h), plays, 0) for h, plays in [(1, 5), (2, 7), (3, 5), (40, 9), (50, 5)]]
    served = {"right": ("t", 9, 0), "nothing": ("t", None, None), "old": ("t", 5, 0), "wrong": ("t", 6, 0),
              "half": ("t", 9, None), "no track": (None, 5, 0), "unknown": ("new", None, None)}
    lines = spark.createDataFrame(
        [(name, "u", track, int((start + timedelta(hours=41)).timestamp()), (plays, skips))
         for name, (track, plays, skips) in served.items()],
        "request_id string, user_id string, track_id string, request_ts_epoch long, "
        "features struct<track_plays_last_1h: long, track_skips_last_1h: long>")
    view = spark.createDataFrame(rows, "track_id string, event_timestamp timestamp, track_plays_last_1h long, track_skips_last_1h long")
    service = Service("counts", tuple((TRACK_REALTIME.name, f) for f in TRACK_REALTIME.features),
                      {TRACK_REALTIME.name: TRACK_REALTIME})
    got = monitoring.skew_causes(lines.unionByName(lines), {TRACK_REALTIME.name: view}, service)
    hours = F.timestamp_diff("HOUR", F.lit(start), "served_ts").alias("hours")
    assert {r.request_id: (r.cause, r.hours) for r in got.select("request_id", "cause", hours).collect()} == {
        "right": ("none", 40), "nothing": ("missing", None), "old": ("stale", 3), "wrong": ("other", None),
        "half": ("other", None), "no track": ("other", None), "unknown": ("none", None)}
    assert got.count() == len(served)


def test_views_and_lines_are_computed_once(spark):
    """The result reads only what was kept, never the rows behind it again."""
    store, kept = TableStore(spark, store_root(spark)), []
    lines = spark.read.parquet(f"{SMALL}/served_features.parquet")
    view = spark.createDataFrame([], TRACK_REALTIME.schema)
    service = Service("counts", tuple((TRACK_REALTIME.name, f) for f in TRACK_REALTIME.features),
                      {TRACK_REALTIME.name: TRACK_REALTIME})

    def keep(rows, name):
        kept.append(store.publish(rows, f"kept/{name}"))
        return spark.read.schema(rows.schema).parquet(kept[-1])

    got = monitoring.skew_causes(lines, {TRACK_REALTIME.name: view}, service, keep=keep)
    assert len(kept) == 2
    assert got.count() == lines.select("request_id").distinct().count()
    assert all(any(folder in file for folder in kept) for file in got.inputFiles())
