"""The play that followed a served score, and how well scores rank labels."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from frames import SMALL, assert_frames_match
from pyspark.sql import functions as F

from skipwise.operators.next_event import next_event
from skipwise.plans import jobs, reference_sql

START = datetime(2026, 4, 1, tzinfo=timezone.utc)


def test_outcomes_match(spark, duck):
    got = jobs.served_score_outcomes(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("first_play_after_serving"), ["request_id"])
    assert got.where("event_id is not null").count() > 0


def test_next_event_equals_brute_force(spark):
    """One pair of keys holds most rows; times repeat, and both keys may be null."""
    draw = random.Random(3)

    def key():
        return "hot" if draw.random() < 0.7 else draw.choice(["a", "b", None])

    left = [(i, key(), key(), START + timedelta(seconds=10 * draw.randrange(2000))) for i in range(400)]
    events = [(f"e{i}", key(), key(), START + timedelta(seconds=10 * draw.randrange(2500))) for i in range(300)]
    events += [(f"f{i}", k, m, t) for i, (_, k, m, t) in enumerate(events[:60])]
    got = next_event(
        spark.createDataFrame([*left, left[0]], "id int, k string, m string, t timestamp"),
        spark.createDataFrame(events, "event string, k string, m string, at timestamp"),
        ["k", "m"], "t", "at", "event", ["event", "at"], timedelta(minutes=25), timedelta(minutes=7)).collect()
    want = {}
    for i, k, m, t in left:
        after = [(at, e) for e, k2, m2, at in events if k and m and (k, m) == (k2, m2) and t <= at < t + timedelta(minutes=25)]
        want[i] = min(after)[1] if after else None
    assert len(got) == len(left) + 1
    assert {r.id: r.event for r in got} == want


def test_calibration_counts_each_line_with_an_outcome(spark):
    from skipwise.plans.outcomes import calibration

    rows = [(0.05, "e", True), (0.1, "e", False), (0.19, "e", True), (1.0, "e", True), (0.95, None, None)]
    got = calibration(spark.createDataFrame(rows, "p_skip double, event_id string, label boolean")).collect()
    assert sorted((r.score_from, r.lines, r.skip_share) for r in got) == [(0.0, 1, 1.0), (0.1, 2, 0.5), (0.9, 1, 1.0)]


def test_daily_cycle_matches_and_ignores_redelivery(spark, duck, tmp_path):
    from skipwise.plans.daily_cycle import merged_history

    got = jobs.archive_to_online_refresh(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("merged_daily_online"), ["view_name", "entity_id"])
    plays = jobs.read_table(spark, SMALL, "plays")
    messages = spark.read.parquet(f"{SMALL}/play_messages.parquet")
    once = merged_history(plays, messages)
    again = messages.unionByName(messages.withColumns({"msg_offset": F.col("msg_offset") + 10**9,
                                                       "broker_ts": F.col("broker_ts") + F.expr("interval 1 hour")}))
    assert once.exceptAll(merged_history(plays, again)).count() == 0 < once.count() - plays.count()
    assert merged_history(plays, messages.limit(0)).exceptAll(plays).count() == 0
