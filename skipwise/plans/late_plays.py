"""Repair of stored feature rows that were computed before all of their plays had arrived."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, functions as F

from skipwise.definitions import SKIP_V1, TIMESTAMP_COL as TS, TRACK_REALTIME, TRACK_STATS, USER_STATS, FeatureView
from skipwise.functions.time import day_of, hour_end, midnight
from skipwise.operators.online import unified_online
from skipwise.plans import views

#: A feature row is computed this long after the time it is stamped with.
COMPUTE_DELAY = timedelta(seconds=30)
ROW_KEY = ["view_name", "entity_id", TS]


def _midnights_until(last_day: Column) -> Column:
    """Every midnight after an event, up to that of ``last_day``."""
    first = F.date_add(day_of(TS), 1)
    days = F.when(first <= last_day, F.sequence(first, last_day)).otherwise(F.array().cast("array<date>"))
    return F.transform(days, midnight)


def _row_keys(view: FeatureView, times: Column) -> Column:
    return F.transform(times, lambda t: F.struct(
        F.lit(view.name).alias("view_name"), F.col(view.entity_key).alias("entity_id"), t.alias(TS)))


def late_counts(events: DataFrame, delay: timedelta = COMPUTE_DELAY) -> DataFrame:
    """Per feature row, how many events it should count arrived over ``delay`` after its time.

    An event enters each row stamped between the event and its arrival whose
    interval holds it. Events with a null ``arrived_at`` were on time.
    """
    arrival = day_of("arrived_at")
    stamps = {
        USER_STATS: _midnights_until(F.least(F.date_add(day_of(TS), views.USER_DAYS), arrival)),
        TRACK_STATS: _midnights_until(arrival),
        TRACK_REALTIME: F.array(hour_end(TS)),
    }
    rows = [_row_keys(view, times) for view, times in stamps.items()]
    held = events.where("arrived_at is not null").select("arrived_at", F.explode(F.concat(*rows)).alias("row"))
    late = held.where(F.col("row.entity_id").isNotNull() & (F.col("arrived_at") > F.col(f"row.{TS}") + F.lit(delay)))
    return late.groupBy(*(F.col(f"row.{c}").alias(c) for c in ROW_KEY)).agg(F.count(F.lit(1)).alias("late_plays"))


def repaired_rows(events: DataFrame, genre_codes: DataFrame, delay: timedelta = COMPUTE_DELAY) -> DataFrame:
    """Every feature row with late events, computed from all its events, and their number.

    ``events`` are deduplicated plays with ``arrived_at``. The two views over short
    intervals are only rebuilt from the days that late events can touch.
    """
    oldest = events.where(F.col("arrived_at") > F.col(TS) + F.lit(delay)).agg(F.min(day_of(TS))).first()[0]
    since = F.lit(oldest).cast("date")
    recent = events.where(day_of(TS) > F.date_sub(since, views.USER_DAYS))
    rebuilt = {
        USER_STATS.name: views.user_stats_from_events(recent, events),
        TRACK_STATS.name: views.track_stats_from_events(events, genre_codes),
        TRACK_REALTIME.name: views.track_realtime_from_events(recent),
    }
    features = [f for v in SKIP_V1.stored_views for f in v.feature_names]
    found = unified_online(rebuilt, SKIP_V1).join(late_counts(events, delay), ROW_KEY)
    return found.select(*ROW_KEY, "late_plays", *features)
