"""Lifetime totals carried forward equal totals counted anew."""

from datetime import date, datetime, timezone

import pytest
from frames import SMALL
from pyspark.sql import functions as F

from skipwise.plans import jobs, lifetime, views
from skipwise.sources.plays import read_plays_with_file_time
from skipwise.sources.store import TableStore

FIRST, NEXT = date(2026, 4, 20), date(2026, 4, 23)


@pytest.fixture
def growing(spark, tmp_path):
    """A play table whose first files lack some early plays; the rest come later, with copies of known ones."""
    plays = jobs.read_table(spark, SMALL, "plays").distinct()
    late = (F.col("event_timestamp") >= "2026-04-21") | (F.crc32("event_id") % 50 == 0)
    path = str(tmp_path / "plays.parquet")
    plays.where(~late).write.parquet(path)
    more = plays.where(late).unionByName(plays.where(F.crc32("event_id") % 50 == 1))
    return path, plays, more


def snapshot(spark, totals, day):
    rows = views.track_stats_from_totals(totals, jobs.read_table(spark, SMALL, "genre_codes"), day)
    return sorted(map(str, rows.collect()))


def expected(spark, plays, day):
    rows = views.build_track_stats(plays, jobs.read_table(spark, SMALL, "genre_codes"))
    return sorted(map(str, rows.where(F.to_date("event_timestamp") == F.lit(day)).collect()))


def test_totals_take_in_new_days_and_late_plays(spark, tmp_path, growing):
    path, plays, more = growing
    store = TableStore(spark, str(tmp_path / "store"))
    first = lifetime.totals_before(store, path, FIRST)
    assert snapshot(spark, first, FIRST) == expected(spark, jobs.read_plays(spark, path), FIRST)
    state = lifetime.files_written(spark, path)
    more.write.mode("append").parquet(path)
    assert lifetime.usable_totals(store, path, NEXT, jobs.HISTORY_START, jobs.HISTORY_END)
    assert snapshot(spark, lifetime.totals_before(store, path, NEXT), NEXT) == expected(spark, plays, NEXT)
    # Only what the stored totals lack is counted.
    at, to = (datetime(2026, 4, d.day, tzinfo=timezone.utc) for d in (FIRST, NEXT))
    new = lifetime.uncounted_events(read_plays_with_file_time(spark, path), at, state["written"], to)
    used = plays.where((F.col("event_timestamp") >= F.lit(jobs.HISTORY_START)) & F.col("track_id").isNotNull())
    late = used.where((F.col("event_timestamp") < F.lit(at)) & (F.crc32("event_id") % 50 == 0)).count()
    assert new.count() == late + used.where(F.col("event_timestamp").between(F.lit(at), F.lit(to)) & (F.col("event_timestamp") < F.lit(to))).count()
    assert late > 0


def test_a_rewritten_table_is_counted_again(spark, tmp_path, growing):
    path, plays, _ = growing
    store = TableStore(spark, str(tmp_path / "store"))
    lifetime.totals_before(store, path, FIRST)
    plays.write.mode("overwrite").parquet(path)
    assert lifetime.usable_totals(store, path, FIRST, jobs.HISTORY_START, jobs.HISTORY_END) is None
    assert snapshot(spark, lifetime.totals_before(store, path, FIRST), FIRST) == expected(spark, plays, FIRST)


def test_an_earlier_day_and_a_day_after_the_last_play(spark, tmp_path, growing):
    path, plays, _ = growing
    store = TableStore(spark, str(tmp_path / "store"))
    lifetime.totals_before(store, path, FIRST)
    early = date(2026, 4, 2)
    assert snapshot(spark, lifetime.totals_before(store, path, early), early) == expected(spark, jobs.read_plays(spark, path), early)
    assert lifetime.totals_before(store, path, date(2026, 4, 25)).count() == 0
