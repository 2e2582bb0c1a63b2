from frames import SMALL, assert_frames_match

from skipwise.plans import jobs, reference_sql


def test_user_stats_refresh_matches_range_join(spark, duck):
    got = jobs.user_stats_refresh(spark, SMALL)
    assert got.columns == ["user_id", "event_timestamp", "user_skip_rate_7d", "user_plays_7d", "user_avg_play_ms"]
    assert_frames_match(got, duck, reference_sql("user_stats_snapshots"), ["user_id", "event_timestamp"])


def test_track_stats_refresh_matches_range_join(spark, duck):
    got = jobs.track_stats_refresh(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("track_stats_snapshots"), ["track_id", "event_timestamp"])


def test_track_realtime_refresh_matches_grouping(spark, duck):
    got = jobs.track_realtime_refresh(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("track_hourly_counts"), ["track_id", "event_timestamp"])


def test_increment_outside_spine_is_empty(spark):
    from datetime import date

    assert jobs.user_stats_daily_increment(spark, SMALL, day=date(2026, 3, 3)).count() == 0
    assert jobs.track_stats_daily_increment(spark, SMALL, day=date(2026, 6, 1)).count() == 0


def test_increment_replaces_only_its_day(spark):
    from pyspark.sql import functions as F

    from skipwise.definitions import USER_STATS
    from skipwise.plans import views
    from skipwise.session import store_root
    from skipwise.sources.store import TableStore

    full = jobs.user_stats_refresh(spark, SMALL)
    others = full.where(F.to_date("event_timestamp") != "2026-04-30")
    before = sorted(tuple(r) for r in others.collect())
    total = full.count()
    jobs.user_stats_daily_increment(spark, SMALL)
    stored = views.read_stored_view(TableStore(spark, store_root(spark)), USER_STATS)
    after = stored.where(F.to_date("event_timestamp") != "2026-04-30")
    assert sorted(tuple(r) for r in after.collect()) == before
    assert stored.count() == total


def test_backfill_writes_every_stored_view(spark, duck):
    got = {r.view_name: r.rows_written for r in jobs.offline_feature_backfill(spark, SMALL).collect()}
    assert set(got) == {"user_stats", "track_stats", "track_realtime"}
    for name, sql in [("user_stats", "user_stats_snapshots"), ("track_stats", "track_stats_snapshots"),
                      ("track_realtime", "track_hourly_counts")]:
        assert got[name] == len(duck.execute(reference_sql(sql)).fetchall())


def test_backfill_fails_before_writing_without_builder(spark):
    import pytest

    from skipwise.definitions import SKIP_V1, Feature, FeatureView, Service
    from skipwise.plans import views
    from skipwise.session import store_root
    from skipwise.sources.store import TableStore

    extra = FeatureView("device_stats", "user_id", (Feature("x", "float"),), USER_TTL := SKIP_V1.views["user_stats"].ttl)
    service = Service("s", SKIP_V1.features + (("device_stats", extra.features[0]),), {**SKIP_V1.views, "device_stats": extra})
    store = TableStore(spark, store_root(spark) + "/nobuilder")
    plays = spark.read.parquet(f"{SMALL}/plays.parquet")
    with pytest.raises(views.MissingBuilderError):
        views.backfill(store, service, plays, spark.read.parquet(f"{SMALL}/genre_codes.parquet"))
    assert store.versions("user_stats") == []


def test_column_check_names_missing_and_unexpected(spark):
    import pytest

    from skipwise.definitions import USER_STATS, ColumnMismatchError, conform

    df = spark.createDataFrame([("u", 1)], "user_id string, extra int")
    with pytest.raises(ColumnMismatchError, match=r"missing columns \['event_timestamp'.*unexpected columns \['extra'\]"):
        conform(df, USER_STATS)
