from frames import SMALL, assert_frames_match

from skipwise.plans import jobs, reference_sql


def test_capped_training_set_matches(spark, duck):
    got = jobs.capped_training_set(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("capped_training_set"), ["event_id"])


def test_user_skip_rate_as_of_matches(spark, duck):
    got = jobs.user_skip_rate_as_of(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("user_skip_rate_as_of"), ["event_id"])


def test_skew_free_counts_match_range_join(spark, duck):
    got = jobs.skew_free_training_set(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("exact_hour_before_counts"), ["event_id"])


def test_request_features_match(spark, duck):
    got = jobs.request_point_in_time_features(spark, SMALL)
    key = ["request_id", "request_ts_epoch", "user_id", "track_id", "user_plays_7d", "track_lifetime_plays"]
    assert_frames_match(got, duck, reference_sql("request_point_in_time_features"), key)


def test_coverage_by_day_matches(spark, duck):
    got = jobs.feature_coverage_by_day(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("label_coverage_by_day"), ["label_date", "view_name"])


def test_hourly_definition_gap_matches(spark, duck):
    got = jobs.hourly_feature_definition_gap(spark, SMALL)
    assert_frames_match(got, duck, reference_sql("hourly_definition_gap"), ["label_date"])


def test_changing_later_plays_leaves_earlier_features_unchanged(spark):
    """No look-ahead: plays at or after a cutoff are altered (times kept, so the
    snapshot range holds); features of labels at or before the cutoff stay the same."""
    from pyspark.sql import functions as F

    from skipwise.plans import training, views
    from skipwise.sources.plays import labels, read_plays

    plays = read_plays(spark, f"{SMALL}/plays.parquet")
    codes = spark.read.parquet(f"{SMALL}/genre_codes.parquet")
    cutoff = F.lit("2026-04-15 12:34:56").cast("timestamp")
    later = F.col("event_timestamp") >= cutoff
    altered = plays.select(
        *[c for c in plays.columns if c not in ("skipped", "played_ms", "genre")],
        F.when(later, ~F.col("skipped")).otherwise(F.col("skipped")).alias("skipped"),
        F.when(later, F.col("played_ms") + 777).otherwise(F.col("played_ms")).alias("played_ms"),
        F.when(later, F.lit("rock")).otherwise(F.col("genre")).alias("genre"),
    ).select(*plays.columns)

    def features(table):
        lab = labels(plays).where(F.col("event_timestamp") <= cutoff)
        out = training.training_set(lab, views.build_views(table, codes))
        return out.drop("label")

    before, after = features(plays), features(altered)
    assert before.count() == after.count() > 0
    assert before.exceptAll(after).count() == 0
