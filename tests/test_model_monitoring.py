import math

import pytest
from frames import SMALL, assert_frames_match
from pyspark.sql import functions as F

from skipwise.plans import jobs, reference_sql


def test_skew_report_matches(spark, duck):
    got = jobs.training_serving_skew_report(spark, SMALL)
    assert got.count() == 11
    assert_frames_match(got, duck, reference_sql("served_vs_point_in_time"), ["feature_name"])


def test_feature_vectors_follow_spec_order(spark):
    vec = jobs.feature_vectors(spark, SMALL)
    train = jobs.training_set_build(spark, SMALL)
    assert vec.count() == train.count()
    row = vec.join(train, "event_id").where(F.col("user_plays_7d").isNotNull() & F.col("track_plays_last_1h").isNull()).first()
    feats = row["features"]
    assert len(feats) == 11
    assert feats[1] == float(row["user_plays_7d"])
    assert feats[7] == 0.0
    assert feats[10] == (1.0 if row["is_weekend"] else 0.0)
    assert vec.where(F.exists("features", lambda x: x.isNull() | F.isnan(x))).count() == 0
    assert set(r[0] for r in vec.select("label").distinct().collect()) <= {0, 1}


def test_drift_quantiles_within_rank_error(spark):
    got = jobs.served_feature_drift(spark, SMALL)
    assert got.select("q").distinct().count() == 7
    served = spark.read.parquet(f"{SMALL}/served_features.parquet").dropDuplicates(["request_id"])
    vals = sorted(r[0] for r in served.select(F.col("features.user_plays_7d").cast("double")).collect() if r[0] is not None)
    n = len(vals)
    for r in got.where((F.col("feature_name") == "user_plays_7d") & (F.col("source") == "served")).collect():
        lo_rank = sum(1 for v in vals if v < r["value"])
        hi_rank = sum(1 for v in vals if v <= r["value"])
        target = r["q"] * n
        assert lo_rank - 0.01 * n <= target <= hi_rank + 0.01 * n
